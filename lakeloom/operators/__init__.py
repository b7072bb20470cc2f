"""DataFrame transformations used to build the bronze, silver and gold jobs."""
