"""A lakehouse for a spacecraft ground segment: prebuilt jobs that use the library, configured in ``metadata/``.

Each job takes a SparkSession and the directory of the ground segment's Parquet tables. It builds its tables in a new
lakehouse under the session's shared directory and returns its result as a DataFrame. If that result can be expressed
in plain SQL, the equivalent DuckDB query is stored next to the job.
"""
