"""Gold jobs: reports, features, file layout and access control."""
