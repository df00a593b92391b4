"""Column expressions shared by the jobs: parsing, labels, time buckets."""
