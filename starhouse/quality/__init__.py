"""Data quality: checks that return invalid rows, suites that count violations, and source profiling."""
