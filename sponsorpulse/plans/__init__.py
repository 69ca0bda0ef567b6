"""End-to-end jobs that read inputs, run the operators and persist results."""
