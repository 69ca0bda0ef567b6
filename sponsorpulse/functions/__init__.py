"""Column-level building blocks: pure functions from Columns to Columns."""
