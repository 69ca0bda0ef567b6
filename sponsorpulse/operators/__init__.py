"""DataFrame transformations: pure functions from DataFrames to DataFrames."""
