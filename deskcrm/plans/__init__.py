"""Product definitions: pure functions from DataFrames to a DataFrame."""
