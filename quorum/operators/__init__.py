"""Forum operators: DataFrames in, lazy DataFrames out, one call for all keys."""
