"""DataFrame operators: each takes DataFrames and returns a DataFrame without writing an output table."""
