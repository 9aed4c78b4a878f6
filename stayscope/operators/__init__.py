"""Table-level operators that take DataFrames and return a DataFrame or summary statistics."""
