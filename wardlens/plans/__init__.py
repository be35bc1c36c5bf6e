"""The analytics jobs, each a function from DataFrames and parameters to a DataFrame."""
