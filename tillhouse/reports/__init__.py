"""Business reports. Each takes gold facts and dimensions as DataFrames and returns a DataFrame."""
