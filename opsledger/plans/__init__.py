"""Business logic per area, as functions from DataFrames to DataFrames."""
