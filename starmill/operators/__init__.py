"""Generic table operators that take DataFrames and column names and contain no taxi-specific logic."""
