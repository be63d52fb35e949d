"""opsledger: business data jobs for a car dealer, a cafe chain and a staffing office, built on Spark.

Each job is a function from DataFrames to DataFrames; the `jobs` package wires those
functions to Parquet inputs and writes the tables the jobs own.
"""

__version__ = "0.1.0"
