"""Count, join, sort and stream delimited text lines with Spark DataFrames."""

__version__ = "0.1.0"
