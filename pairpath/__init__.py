"""pairpath: batch and streaming analytics for movie ratings and weighted link graphs on Spark.

Every operator is a function from DataFrames to DataFrames built from Spark's
built-in expressions, so Catalyst plans, prunes and pushes down the work.
"""

__version__ = "0.1.0"
