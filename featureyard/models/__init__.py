"""Models that are fitted on Spark, score DataFrames, and can be saved and loaded."""
