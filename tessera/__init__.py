"""tessera: batch and streaming analytics on Spark for connection logs, claim
CSV lines, labelled text corpora and number-bearing text.

Every job is a function that takes a ``SparkSession`` (or DataFrames) plus
paths and returns a DataFrame, so Catalyst sees one declarative plan per job.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
