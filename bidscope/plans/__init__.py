"""Whole jobs: read a folder of Parquet tables, run the operators, write the results.

Each job takes a ``SparkSession`` and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame.  Jobs
that publish files write them into a fresh folder under the session's shared
checkpoint directory unless the caller names an output folder.
"""
