"""Named queries. Each takes a SparkSession and a directory of raw tables, and returns a DataFrame.

A query only passes the tables to an analysis, using the default business rules. Queries that write output take
an optional ``output_dir``, which defaults to a new directory under the shared checkpoint directory.
"""
