"""riverbed: analytics jobs for tables and streams, written on Spark DataFrames.

Subpackages:

- ``sources``: batch readers for text, JSON lines, CSV, JDBC and delimited nested text.
- ``functions``: column expressions (string splitting, hashing, parsing) that stay inside
  Spark's code generation.
- ``operators``: DataFrame -> DataFrame building blocks (top-k, latest row per key,
  bounded broadcast, windows, table layout jobs, Data Vault loads, change data, serving).
- ``streaming``: Structured Streaming sources, sinks and jobs.
- ``plans``: the end-to-end jobs, each taking a SparkSession and the folder of input tables.
"""
