"""Named queries: each takes a SparkSession and a data directory (see ``sources.tables``) and returns a DataFrame.

Queries that write output take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Queries that can be expressed in SQL have a reference SQL file alongside
them, and the tests check that both produce the same result.
"""
