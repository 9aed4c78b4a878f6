"""Named queries: each takes a SparkSession and a directory of input tables, and returns a DataFrame.

A query runs its jobs end to end. All their outputs, including any models they need, are written
to a new workspace under ``spark.checkpoint.dir``, so no query depends on an earlier one. To choose
the output location, call the functions in ``stayscope.jobs``.

The ``*_sql`` modules hold reference implementations in DuckDB SQL; the tests compare the two.
"""
