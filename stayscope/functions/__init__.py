"""Row-level rules, written as Spark SQL expressions.

Each function takes column names (or other expressions) and returns a SQL expression string for
``selectExpr``, ``where``, ``F.expr`` or ``spark.sql``. The expressions run in the JVM and behave the same
in batch and streaming queries, and a projection with dozens of them is planned in a single call.
"""
