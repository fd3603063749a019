"""Column expressions for wiki markup, using only Spark's built-in functions.

Every builder takes and returns Spark SQL expression strings for ``F.expr``, ``selectExpr`` or
``spark.sql``. The expressions are large, and passing them as strings takes one JVM call instead
of thousands. They are evaluated in the JVM, so pages are never sent to Python workers.
"""
