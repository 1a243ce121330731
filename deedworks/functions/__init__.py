"""Column-level expression builders.

Each function takes and returns Spark SQL expression strings, so they can be composed and passed to
``selectExpr``, ``where`` or ``spark.sql``. Only built-in functions are used (no Python UDFs), so
rows never leave the JVM.
"""
