"""Row-level transformations written as Spark SQL expressions.

Every helper takes and returns expression strings, so the same logic works in ``selectExpr``, ``where``,
``expr`` and ``spark.sql``, and dozens of generated columns can be declared in one call.
Caller-supplied values are always escaped with :func:`censario.functions.sql.literal`.
"""
