"""Scalar transformations as Spark SQL expressions.

Each function takes and returns SQL expression strings, so it can be used in ``selectExpr``,
``F.expr`` and ``spark.sql``. All expressions support whole-stage code generation, and none depends
on the session time zone or ANSI mode.
"""
