"""Scalar expressions that use only Spark's built-in functions.

Catalog views can only be defined in SQL. Expressions used by the published views are therefore
defined once as SQL strings, in functions ending in `_sql`, and the DataFrame code reuses them
through `F.expr`.
"""
