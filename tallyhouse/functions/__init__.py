"""Column expressions that use only Spark built-in functions, so they benefit from code generation.

Functions that parse raw strings take a column name. They reference the value several times,
so it should be a stored or precomputed column.
"""
