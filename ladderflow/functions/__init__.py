"""Column expressions shared by the operators.

Every helper returns a ``Column`` built from Spark's built-in functions, so
each stays inside whole-stage code generation; none needs a Python UDF.
"""
