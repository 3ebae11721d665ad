"""Column-level helpers: exact rounding, parsing, text clean-up and rule sets.

All helpers return native Spark ``Column`` expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""
