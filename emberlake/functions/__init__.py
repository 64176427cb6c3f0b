"""Column expressions: field parsing, keys, geometry and map styling.

All are built-in Spark expressions, so they run inside whole-stage code generation.
"""
