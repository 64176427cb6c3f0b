"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface (a DataFrame of texts in, a
DataFrame or a set of files out) and one job ``(spark, tables_dir, ...)`` that applies
it to a stored table.
"""
