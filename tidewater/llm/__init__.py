"""Operators that prepare text, page and vector tables for language-model training.

Each module holds one operator with a general interface and one job
``job(spark, data_dir)`` that applies it to a whole table.  Nothing outside
this package depends on it.
"""
