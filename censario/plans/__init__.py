"""Predefined queries over a directory of source tables.

Every public function here takes ``(spark, data_dir)`` and returns a DataFrame. Functions that write tables
also take ``output_dir``, which defaults to a new directory in the shared scratch space.
Each module has a ``*_sql`` counterpart with equivalent DuckDB queries, and the tests compare their results.
"""
