"""Whole jobs and table-bound queries: each takes ``(spark, tables_dir)``."""
