"""Business queries, one module per domain.

Each query is a function of DataFrames (the raw tables) returning a lazy
DataFrame, plus a ``(spark, base_dir)`` wrapper that reads the raw tables
from ``base_dir`` and calls it. Where a query's result can be stated in SQL,
the module beside it (``<domain>_sql.py``) holds that SQL for DuckDB, used by
the tests as an independent check.
"""
