"""Built-in queries and jobs: functions that take ``(spark, data_dir)`` and return a DataFrame.

Jobs that write output accept an ``output_dir``, which defaults to a new scratch directory. Where a
result can be expressed in SQL, a ``<NAME>_SQL`` constant next to the function holds the DuckDB
equivalent. The tests use it as the reference implementation.
"""
