"""Jobs: each reads the event tables from a folder and returns a DataFrame.

A job is a function ``(spark, data_dir) -> DataFrame``.  Where a job has a
SQL statement of the same result, it sits beside the job as a module constant
named after what it computes; tests run it on DuckDB and compare.
"""
