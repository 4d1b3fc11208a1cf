"""Jobs over a folder of exports: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding one table per export (``patients``,
``observations``, ...) as Parquet.  Reference SQL for the jobs whose result
can be stated in SQL lives in ``cohortlens/plans/sql`` (DuckDB dialect, one
view per table name) and is used by the test-suite as an independent check.
"""
