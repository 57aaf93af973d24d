"""Batch jobs: functions of ``(spark, data_dir)`` that read tables and return a DataFrame.

Jobs that write output also take ``work_dir``. Jobs with the same ``work_dir`` share their target
and cursors; if it is omitted, a job uses a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module holds DuckDB reference queries that specify the corresponding module's jobs.
"""
