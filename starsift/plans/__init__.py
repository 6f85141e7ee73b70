"""Ready-to-run jobs.

A job takes a session and ``data_dir``, the folder of the source tables, and returns a DataFrame.
Jobs that store tables also take ``output_dir``; without it they write to a scratch folder that
lasts as long as the application. Each ``*_sql`` module restates the jobs beside it in plain DuckDB
SQL, which the tests compare them with.
"""
