"""All jobs, exposed as functions of ``(spark, data_dir)`` over the standard tables.

Jobs that write output use a new path in the session's shared directory. Each module has a
companion ``_sql`` module with equivalent DuckDB queries, used as a reference in the tests.
"""
