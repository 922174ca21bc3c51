"""Ready-made jobs. Each is a function ``(spark, data_dir) -> DataFrame`` that
reads the listing tables under ``data_dir`` and returns its report or output.

Where a job's result can be stated in SQL, the module holding it also holds
that statement as a ``*_SQL`` constant over the tables as views named after
them; the test suite checks the job against it with DuckDB.
"""
