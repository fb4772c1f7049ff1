"""Ready-to-run jobs over a folder of stored tables.

Each job is a function ``job(spark, folder) -> DataFrame`` that reads the tables it
needs from ``folder`` (``<folder>/<table>.parquet``), runs its operators and returns
the result without collecting it.  Jobs that write (files, quarantine, streaming
output) do so under a fresh folder below the session's ``spark.checkpoint.dir`` and
return what they wrote, read back.

Where a job's result can be stated in SQL, the module defining it also holds that
statement as a constant named ``<JOB>_SQL``; it is written for DuckDB over views named
after the tables and is used to check the job.
"""
