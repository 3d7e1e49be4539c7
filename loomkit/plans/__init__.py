"""Jobs bound to stored tables.

Each public function takes ``(spark, data_dir, ...)``, reads the tables it
needs from ``data_dir`` and returns the job's result as a DataFrame.  Where
a job's result can be stated in SQL, the module keeps that SQL beside the
job as a constant named ``<JOB>_SQL``; the test suite runs it on DuckDB over
the same Parquet files and compares."""
