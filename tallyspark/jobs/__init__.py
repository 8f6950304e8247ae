"""Ready-to-run jobs.  Each takes ``(spark, data_dir)``, reads its input
tables from ``data_dir`` (``<name>.parquet``) with their declared schemas and
returns its result as a DataFrame.  Jobs that load tables write their
targets under the shared folder named by ``spark.checkpoint.dir``."""
