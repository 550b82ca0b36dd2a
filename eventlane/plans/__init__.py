"""The jobs.  Each module holds DataFrame-level functions for one theme and a
``*_job(spark, folder)`` entry per job that reads the named Parquet tables
from ``folder`` and returns the result DataFrame."""
