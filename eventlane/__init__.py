"""eventlane: event-stream analytics on Apache Spark.

Road-traffic monitoring, word counts over time, dimension enrichment, tables
over streams and data delivery, written as DataFrame / SQL / Structured
Streaming jobs.  Every job is a plain function from DataFrames (or a folder of
Parquet tables) to a DataFrame; keys, time columns, order columns and
durations are arguments.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python steps of the jobs (pandas UDFs and grouped maps)
# are shipped to executors by value, so executors need no installed copy of
# this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
