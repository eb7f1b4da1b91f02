"""boletim: Spark jobs for a daily public-health panel.

The package loads semicolon-separated panel extracts and update messages,
keeps one current report per place and day, computes the dashboard's
headline indicators and regional summaries, and publishes them as catalog
tables, Snappy Parquet folders, keyless JSON messages and search-index bulk
files.  Every job is declared with the DataFrame API so that Catalyst prunes
columns, pushes filters into the Parquet scan and plans partial aggregation.

Sub-packages:

* ``functions`` -- column expressions: report-date parsing, exact rates,
  JSON encoding and text normalisation.
* ``sources``   -- readers for the panel tables, raw extract lines and
  message frames.
* ``operators`` -- generic relational steps and the current-revision logic.
* ``plans``     -- the queries themselves (indicators, reports, quality
  checks, series analytics) built from the operators.
* ``sinks``     -- catalog tables, Parquet folders, messages and bulk files.
* ``streaming`` -- Structured Streaming jobs over the update topic.
* ``jobs``      -- one ``(spark, source_dir)`` function per query, reading
  the panel tables from a folder of Parquet files.
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming", "jobs"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python UDFs and pandas functions defined here are shipped to executors by
# value, so executors need not have this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
