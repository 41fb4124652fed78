"""tabquant: daily quotes, loan records, yearly series and classifier evaluation on Spark.

Every operator takes and returns DataFrames, so Catalyst plans the whole job:
filters and column choices reach the Parquet scan, aggregations combine map-side
before they shuffle, and model fitting runs on Spark ML.

Layout:

* ``sources``   readers and writers: raw quote lines, delimited files, keyed tables,
  JSON Lines documents, Parquet round trips.
* ``functions`` column expressions shared by several operators.
* ``operators`` DataFrame-to-DataFrame steps: quote analytics, wide-table summaries,
  time series, evaluation metrics, classifiers.
* ``plans``     complete jobs over a folder of tables, one function per job.
* ``streaming`` the quote jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
