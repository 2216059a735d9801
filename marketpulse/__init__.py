"""marketpulse: marketplace-listing and stock-market analytics on Spark.

Landed listing payloads and quote snapshots are checked against
severity-graded data-quality rules, split into validated rows and a
quarantine, scored per day and summarised.  Every operator is a function from
DataFrames to a DataFrame built only from Spark's DataFrame and SQL
operators, so Catalyst prunes columns, pushes filters into the Parquet scans
and plans partial aggregation before every shuffle.

Layout:

* ``functions``  column-level helpers (blank text, NaN, run time, rounding)
* ``sources``    table readers, search-response parsing, price-bar scans
* ``operators``  rules, validation, windows, aggregates, joins, matching
* ``plans``      one job per query, ``(spark, data_dir) -> DataFrame``
* ``streaming``  Structured Streaming versions of the daily work
"""

__version__ = "0.1.0"
