"""Stored tables: day-partitioned Parquet datasets under one store folder.

Writes replace whole day partitions (dynamic partition overwrite), so a rerun
of a day replaces that day's rows and never duplicates them, while other days
are left as they are.  Reading back uses the written schema, so partition
columns keep their types.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketpulse.session import new_store

log = logging.getLogger("marketpulse")

DAY = "partition_date"


def store_for(spark: SparkSession, job: str, store: str | None) -> str:
    """The caller's store folder, or a fresh one under the shared checkpoint root."""
    return store.rstrip("/") if store else new_store(spark, job)


def table_location(store: str, table: str) -> str:
    return f"{store}/{table}"


def _empty_days(df: DataFrame, store: str, table: str, partition: str, processed: DataFrame) -> None:
    """Overwrite stored days that were processed again but have no rows any more with an empty one.

    Day lists are bounded by the calendar; of the stored table only the processed
    days are looked at.
    """
    location = table_location(store, table)
    try:
        stored = df.sparkSession.read.schema(df.schema).parquet(location)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return
        raise
    again = [r[0] for r in processed.select(partition).distinct().collect()]
    days = stored.where(F.col(partition).isin(again)).select(partition).distinct()
    for (day,) in days.join(df.select(partition).distinct(), partition, "left_anti").collect():
        df.sparkSession.createDataFrame([], df.drop(partition).schema).write.mode("overwrite").parquet(f"{location}/{partition}={day}")


def write_days(df: DataFrame, store: str, table: str, partition: str = DAY, processed: DataFrame | None = None) -> None:
    """Replace the days present in ``df``, and all days of ``processed``, in the stored table.

    ``processed`` holds the input rows: a day of it that gives no row for this
    table keeps none from an earlier run.

    A rebalance on the day column clusters each day's rows into few files,
    while adaptive execution still splits a day that holds a large share of
    the rows across several tasks.
    """
    if processed is not None:
        _empty_days(df, store, table, partition, processed)
    (
        df.hint("rebalance", partition)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(table_location(store, table))
    )


def write_table(df: DataFrame, store: str, table: str) -> None:
    """Replace a small unpartitioned table as a whole."""
    df.write.mode("overwrite").parquet(table_location(store, table))


def read_stored(spark: SparkSession, store: str, table: str, like: DataFrame) -> DataFrame:
    """Read a stored table back with the schema and column order of ``like``."""
    return spark.read.schema(like.schema).parquet(table_location(store, table)).select(*like.columns)


def read_if_stored(spark: SparkSession, store: str, table: str, schema: str | StructType) -> DataFrame:
    """A stored table, or no rows where it has not been written yet."""
    try:
        return spark.read.schema(schema).parquet(table_location(store, table))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_and_read_days(df: DataFrame, store: str, table: str, processed: DataFrame | None = None) -> DataFrame:
    write_days(df, store, table, processed=processed)
    return read_stored(df.sparkSession, store, table, df)


def warn_low_scores(metrics: DataFrame, threshold: float = 95.0) -> list[tuple]:
    """Log a warning per source-day scoring below the threshold; returns those days.

    Metrics hold one row per source and day, so the collected list is bounded
    by the calendar.
    """
    low = metrics.where(F.col("quality_score") < threshold).select("source", DAY, "quality_score").collect()
    for row in low:
        log.warning("quality score %.2f below %.0f for %s on %s", row.quality_score, threshold, row.source, row[DAY])
    return [tuple(r) for r in low]
