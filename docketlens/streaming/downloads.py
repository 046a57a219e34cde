"""Documents crawled per court and download day, counted as documents stream in.

No watermark: a document downloaded days before ones already seen still
counts in its own day.  The count per (court, day) only grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens import schemas
from docketlens.functions.dates import with_parsed_dates
from docketlens.streaming.changelog import current, log_changes, run_to_end


def daily_count_changes(docs: DataFrame) -> DataFrame:
    stamped = with_parsed_dates(docs.select("court", "download_timestamp"),
                                {"day": (F.col("download_timestamp"), "date")})
    return (stamped.where(F.col("day").isNotNull())
            .groupBy("court", "day").agg(F.count(F.lit(1)).alias("documents")))


def start(spark: SparkSession, source_path: str, log_path: str, checkpoint_path: str,
          max_files_per_trigger: int | None = None, available_now: bool = True):
    reader = spark.readStream.schema(schemas.CASE_DOC)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return log_changes(daily_count_changes(reader.parquet(source_path)), log_path,
                       checkpoint_path, available_now)


def volumes(spark: SparkSession, log_path: str) -> DataFrame:
    """Current (court, day, documents) from the change log."""
    return current(spark, log_path, lambda log: log.groupBy("court", "day").agg(
        F.max("documents").alias("documents")))


def run(spark: SparkSession, source_path: str, log_path: str, checkpoint_path: str,
        max_files_per_trigger: int | None = None) -> DataFrame:
    run_to_end(start(spark, source_path, log_path, checkpoint_path, max_files_per_trigger))
    return volumes(spark, log_path)
