"""The global index kept current while case documents stream in.

Each document is reduced to its feature row as it arrives; the state per case
is the latest version under the index's version order (parsed download time,
then content hash), so a late, older copy never replaces a newer one.  Court
attributes are joined when the index is read, from the current dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens import schemas
from docketlens.operators.cases import (CASE_FEATURE_COLUMNS, attach_courts, case_features,
                                        version_key)
from docketlens.streaming.changelog import current, log_changes, run_to_end


def latest_version_changes(docs: DataFrame) -> DataFrame:
    payload = [c for c in CASE_FEATURE_COLUMNS if c != "ucid"]
    return (case_features(docs)
            .select("ucid", version_key().alias("v"), F.struct(*payload).alias("row"))
            .groupBy("ucid").agg(F.max_by("row", "v").alias("row"), F.max("v").alias("v")))


def start(spark: SparkSession, source_path: str, log_path: str, checkpoint_path: str,
          max_files_per_trigger: int | None = None, available_now: bool = True):
    reader = spark.readStream.schema(schemas.CASE_DOC)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return log_changes(latest_version_changes(reader.parquet(source_path)), log_path,
                       checkpoint_path, available_now)


def index(spark: SparkSession, log_path: str, court_dim: DataFrame) -> DataFrame:
    """The current global index from the change log."""
    payload = [c for c in CASE_FEATURE_COLUMNS if c != "ucid"]

    def reduce(log: DataFrame) -> DataFrame:
        best = log.groupBy("ucid").agg(F.max_by("row", "v").alias("row"))
        return best.select("ucid", *[F.col("row").getField(c).alias(c) for c in payload])
    return attach_courts(current(spark, log_path, reduce), court_dim)


def run(spark: SparkSession, source_path: str, log_path: str, checkpoint_path: str,
        court_dim: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    run_to_end(start(spark, source_path, log_path, checkpoint_path, max_files_per_trigger))
    return index(spark, log_path, court_dim)
