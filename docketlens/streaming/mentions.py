"""Judge counts by role per case, kept current while mentions stream in.

State per (case, judge) is the first countable mention (lowest ``line_no``)
and its recoded label, so a late row with a lower ``line_no`` moves the judge
to its label.  Counting judges per (case, label) over that state gives exactly
the batch ``judge_counts_long``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens import schemas
from docketlens.operators.judges import countable_judge_mentions, recoded_label
from docketlens.streaming.changelog import current, log_changes, run_to_end


def first_mention_changes(mentions: DataFrame) -> DataFrame:
    """Streaming aggregation: the first countable mention per (case, judge)."""
    return (countable_judge_mentions(mentions)
            .select("ucid", "sjid", F.struct("line_no", recoded_label().alias("judge_label"))
                    .alias("first"))
            .groupBy("ucid", "sjid").agg(F.min("first").alias("first")))


def start(spark: SparkSession, source_path: str, log_path: str, checkpoint_path: str,
          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream over Parquet mention files arriving under ``source_path``."""
    reader = spark.readStream.schema(schemas.JUDGE_MENTION)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return log_changes(first_mention_changes(reader.parquet(source_path)), log_path,
                       checkpoint_path, available_now)


def counts(spark: SparkSession, log_path: str) -> DataFrame:
    """Current (ucid, judge_label, counts) from the change log."""
    def reduce(log: DataFrame) -> DataFrame:
        firsts = log.groupBy("ucid", "sjid").agg(F.min("first").alias("first"))
        return (firsts.where(F.col("first.judge_label").isNotNull())
                .groupBy("ucid", F.col("first.judge_label").alias("judge_label"))
                .agg(F.count(F.lit(1)).alias("counts")))
    return current(spark, log_path, reduce)


def run(spark: SparkSession, source_path: str, log_path: str, checkpoint_path: str,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything that has arrived, then return the current counts."""
    run_to_end(start(spark, source_path, log_path, checkpoint_path, max_files_per_trigger))
    return counts(spark, log_path)
