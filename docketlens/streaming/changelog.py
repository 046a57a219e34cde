"""Keeping aggregates current from a stream: state in Spark, changes in a log.

A streaming aggregation keeps one state row per key in Spark's checkpointed
state store.  Each micro-batch emits the keys it changed ("update" mode) and
``foreachBatch`` appends them to a change log of Parquet files.  The current
value of a key is the extreme (max or min) of its logged values: the
aggregates used here only move one way (counts grow, "first" mentions only
get earlier, "latest" versions only get later), so a batch replayed after a
failure, which logs the same values again, changes nothing.  Together with
the checkpoint, a restart neither loses nor double counts input rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def log_changes(changes: DataFrame, log_path: str, checkpoint_path: str,
                available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Start appending an aggregation's updated rows to ``log_path``."""
    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(log_path)

    writer = (changes.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(append))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed everything, then stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current(spark: SparkSession, log_path: str,
            reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The current aggregate: ``reduce`` folds the logged values per key."""
    return reduce(spark.read.parquet(log_path))
