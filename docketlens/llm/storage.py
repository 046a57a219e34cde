"""Intermediate tables in storage that every executor can read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from docketlens.session import scratch_folder


def saved(df: DataFrame) -> DataFrame:
    """The same rows, written below `spark.checkpoint.dir` and read back, so that nothing is computed twice."""
    folder = scratch_folder(df.sparkSession, "llm")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
