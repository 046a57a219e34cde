"""Intermediate results in storage that every executor can read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from docketlens.session import scratch_folder


def saved(df: DataFrame, label: str) -> DataFrame:
    """The same rows, written below the checkpoint folder and read back.

    Their size is then known to the optimizer, which sends small ones to where a large
    table lies instead of moving that.
    """
    folder = scratch_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
