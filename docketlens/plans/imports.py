"""Import of the judge data as it is exported: three CSV files, into a table root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens import schemas
from docketlens.plans.catalog import DocketData
from docketlens.sources import tables
from docketlens.sources.exports import read_export


def import_judge_exports(spark: SparkSession, mentions: str, crosswalk: str, biographies: str,
                         out_root: str) -> DataFrame:
    """Write the exports at three paths as tables below ``out_root``; returns ``described_mentions`` of it.

    Each path is a CSV file or a folder of them.  Mentions get a ``line_no`` that keeps
    the order of the file.  Every analysis of judges can then read from ``out_root``;
    a table that is already there stops the import.
    """
    exports = (("judge_mentions", mentions, schemas.JUDGE_MENTION, "line_no"),
               ("judge_crosswalk", crosswalk, schemas.JUDGE_CROSSWALK, None),
               ("judge_bios", biographies, schemas.JUDGE_BIO, None))
    for name, path, schema, line_no in exports:
        read_export(spark, path, schema, line_no).write.parquet(tables.table_path(out_root, name))
    return described_mentions(spark, out_root)


def described_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Each mention, whether it is its case's first, and the name and first court of its judge."""
    data = DocketData(spark, root)
    first = data.mentions.groupBy("ucid").agg(F.min("line_no").alias("_first"))
    judges = data.crosswalk.where(F.col("sjid").isNotNull()).select("sjid", F.col("nid").alias("fjc_nid"))
    names = ("first_name", "last_name", "court_type_1", "commission_date_1")
    bios = data.bios.select(F.col("nid").alias("fjc_nid"), *names)
    return (data.mentions.join(first, on="ucid").join(judges, on="sjid", how="left")
            .join(bios, on="fjc_nid", how="left")
            .select(*schemas.JUDGE_MENTION.fieldNames(),
                    (F.col("line_no") == F.col("_first")).alias("first_of_case"), "fjc_nid", *names))
