"""CSV exports come back in file order, wherever tasks cut the files (all values made up)."""

from __future__ import annotations

import random
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketlens.plans import judges
from docketlens.plans.imports import import_judge_exports
from docketlens.sources import exports, files

VALUES = ["a", "b,c", '"q"', "x\ny", "\n\n", "", None, "tail\r", "\r\nz", '"', '""\n"', 'é,\n"é"', "  blank ", "\\", '\\"', "k\\\n"]
SCHEMA = T.StructType([
    T.StructField("no", T.LongType()), T.StructField("i", T.IntegerType()), T.StructField("court_type_1", T.StringType()),
    T.StructField("sjid", T.StringType()), T.StructField("nid", T.LongType())])


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    return [(i, rng.choice(VALUES), rng.choice(VALUES), rng.choice([1, None, 77])) for i in range(600)]


@pytest.mark.parametrize("part_bytes", ["128m", "900"])
@pytest.mark.parametrize("parts", [1, 3])
def test_records_keep_their_order_and_values(spark, scratch, rows, part_bytes, parts):
    path = f"{scratch}/export-{uuid.uuid4().hex}"
    table = spark.createDataFrame(rows, "i int, `Court Type (1)` string, SJID string, NID long").withColumn("unused", F.lit("\n"))
    files.write_csv(table.repartitionByRange(parts, "i").sortWithinPartitions("i"), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
        found = exports.read_export(spark, path, SCHEMA, line_no="no").orderBy("no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [tuple(r)[1:] for r in found] == rows
    assert len({r.no for r in found}) == len(rows)


def test_exports_of_other_programs(spark, scratch):
    path = f"{scratch}/crlf-{uuid.uuid4().hex}"
    text = 'nid,"Court type (1)",SJID,I\r\n1.0,"two\r\nlines",S1,5\r\n\r\n,,"",6'
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)
    found = exports.read_export(spark, path, SCHEMA, line_no="no").orderBy("no").drop("no").collect()
    assert [tuple(r) for r in found] == [(5, "two\r\nlines", "S1", 1), (6, None, "", None)]
    with pytest.raises(ValueError, match="gender"):
        exports.read_export(spark, path, T.StructType([T.StructField("gender", T.StringType())]))


def test_imported_tables_serve_the_analyses(spark, scratch, small_root):
    out, paths = f"{scratch}/imported-{uuid.uuid4().hex}", [f"{scratch}/csv-{uuid.uuid4().hex}" for _ in range(3)]
    tables = [spark.read.parquet(f"{small_root}/{name}.parquet") for name in ("judge_mentions", "judge_crosswalk", "judge_bios")]
    for table, path in zip([tables[0].orderBy("line_no").drop("line_no"), *tables[1:]], paths):
        files.write_csv(table, path)
    described = import_judge_exports(spark, *paths, out)
    assert described.where("first_of_case").count() == tables[0].select("ucid").distinct().count()
    assert sorted(judges.judge_counts_long(spark, out).collect()) == sorted(judges.judge_counts_long(spark, small_root).collect())
