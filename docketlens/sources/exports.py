"""CSV exports of any size, read by many tasks in file order.

A quoted value may hold line breaks, so no task can tell from its part of a file alone
whether it starts inside a value.  Each task therefore numbers its lines and notes for
both cases where records begin; the parts' quote counts, one row a part, then decide
between them.  Only the lines of records that span several lines are brought
together; all others are parsed where they were read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketlens.sources.files import CSV_OPTIONS, NO_NULL_MARKER, from_text

_LINES = ("value string, file string, size long, block long, line long, even boolean, "
          "record_outside long, record_inside long")


def read_export(spark: SparkSession, path: str, schema: T.StructType,
                line_no: str | None = None) -> DataFrame:
    """Records of a CSV file, or of a folder of them in order of name, under the schema's names and types.

    Every file starts with the same header line.  Headers match fields whatever their
    case, blanks and punctuation (``Court Type (1)`` is ``court_type_1``); columns
    without a field are left out, a field without a column is an error.  An empty
    value is null and a quoted one empty text.  ``line_no`` names a field that is not in
    the file and gets a number that rises from record to record, with gaps.
    """
    headers = spark.read.options(**CSV_OPTIONS).csv(path).columns
    columns = {_plain_name(header): f"_{i}" for i, header in enumerate(headers)}
    wanted = [f for f in schema.fields if f.name != line_no]
    missing = [f.name for f in wanted if _plain_name(f.name) not in columns]
    if missing:
        raise ValueError(f"the export at {path} lacks columns {missing}")
    texts = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(headers))])
    options = {**CSV_OPTIONS, "header": "false", "nullValue": NO_NULL_MARKER, "mode": "FAILFAST"}
    parsed = _records(spark, path).select("number", F.from_csv("record", F.lit(texts.simpleString()), options).alias("r"))

    def value(field: T.StructField) -> Column:
        if field.name == line_no:
            return F.col("number")
        return from_text(F.col("r")[columns[_plain_name(field.name)]], field.dataType)

    return parsed.select(*[value(f).alias(f.name) for f in schema.fields])


def _plain_name(header: str) -> str:
    return re.sub("[^0-9a-z]+", "_", header.lower()).strip("_")


def _records(spark: SparkSession, path: str) -> DataFrame:
    """The text of each record but headers, and its number in the order of files and lines."""
    # Only \n ends a line here, so that other breaks inside values stay as they are.
    texts = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("block"))
    lines = texts.mapInArrow(_numbered_lines, _LINES)

    parts = lines.groupBy("file", "size", "block").agg(
        (F.count_if(~F.col("even")) % 2).alias("odd"), F.max("record_outside").alias("last_outside"),
        F.max("record_inside").alias("last_inside"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = (parts.withColumn("inside", F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2 == 1)
             .withColumn("last", F.when(F.col("inside"), F.col("last_inside")).otherwise(F.col("last_outside")))
             .withColumn("begun", F.last("last", ignorenulls=True).over(before)))
    # A part has no more lines than bytes, and one more if all are empty: twice the bytes before it leaves room.
    room = 2 * F.col("size") + 2
    files = F.sum(F.when(F.col("block") == 0, room).otherwise(0)).over(Window.orderBy("file", "block"))
    parts = parts.select("file", "block", "inside", "begun", (files - room).alias("first"))

    record = F.coalesce(F.when(F.col("inside"), F.col("record_inside")).otherwise(F.col("record_outside")), "begun")
    placed = lines.join(parts, ["file", "block"]).select(
        "value", "even", F.col("line"), record.alias("record"), "first").where(F.col("record") > 0)
    whole = F.col("even") & (F.col("line") == F.col("record"))
    single = placed.where(whole & ~F.col("value").isin("", "\r")).select((F.col("first") + F.col("record")).alias("number"), F.col("value").alias("record"))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line", "value"))), lambda x: x["value"]), "\n")
    several = placed.where(~whole).groupBy((F.col("first") + F.col("record")).alias("number")).agg(joined.alias("record"))
    return single.union(several).withColumn("record", F.regexp_replace("record", r"\r\z", ""))


def _numbered_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line's number in its file, and where its record begins if the part begins outside or inside a value.

    The number is null where the record begins before the part.
    """
    part, line, odd, begun = None, 0, 0, [-1, -1]
    for batch in batches:
        files = batch["file"].dictionary_encode()
        blocks = batch["block"].to_numpy()
        changes = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(files.indices.to_numpy()) != 0)) + 1
        for start, end in zip([0, *changes], [*changes, batch.num_rows]):
            if end == start:
                continue
            piece = batch.slice(start, end - start)
            if part != (piece["file"][0], piece["block"][0]):
                part, odd, begun = (piece["file"][0], piece["block"][0]), 0, [-1, -1]
                line = 2 * int(blocks[start])
            lines = np.arange(line, line + len(piece))
            quotes = pc.count_substring(piece["value"], '"').to_numpy().astype(np.int64)
            after = (odd + np.cumsum(quotes)) % 2
            inside = (after - quotes) % 2
            records = []
            for case in (0, 1):
                found = np.maximum.accumulate(np.where(inside == case, lines, -1))
                found = np.maximum(found, begun[case])
                begun[case] = int(found[-1])
                records.append(pa.array(found, mask=found < 0))
            line, odd = line + len(piece), int(after[-1])
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(lines), pa.array(quotes % 2 == 0), *records],
                                             names=[*piece.schema.names, "line", "even", "record_outside", "record_inside"])
