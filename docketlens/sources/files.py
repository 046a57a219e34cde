"""File formats for import and export: case JSON, CSV tables, the caseload sheet.

CSV has no nested or typed columns, so writers turn arrays into JSON text and
dates into ISO text, and readers take every field as text, then cast by name
to the declared type (an explicit CSV schema would bind by position).  A null
is written as an empty field and empty text as ``""``, so both survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketlens import schemas
from docketlens.functions.dates import trim_white_space, with_parsed_dates
from docketlens.session import scratch_folder

CORRUPT_RECORD = "_corrupt_record"
FILE_PATH = "_file_path"
# Text form of timestamps in CSV files.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Read-side null marker that never occurs in text, so that only fields with no
# value at all (not even quotes) read as null.
NO_NULL_MARKER = "\u0000"
# For folders of very many small files: opening one counts as 64 KB of a task's share (else 4 MB),
# and the listing leaves out which hosts hold each file.
SMALL_FILES = {"spark.sql.files.openCostInBytes": "64k", "spark.sql.sources.ignoreDataLocality": "true"}


def _case_json(spark: SparkSession, path: str, extra_fields: T.StructType | None = None,
               multiline: bool = False, other_fields: str | None = None) -> DataFrame:
    """Every document under ``path``, with its text in ``CORRUPT_RECORD`` if it is not readable.

    Documents are parsed whole, so what counts as readable does not depend on
    the columns a job uses.
    """
    fields = schemas.CASE_DOC.fields + list((extra_fields or T.StructType()).fields)
    schema = T.StructType([*fields, T.StructField(CORRUPT_RECORD, T.StringType())])
    texts = spark.read.text(path, wholetext=multiline, recursiveFileLookup=True)
    if not multiline:
        texts = texts.where(F.trim("value") != "")
    others = []
    if other_fields:
        named = F.expr("try_variant_get(try_parse_json(value), '$', 'map<string, variant>')")
        others = [F.map_filter(named, lambda name, _: ~name.isin([f.name for f in fields])).alias(other_fields)]
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_RECORD}
    # The parser stops after the first object.  A text that is one object fills one place of an array.
    alone = F.ltrim("value", F.lit(" \t\r\n")).startswith("{") & (F.json_array_length(F.concat(F.lit("["), "value", F.lit(",0]"))) == 2)
    docs = texts.select(F.inline(F.array(F.from_json("value", schema, options))), *others,
                        F.when(~F.coalesce(alone, F.lit(False)), F.col("value")).alias("_not_alone"),
                        F.col("_metadata.file_path").alias(FILE_PATH))
    return docs.withColumn(CORRUPT_RECORD, F.coalesce(CORRUPT_RECORD, "_not_alone")).drop("_not_alone")


def _unusable() -> Column:
    """Whether a document is not readable or lacks a required field."""
    unusable = F.col(CORRUPT_RECORD).isNotNull()
    for name in schemas.CASE_DOC_REQUIRED:
        unusable = unusable | F.col(name).isNull()
    return unusable


def read_case_json(spark: SparkSession, path: str, extra_fields: T.StructType | None = None,
                   multiline: bool = False, corrupt_records: bool = False,
                   other_fields: str | None = None) -> DataFrame:
    """Read case documents with the declared nested schema (nothing inferred).

    A document is one line, or with ``multiline`` one file; files are looked for in
    subfolders too.  ``extra_fields``
    declares additional document fields to keep; ``other_fields`` names a map
    column for all fields that are not declared, as variants, which keep their types
    (it is null if a document names a field twice).  A document that does
    not fit the schema, is followed by other text, or lacks ``ucid`` or ``court``, stops the job, whatever
    columns it uses; with ``corrupt_records`` such rows are set aside instead
    (see ``corrupt_case_json``).
    """
    docs = _case_json(spark, path, extra_fields, multiline, other_fields)
    if corrupt_records:
        return docs.where(~_unusable()).drop(CORRUPT_RECORD, FILE_PATH)
    message = F.concat(F.lit("unusable case document: "), F.coalesce(F.substring(CORRUPT_RECORD, 1, 200), "ucid", F.lit("no ucid")))
    return docs.where(F.when(_unusable(), F.raise_error(message).cast("boolean")).otherwise(True)).drop(CORRUPT_RECORD, FILE_PATH)


def corrupt_case_json(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """The documents ``read_case_json`` sets aside: unreadable or missing a required field."""
    return _case_json(spark, path, multiline=multiline).where(_unusable()).drop(FILE_PATH)


def parsed_case_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The usable documents below ``path``, one per file, and the paths of all other files.

    The folder is listed and its files are parsed once; the result is kept in the shared
    scratch space.  A task reads many small files, so that the driver hears from few tasks.
    """
    reader = spark.newSession()
    for name, value in SMALL_FILES.items():
        reader.conf.set(name, value)
    docs, folder = _case_json(reader, path, multiline=True), scratch_folder(spark, "case-files")
    docs.write.parquet(folder)
    parsed = spark.read.schema(docs.schema).parquet(folder)
    return (parsed.where(~_unusable()).drop(CORRUPT_RECORD, FILE_PATH),
            parsed.where(_unusable()).select(F.col(FILE_PATH).alias("path")))


def unusable_case_files(spark: SparkSession, path: str) -> DataFrame:
    """Paths of the files below ``path`` that ``read_case_json`` sets aside, one document per file."""
    return _case_json(spark, path, multiline=True).where(_unusable()).select(F.col(FILE_PATH).alias("path"))


def to_csv_text(df: DataFrame) -> DataFrame:
    """Columns as CSV-safe text: arrays and structs as JSON, timestamps with microseconds."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            c = F.to_json(c)
        elif isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            c = F.date_format(c, TIMESTAMP_TEXT)
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Export a table as CSV with a header into a new folder."""
    to_csv_text(df).write.options(**CSV_OPTIONS).csv(path)


def from_text(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return F.from_json(text, dtype)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        # Integers exported through floating point read as "1394.0".
        return F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), text.try_cast(dtype)).otherwise(
            text.cast("double").cast(dtype))
    return text.cast(dtype)


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export (header row) and restore the declared types by column name.

    Empty fields are null; a value that does not fit its type stops the job.
    """
    # Only unquoted empty fields are null; a quoted "" is empty text.
    raw = (spark.read.options(**CSV_OPTIONS).option("inferSchema", "false")
           .option("nullValue", NO_NULL_MARKER).csv(path))
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    dated = {f.name: (F.col(f.name), "date" if isinstance(f.dataType, T.DateType)
                      else "timestamp")
             for f in schema.fields
             if isinstance(f.dataType, (T.DateType, T.TimestampNTZType, T.TimestampType))}
    typed = with_parsed_dates(raw.select(*schema.fieldNames()), dated, strict=True)
    return typed.select(*[(F.col(f.name) if f.name in dated else
                           from_text(F.col(f.name), f.dataType)).alias(f.name)
                          for f in schema.fields])


def read_case_index_csv(spark: SparkSession, path: str) -> DataFrame:
    """A global index exported as CSV, typed again."""
    return read_typed_csv(spark, path, schemas.GLOBAL_INDEX)


def read_judge_profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """A study's judge profile exported as CSV, typed again."""
    return read_typed_csv(spark, path, schemas.JUDGE_PROFILE)


def _csv_cells(line: Column) -> Column:
    """The cells of one CSV line, unquoted."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("(?:[^"]|"")*"|[^,]*)'), F.lit(1))
    return F.transform(cells, lambda c: F.when(
        c.startswith('"'), F.replace(c.substr(F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))).otherwise(c))


def caseload_sheet_rows(sheets: DataFrame, preamble_lines: int = 4) -> DataFrame:
    """The data rows of pending-caseload sheets, given as whole CSV files in column ``text``.

    ``preamble_lines`` lines come before the header.  Columns other than
    ``abbreviation``, ``civil``, ``criminal`` and ``total`` (such as trailing
    ones without a name) are ignored; an empty cell is empty text.
    """
    lines = F.split("text", r"\r?\n")
    rows = sheets.select(_csv_cells(F.get(lines, F.lit(preamble_lines))).alias("header"),
                         F.explode(F.slice(lines, preamble_lines + 2, F.size(lines))).alias("line"))
    cells = rows.where(F.col("line") != "").select("header", _csv_cells(F.col("line")).alias("cells"))
    return cells.select(*[F.get("cells", F.array_position("header", F.lit(name)).cast("int") - 1).alias(name)
                          for name in ("abbreviation", "civil", "criminal", "total")])


def read_pending_caseload_sheet(spark: SparkSession, path: str, preamble_lines: int = 4
                                ) -> DataFrame:
    """The pending-caseload sheet's rows as text; ``#N/A`` is null."""
    rows = caseload_sheet_rows(spark.read.text(path, wholetext=True).toDF("text"), preamble_lines)
    return rows.select(*[F.nullif(F.col(n) if n == "abbreviation" else trim_white_space(F.col(n)),
                                  F.lit("#N/A")).alias(n) for n in rows.columns])
