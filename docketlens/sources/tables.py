"""Readers for the docket tables stored as Parquet under one root folder.

A table root holds one Parquet dataset per table, ``<root>/<name>.parquet``.
Each reader hands the scan the table's declared schema, so columns bind by
name (a stored file with extra or reordered columns reads the same way),
column pruning and filter push-down reach the scan, and no job is spent
inferring the schema from file footers.  Only ``case_docs`` with
``extra_fields`` infers the stored schema, to pass undeclared fields through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketlens import schemas
from docketlens.functions.dates import trim_white_space


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _typed(df: DataFrame, schema: T.StructType, keep_extra: bool = False) -> DataFrame:
    declared = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    extra = [F.col(c) for c in df.columns if c not in schema.fieldNames()] if keep_extra else []
    return df.select(*declared, *extra)


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """A stored table, read with ``schema`` when given (else the stored schema)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def _declared(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    return read_table(spark, root, name, schema)


def case_docs(spark: SparkSession, root: str, extra_fields: bool = False) -> DataFrame:
    """Crawled case documents, one per row, with their declared fields.

    With ``extra_fields`` the stored fields the schema does not declare pass
    through after the declared ones.
    """
    if extra_fields:
        return _typed(read_table(spark, root, "case_docs"), schemas.CASE_DOC, keep_extra=True)
    return _declared(spark, root, "case_docs", schemas.CASE_DOC)


def judge_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Judge mentions; ``line_no`` is the export's file order."""
    return _declared(spark, root, "judge_mentions", schemas.JUDGE_MENTION)


def judge_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """The judge entity -> biography id map, exact repeats collapsed."""
    return _declared(spark, root, "judge_crosswalk", schemas.JUDGE_CROSSWALK).distinct()


def judge_bios(spark: SparkSession, root: str) -> DataFrame:
    """Judge biographies, validated: ``nid`` must be present and unique.

    The check is part of the plan (a window count over ``nid``), so any job
    that reads biographies fails when the table breaks the rule.
    """
    bios = _declared(spark, root, "judge_bios", schemas.JUDGE_BIO)
    return validate_unique_key(bios, "nid", "judge_bios")


def validate_unique_key(df: DataFrame, key: str, table: str) -> DataFrame:
    """Fail the job when ``key`` is null or repeated; rows pass unchanged."""
    copies = F.count(F.lit(1)).over(Window.partitionBy(key))
    bad = F.col(key).isNull() | (copies > 1)
    message = F.concat(F.lit(f"{table}: {key} must be present and unique, found "),
                       F.coalesce(F.col(key).cast("string"), F.lit("null")))
    return df.withColumn(key, F.when(bad, F.raise_error(message).cast(
        df.schema[key].dataType)).otherwise(F.col(key)))


def court_directory(spark: SparkSession, root: str) -> DataFrame:
    return _declared(spark, root, "court_directory", schemas.COURT_DIRECTORY)


def pending_caseload(spark: SparkSession, root: str) -> DataFrame:
    return _declared(spark, root, "pending_caseload", schemas.PENDING_CASELOAD)


def study_scopes(spark: SparkSession, root: str) -> DataFrame:
    return _declared(spark, root, "study_scopes", schemas.STUDY_SCOPE)


def read_court_directory(directory: DataFrame) -> DataFrame:
    """The directory under the index's names: court, court_name, circuit, district."""
    return directory.select(F.col("abbreviation").alias("court"),
                            F.col("name").alias("court_name"),
                            F.col("circuit"),
                            F.col("cardinal").alias("district"))


def integer_text(c) -> F.Column:
    """A count written as text: digits (after trimming) become a bigint, else null."""
    text = trim_white_space(c)
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def read_pending_caseload(pending: DataFrame) -> DataFrame:
    """Pending caseloads with trimmed court codes and integer counts (``#N/A`` is null)."""
    return pending.select(trim_white_space(F.col("abbreviation")).alias("court"),
                          integer_text(F.col("civil")).alias("pending_cases_civil"),
                          integer_text(F.col("criminal")).alias("pending_cases_criminal"))
