"""The stored global index: full builds and merges of newly crawled documents.

The stored index is split into hash buckets of ``ucid``
(``pmod(xxhash64(ucid), buckets)``), one folder each.  A merge reads and
rewrites only the buckets its batch has cases in; the other buckets are left as
they are.

Court data is not stored: it is joined when the index is read, so a change of the
court directory needs no rewrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens.operators.cases import (CASE_FEATURE_COLUMNS, attach_courts, case_features,
                                        latest_versions)
from docketlens.sources import files, store


# The bucket column of the stored index, and the default number of buckets:
# enough that one bucket of a very large index stays a few hundred MB.
BUCKET_COLUMN = "index_bucket"
DEFAULT_BUCKETS = 1024
# Table property holding the number of buckets the index was written with.
BUCKETS_PROPERTY = "buckets"
# Table property naming the document column that the index keeps besides the features, if any.
KEPT_PROPERTY = "kept_column"
# Rows of a bucket are sorted by what scopes filter on most.
ORDER = ("case_type", "filing_date")


def index_bucket(buckets: int) -> F.Column:
    """The stored-index bucket of a case."""
    return F.pmod(F.xxhash64("ucid"), F.lit(buckets)).cast("int")


def _features(docs: DataFrame, kept: str | None) -> DataFrame:
    """The documents' features, and the kept column as it is."""
    features = case_features(docs, carry=(kept,) if kept else ())
    return features.withColumnRenamed(f"raw_{kept}", kept) if kept else features


def _columns(kept: str | None) -> list[str]:
    return [*CASE_FEATURE_COLUMNS, kept] if kept else CASE_FEATURE_COLUMNS


def _bucketed(cases: DataFrame, buckets: int) -> DataFrame:
    return cases.withColumn(BUCKET_COLUMN, index_bucket(buckets))


def _write_bucketed(cases: DataFrame, path: str, buckets: int, properties: dict[str, str]) -> None:
    store.write_table(_bucketed(cases, buckets), path, partition_by=BUCKET_COLUMN,
                      properties={BUCKETS_PROPERTY: str(buckets), **properties}, order=ORDER)


def read_global_index(spark: SparkSession, path: str, court_dim: DataFrame) -> DataFrame:
    """The stored index with today's court data."""
    return attach_courts(store.read_table(spark, path).select(*CASE_FEATURE_COLUMNS), court_dim)


def read_cases(spark: SparkSession, path: str, court_dim: DataFrame, ids: DataFrame) -> DataFrame:
    """The stored rows of the cases whose ``ucid`` is in ``ids``; only their buckets are read."""
    partitions = None
    if store.partition_column(spark, path) == BUCKET_COLUMN:
        partitions = touched_buckets(ids, int(store.table_properties(spark, path)[BUCKETS_PROPERTY]))
    cases = store.read_table(spark, path, partitions).select(*CASE_FEATURE_COLUMNS)
    return attach_courts(cases.join(ids.select("ucid").distinct(), on="ucid", how="left_semi"), court_dim)


def touched_buckets(cases: DataFrame, buckets: int) -> list[str]:
    """The buckets that hold cases; at most ``buckets`` rows reach the driver."""
    return sorted(str(r[0]) for r in cases.select(index_bucket(buckets)).distinct().collect())


def build_global_index(docs: DataFrame, court_dim: DataFrame, path: str,
                       buckets: int | None = DEFAULT_BUCKETS, kept: str | None = None) -> DataFrame:
    """Store the index of ``docs`` at ``path``, replacing an earlier one, and return it.

    Without ``buckets`` it is stored whole, for an index that takes no merges.
    ``kept`` names a column of the documents, of any type, that is stored beside the
    features (see ``read_kept_column``); later merges keep it too.
    """
    cases, properties = latest_versions(_features(docs, kept), _columns(kept)), {KEPT_PROPERTY: kept} if kept else {}
    if buckets:
        _write_bucketed(cases, path, buckets, properties)
    else:
        store.write_table(cases, path, properties=properties)
    return read_global_index(docs.sparkSession, path, court_dim)


def read_kept_column(spark: SparkSession, path: str) -> DataFrame:
    """``ucid`` and the column that the stored index keeps from each case's document."""
    return store.read_table(spark, path).select("ucid", store.table_properties(spark, path)[KEPT_PROPERTY])


def upsert_global_index(spark: SparkSession, index_path: str, new_docs: DataFrame,
                        court_dim: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge ``new_docs`` into the stored index and commit the result atomically.

    Only the buckets that hold cases of ``new_docs`` are read, merged and
    written again; the new bucket folders are written beside the old ones and
    committed in one step, so a stop part way leaves the previous index in
    place and a rerun of the same batch gives the same index.  If another merge
    commits in between, this one fails (``store.OutdatedWrite``) and can be run again.  ``buckets``
    applies when the index is first written; later merges keep the stored
    bucketing.  Returns the stored index.
    """
    if not store.table_exists(spark, index_path):
        return build_global_index(new_docs, court_dim, index_path, buckets)
    properties = store.table_properties(spark, index_path)
    kept = properties.get(KEPT_PROPERTY)
    columns = _columns(kept)
    incoming = _features(new_docs, kept).select(*columns)
    if store.partition_column(spark, index_path) != BUCKET_COLUMN:
        # An index stored whole (without buckets) is merged whole, once, and
        # stored in buckets from then on.
        stored = store.read_table(spark, index_path).select(*columns)
        _write_bucketed(latest_versions(stored.unionByName(incoming), columns), index_path, buckets, properties)
        return read_global_index(spark, index_path, court_dim)
    read_version = store.table_version(spark, index_path)
    count = int(properties[BUCKETS_PROPERTY])
    touched = touched_buckets(new_docs, count)
    if touched:
        stored = store.read_table(spark, index_path, partitions=touched).select(*columns)
        merged = latest_versions(stored.unionByName(incoming), columns)
        store.replace_partitions(_bucketed(merged, count), index_path, read_version, order=ORDER)
    return read_global_index(spark, index_path, court_dim)


def ingest_case_files(spark: SparkSession, folder: str, index_path: str, court_dim: DataFrame,
                      quarantine_path: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge a folder tree of JSON files, one case document each, into the stored index.

    The paths of files that hold no usable document are kept in a table at
    ``quarantine_path``.  Returns the stored index; ingesting a folder again
    changes nothing.
    """
    docs, unusable = files.parsed_case_files(spark, folder)
    store.write_table(unusable, quarantine_path)
    return upsert_global_index(spark, index_path, docs, court_dim, buckets)
