"""Many studies in three stored tables, and the registry that opens them by name.

Below one root lie::

    index             the case index, in buckets (``docketlens.plans.index_store``)
    case_index        the cases of every study
    judges            the judge mentions of those cases
    processed_judges  their judge profiles
    registry          one row per study: its scope, and the version of each table that holds it

Each table is split by study and by hash of ``ucid``.  Building any number of studies
writes each table once, and a new crawl rewrites only the parts of the cases it
changed.  A study is read at its registered versions, and the registry is written
last: whoever opens a study sees three tables that belong together, also after a
stop part way, and running the same job again completes it.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketlens import schemas
from docketlens.operators import reports
from docketlens.operators.scope import Scope, tag_scopes
from docketlens.plans import index_store
from docketlens.plans.catalog import DocketData
from docketlens.plans.judges import judge_profile_of, study_mentions_of
from docketlens.session import scratch_folder
from docketlens.sources import store
from docketlens.sources.scratch import saved

PART = "part"
# Parts of each study; a case's part follows from its id alone.
STUDY_PARTS = 16
_NAME = T.StructField("scope_name", T.StringType())
_MENTIONS = T.StructType([f for f in schemas.JUDGE_MENTION.fields if f.name not in ("docket_index", "entity_text")]
                         + [T.StructField("fjc_nid", T.LongType())])
TABLES = {name: T.StructType([_NAME, *schema.fields]) for name, schema in (
    ("case_index", schemas.GLOBAL_INDEX), ("judges", _MENTIONS), ("processed_judges", schemas.JUDGE_PROFILE))}
REGISTRY = T.StructType([*schemas.STUDY_SCOPE.fields, T.StructField("versions", T.MapType(T.StringType(), T.StringType()))])


class StudyNameTaken(ValueError):
    """Another study is already registered under the name."""


def _path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def _part() -> Column:
    """Where a study's case is stored: the study's digest and the case's part of it."""
    return F.concat(F.md5("scope_name"), F.lit("-"), F.pmod(F.xxhash64("ucid"), F.lit(STUDY_PARTS)).cast("string"))


def scope_rows(spark: SparkSession, scopes: dict[str, Scope]) -> DataFrame:
    """Named scopes as a table like ``study_scopes``."""
    rows = [(name, s.case_type, s.min_date and str(s.min_date), s.max_date and str(s.max_date), s.closed_only,
             list(s.exclude_courts), list(s.exclude_nos_codes)) for name, s in scopes.items()]
    return spark.createDataFrame(rows, schemas.STUDY_SCOPE)


def registry(spark: SparkSession, studies: str) -> DataFrame:
    """All registered studies: name, scope, and the version of each table."""
    path = _path(studies, "registry")
    return store.read_table(spark, path) if store.table_exists(spark, path) else spark.createDataFrame([], REGISTRY)


def _versions(spark: SparkSession, studies: str) -> dict[str, str]:
    """The registered version of each table; all studies share them."""
    held = registry(spark, studies).select("versions").first()
    return held.versions if held else {}


def _register(spark: SparkSession, studies: str, scopes: DataFrame, versions: dict[str, str], read: str | None) -> None:
    """Add studies, and move all to the given versions of the tables, which hold the others unchanged.

    ``read`` is the version of the registry that the job began with.
    """
    path, fields = _path(studies, "registry"), schemas.STUDY_SCOPE.fieldNames()
    others = registry(spark, studies).join(scopes.select("scope_name"), on="scope_name", how="left_anti")
    now = F.from_json(F.lit(json.dumps(versions)), REGISTRY["versions"].dataType)
    rows = others.select(*fields).unionByName(scopes.select(*fields)).withColumn("versions", now)
    if store.table_version(spark, path) != read:
        raise store.OutdatedWrite(f"the studies at {studies} have changed meanwhile; run the job again")
    store.write_table(rows.coalesce(1), path)


def _refuse_other_scopes(spark: SparkSession, studies: str, scopes: DataFrame) -> None:
    def criteria(df: DataFrame, name: str) -> DataFrame:
        return df.select("scope_name", F.to_json(F.struct(*schemas.STUDY_SCOPE.fieldNames()[1:])).alias(name))

    taken = (criteria(scopes, "new").join(criteria(registry(spark, studies), "held"), on="scope_name")
             .where("new != held").select("scope_name").first())
    if taken:
        raise StudyNameTaken(f"another study is registered as {taken.scope_name!r}")


def build_studies(spark: SparkSession, root: str, studies: str, scopes: DataFrame, index_path: str | None = None) -> None:
    """Build a study for every row of ``scopes`` below ``studies``, and register it.

    The cases come from the stored index at ``index_path``, or from one that is first made
    from the documents below ``root``.  A study built before is built again; a name
    held by a study with another scope stops the job before it writes.
    """
    read = store.table_version(spark, _path(studies, "registry"))
    _refuse_other_scopes(spark, studies, scopes)
    documents = DocketData(spark, root)
    if not index_path:
        index_path = _path(studies, "index")
        index_store.build_global_index(documents.docs, documents.court_dim, index_path, STUDY_PARTS)
    data = DocketData(spark, root, index_path)
    # One short row per study.
    digests = {r[0] for r in scopes.select(F.md5("scope_name")).collect()}
    held = _versions(spark, studies)

    def write(table: str, rows: DataFrame) -> str:
        before = store.partition_versions(spark, _path(studies, table), held[table]) if held else {}
        return _replace(studies, table, rows, held.get(table), [p for p in before if p.split("-")[0] in digests])

    cases = tag_scopes(data.index, scopes, schemas.GLOBAL_INDEX_COLUMNS)
    versions = {"case_index": write("case_index", cases)}
    cohorts = store.read_table(spark, _path(studies, "case_index"), version=versions["case_index"], schema=TABLES["case_index"])
    cohorts = cohorts.join(scopes.select("scope_name"), on="scope_name", how="left_semi")
    versions |= {table: write(table, rows) for table, rows in _judge_tables(data, cohorts).items()}
    _register(spark, studies, scopes, versions, read)


def _judge_tables(data: DocketData, cohorts: DataFrame) -> dict[str, DataFrame]:
    """Mentions and profiles of the cases of several studies; each case is looked up once."""
    once = cohorts.select("ucid", "last_entry_date").dropDuplicates(["ucid"])
    members = cohorts.select("scope_name", "ucid")
    mentions = study_mentions_of(data, once)
    return {"judges": members.join(mentions, on="ucid"),
            "processed_judges": members.join(judge_profile_of(data, once, mentions), on="ucid")}


def _replace(studies: str, table: str, rows: DataFrame, held: str | None, parts: list[str]) -> str:
    """Write rows in place of some parts of the table's registered version; returns the new version."""
    rows, path = rows.select(*TABLES[table].fieldNames(), _part().alias(PART)), _path(studies, table)
    if held is None:
        return store.write_table(rows, path, partition_by=PART)
    return store.replace_partitions(rows, path, partitions=parts, base=held)


def open_study(spark: SparkSession, studies: str, name: str, table: str = "case_index") -> DataFrame:
    """A table of the study registered as ``name``; only that study's parts are read."""
    held = registry(spark, studies).where(F.col("scope_name") == name).select("versions", F.md5("scope_name").alias("digest")).first()
    if held is None:
        raise LookupError(f"no study is registered as {name!r}")
    path, version = _path(studies, table), held.versions[table]
    parts = [p for p in store.partition_versions(spark, path, version) if p.startswith(held.digest)]
    rows = store.read_table(spark, path, parts, version, TABLES[table])
    return rows.where(F.col("scope_name") == name).drop("scope_name")


def open_all(spark: SparkSession, studies: str, table: str) -> DataFrame:
    """The rows of all registered studies in a table, after their ``scope_name``."""
    held = _versions(spark, studies)
    if not held:
        return spark.createDataFrame([], TABLES[table])
    return store.read_table(spark, _path(studies, table), version=held[table], schema=TABLES[table])


def refresh_studies(spark: SparkSession, root: str, studies: str, new_docs: DataFrame, index_path: str | None = None) -> DataFrame:
    """Merge a crawl into the stored index and bring all registered studies up to date.

    Returns ``scope_name``, ``ucid`` and ``change``: ``entered``, ``left`` or
    ``updated``.  Only the crawl's cases are compared, and only parts with changed ones are
    written.  After a stop, running it again completes the studies.
    """
    index_path = index_path or _path(studies, "index")
    data = DocketData(spark, root, index_path)
    read, held = store.table_version(spark, _path(studies, "registry")), _versions(spark, studies)
    crawled = saved(new_docs.select("ucid").distinct(), "crawled-cases")
    index_store.upsert_global_index(spark, index_path, new_docs, data.court_dim)
    scopes = registry(spark, studies).select(*schemas.STUDY_SCOPE.fieldNames())
    cases = index_store.read_cases(spark, index_path, data.court_dim, crawled)
    after = saved(tag_scopes(cases, scopes, schemas.GLOBAL_INDEX_COLUMNS), "refreshed-cases")
    before = open_all(spark, studies, "case_index").join(crawled, on="ucid", how="left_semi")
    changed = saved(reports.changed_cases(before, after, ("scope_name", "ucid")), "changed-cases")
    # At most one row per part of a study.
    parts = sorted(r[0] for r in changed.select(_part()).distinct().collect())
    if parts:
        cohorts = after.join(changed, on=["scope_name", "ucid"], how="left_semi")
        versions = {}
        for table, rows in {"case_index": cohorts, **_judge_tables(data, cohorts)}.items():
            kept = store.read_table(spark, _path(studies, table), parts, held[table], TABLES[table])
            kept = kept.join(changed, on=["scope_name", "ucid"], how="left_anti").select(TABLES[table].fieldNames())
            versions[table] = _replace(studies, table, kept.unionByName(rows.select(kept.columns)), held[table], parts)
        _register(spark, studies, scopes, versions, read)
    return changed


def build_all_studies(spark: SparkSession, root: str, studies: str | None = None) -> DataFrame:
    """Build every declared study and return all judge profiles, after their ``scope_name``.

    The tables are written below ``studies`` (default: a new folder in the shared scratch space).
    """
    studies = studies or scratch_folder(spark, "studies")
    build_studies(spark, root, studies, DocketData(spark, root).scope_table)
    return open_all(spark, studies, "processed_judges")


def study_registry(spark: SparkSession, root: str, studies: str | None = None) -> DataFrame:
    """Build every declared study, then count rows and cases of each registered study's tables."""
    studies = studies or scratch_folder(spark, "studies")
    build_studies(spark, root, studies, DocketData(spark, root).scope_table)
    return table_sizes(spark, studies)


def table_sizes(spark: SparkSession, studies: str) -> DataFrame:
    """Rows and distinct cases of each table of each registered study."""
    names = registry(spark, studies).select("scope_name", F.explode(F.array(*map(F.lit, TABLES))).alias("table_name"))
    rows = None
    for table in TABLES:
        found = open_all(spark, studies, table).select("scope_name", F.lit(table).alias("table_name"), "ucid")
        rows = found if rows is None else rows.unionByName(found)
    # Counted by case first, so that a study with very many rows spreads over the tasks.
    sizes = (rows.groupBy("scope_name", "table_name", "ucid").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("scope_name", "table_name").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("cases")))
    return names.join(sizes, on=["scope_name", "table_name"], how="left").fillna(0, ["rows", "cases"])


def stored_nos_report(spark: SparkSession, studies: str, name: str = "pathways") -> DataFrame:
    """Cases per nature-of-suit code of a registered study, most frequent first; only its cases are read."""
    return reports.nos_histogram(open_study(spark, studies, name))
