"""Build a study's three stored tables: case index, mentions, judge profile.

Tables are built in order; each is read back from storage by the next, so the
stored tables always agree with one another.  Without ``reset`` a table that
already has a committed snapshot is kept, unless the table before it has
changed since: each table records the version it was made from, so a later
table never describes an older cohort.  Each write is atomic (see ``docketlens.sources.store``): a run
stopped part way leaves the tables it finished plus uncommitted leftovers,
and running it again completes the rest, ending with the same tables as one
uninterrupted run.

Studies can be built from the stored index (``docketlens.plans.index_store``)
instead of the documents.  The case index then records the index's version too, so a
study is rebuilt when the index has changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketlens.operators.scope import SETTLEMENT, Scope, load_scope
from docketlens.plans.catalog import DocketData
from docketlens.plans.judges import judge_profile_of, study_mentions_of
from docketlens.plans.scopes import DEFAULT_SCOPE_NAME
from docketlens.session import scratch_folder
from docketlens.sources import store

STUDY_TABLES = ("case_index", "judges", "processed_judges")

# The property that names the version of the table before.
MADE_FROM = "made_from"


def study_table_path(out_root: str, table: str) -> str:
    return f"{out_root.rstrip('/')}/{table}"


def _write_study(data: DocketData, cases: DataFrame, out_root: str, reset: bool = False,
                 last: str = STUDY_TABLES[-1]) -> None:
    """Write the study tables of ``cases``, up to ``last``, that are missing or outdated, or all with ``reset``."""
    spark = data.spark
    paths = {t: study_table_path(out_root, t) for t in STUDY_TABLES}

    def build(table: str) -> DataFrame:
        if table == "case_index":
            return cases
        cohort = store.read_table(spark, paths["case_index"])
        if table == "judges":
            return study_mentions_of(data, cohort)
        return judge_profile_of(data, cohort, store.read_table(spark, paths["judges"]))

    parent = store.table_version(spark, data.index_path) if data.index_path else None
    for table in STUDY_TABLES[:STUDY_TABLES.index(last) + 1]:
        made_from = store.table_properties(spark, paths[table]).get(MADE_FROM)
        if reset or not store.table_exists(spark, paths[table]) or parent and made_from != parent:
            store.write_table(build(table), paths[table], properties={MADE_FROM: parent or "documents"})
        parent = store.table_version(spark, paths[table])


def build_study(spark: SparkSession, root: str, out_root: str, scope: Scope = SETTLEMENT,
                reset: bool = False, index_path: str | None = None) -> DataFrame:
    """Write the study tables under ``out_root``; returns (table_name, rows) per table.

    With ``index_path`` the cases come from the index stored there.
    """
    data = DocketData(spark, root, index_path)
    _write_study(data, scope.apply(data.index), out_root, reset)
    counts = [(t, read_study_table(spark, out_root, t).count()) for t in STUDY_TABLES]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def reset_and_verify(spark: SparkSession, root: str, out_root: str, scope: Scope,
                     fresh_root: str | None = None) -> DataFrame:
    """Rebuild a stored study for a new scope and compare it with one built from nothing.

    One row per table: ``old_rows`` before, ``rows`` and distinct ``cases`` after,
    and ``stale_rows``, those that only one of the rebuilt and the new table has.
    The new study is written to ``fresh_root`` (default: the shared scratch space).
    """
    fresh_root = fresh_root or scratch_folder(spark, "fresh-study")
    old = {t: read_study_table(spark, out_root, t).count() for t in STUDY_TABLES}
    build_study(spark, root, out_root, scope, reset=True)
    build_study(spark, root, fresh_root, scope)
    report = []
    for table in STUDY_TABLES:
        rebuilt, fresh = (read_study_table(spark, folder, table) for folder in (out_root, fresh_root))
        stale = rebuilt.exceptAll(fresh).count() + fresh.exceptAll(rebuilt).count()
        report.append((table, old[table], rebuilt.count(), rebuilt.select("ucid").distinct().count(), stale))
    return spark.createDataFrame(
        report, "table_name string, old_rows bigint, rows bigint, cases bigint, stale_rows bigint")


def read_study_table(spark: SparkSession, out_root: str, table: str) -> DataFrame:
    """A stored study table by name (``case_index``, ``judges``, ``processed_judges``).

    A table whose predecessor was written again since describes an older cohort and is refused.
    """
    path, place = study_table_path(out_root, table), STUDY_TABLES.index(table)
    if place:
        parent = store.table_version(spark, study_table_path(out_root, STUDY_TABLES[place - 1]))
        if store.table_properties(spark, path).get(MADE_FROM) != parent:
            raise LookupError(f"the table {table} at {out_root} is outdated or missing; build the study again")
    return store.read_table(spark, path)


def _stored(data: DocketData, scope: Scope, table: str, out_root: str | None) -> DataFrame:
    out_root = out_root or scratch_folder(data.spark, "study")
    _write_study(data, scope.apply(data.index), out_root, reset=True, last=table)
    return read_study_table(data.spark, out_root, table)


def case_index(spark: SparkSession, root: str, out_root: str | None = None,
               scope_name: str = DEFAULT_SCOPE_NAME) -> DataFrame:
    """Write the cases of a declared scope as a study's case index, in place of an earlier one."""
    data = DocketData(spark, root)
    return _stored(data, load_scope(data.scope_table, scope_name), "case_index", out_root)


def study_mentions(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the settlement study's mentions; a judge profile made from earlier ones is refused from then on."""
    return _stored(DocketData(spark, root), SETTLEMENT, "judges", out_root)


def judge_profile(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the settlement study's judge profile, with the tables it is made from."""
    return _stored(DocketData(spark, root), SETTLEMENT, "processed_judges", out_root)
