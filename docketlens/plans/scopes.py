"""Study cohorts: declarative scopes applied to the global index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens.operators import quality
from docketlens.operators import reports
from docketlens.operators import scope as scope_ops
from docketlens.plans.catalog import DocketData

# The scope ``case_index`` selects when no name is given.
DEFAULT_SCOPE_NAME = "labor_closed_2018_2020"


def case_index(spark: SparkSession, root: str,
               scope_name: str = DEFAULT_SCOPE_NAME) -> DataFrame:
    """Indexed cases of one scope read from the scope table."""
    data = DocketData(spark, root)
    return scope_ops.load_scope(data.scope_table, scope_name).apply(data.index)


def pathways_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Civil cases filed 2016-2017 outside bankruptcy, immigration, prisoner and SSA suits."""
    return DocketData(spark, root).pathways


def settlement_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Closed pathways cases, also without foreclosures."""
    return DocketData(spark, root).settlement


def nos_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Settlement cases per nature-of-suit code, most frequent first."""
    return reports.nos_histogram(scope_ops.SETTLEMENT.apply(DocketData(spark, root).plain_index))


def scope_case_type(spark: SparkSession, root: str, case_type: str | None = "cr") -> DataFrame:
    """Indexed cases of one case type."""
    return scope_ops.Scope(case_type=case_type).apply(
        DocketData(spark, root).plain_index).select("ucid", "case_type")


def scope_filing_dates(spark: SparkSession, root: str, min_date: str | None = "2016-01-01",
                       max_date: str | None = "2017-12-31") -> DataFrame:
    """Indexed cases filed within inclusive, optional date bounds."""
    return scope_ops.Scope(min_date=min_date, max_date=max_date).apply(
        DocketData(spark, root).plain_index).select("ucid", "filing_date")


def scope_closed_only(spark: SparkSession, root: str, closed_only: bool = True) -> DataFrame:
    """Indexed cases that are closed."""
    return scope_ops.Scope(closed_only=closed_only).apply(
        DocketData(spark, root).plain_index).select("ucid", "is_closed")


def scope_exclude_courts(spark: SparkSession, root: str,
                         exclude_courts: tuple[str, ...] = ("gxwd",)) -> DataFrame:
    """Indexed cases outside the listed courts (null courts kept)."""
    return scope_ops.Scope(exclude_courts=exclude_courts).apply(
        DocketData(spark, root).plain_index).select("ucid", "court")


def scope_exclude_nos(spark: SparkSession, root: str,
                      exclude_nos_codes: tuple[int, ...] = scope_ops.PATHWAYS_EXCLUDED_NOS
                      ) -> DataFrame:
    """Indexed cases outside the listed nature-of-suit codes (null codes kept)."""
    return scope_ops.Scope(exclude_nos_codes=exclude_nos_codes).apply(
        DocketData(spark, root).plain_index).select("ucid", "nature_suit_code")


def scope_predicate(spark: SparkSession, root: str) -> DataFrame:
    """Every (scope, case) pair such that the case meets the scope."""
    data = DocketData(spark, root)
    return scope_ops.tag_scopes(data.plain_index, data.scope_table, ["ucid"])


def cohort_sizes_by_scope(spark: SparkSession, root: str) -> DataFrame:
    """Cases and closed cases of every declared scope."""
    data = DocketData(spark, root)
    tagged = scope_ops.tag_scopes(data.plain_index, data.scope_table, ["ucid", "is_closed"])
    return reports.cohort_sizes(tagged, data.scope_table)


def scope_nos_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Nature-of-suit histogram of every declared scope."""
    data = DocketData(spark, root)
    tagged = scope_ops.tag_scopes(data.plain_index, data.scope_table, ["ucid", "nature_suit_code"])
    return (tagged.where(F.col("nature_suit_code").isNotNull())
            .groupBy("scope_name", "nature_suit_code").agg(F.count(F.lit(1)).alias("cases")))


def scope_checks(spark: SparkSession, root: str) -> DataFrame:
    """Scopes with bad dates, empty ranges or unknown courts, and why."""
    data = DocketData(spark, root)
    return quality.scope_checks(data.scope_table, data.directory)
