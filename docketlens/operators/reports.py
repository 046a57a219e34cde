"""Reports over the case index and judge tables.

All are grouped aggregations with a map-side partial step; the few that need
order within a group (rolling totals, top-k) window over already aggregated
rows, whose number per group is bounded (months per court, judges per court).
Distinct counts of judges use mergeable sketches built before the join, so a
court holding a large share of cases never gathers raw mentions in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Sketch size for approximate distinct counts: 2^14 buckets, about 0.8%
# relative standard error.
HLL_LG_CONFIG_K = 14
# Accuracy parameter of the approximate quantiles: rank error of at most
# 1/10000 of the group's size.
QUANTILE_ACCURACY = 10_000


def nos_histogram(cohort: DataFrame) -> DataFrame:
    """Cases per non-null nature-of-suit code, most frequent first."""
    return (cohort.where(F.col("nature_suit_code").isNotNull())
            .groupBy("nature_suit_code").agg(F.count(F.lit(1)).alias("cases"))
            .orderBy(F.desc("cases"), F.asc("nature_suit_code")))


def case_counts_by_court_year(index: DataFrame) -> DataFrame:
    return (index.groupBy("court", F.year("filing_date").alias("filing_year"), "case_type")
            .agg(F.count(F.lit(1)).alias("cases"),
                 F.count_if(F.col("is_closed")).alias("closed_cases"),
                 F.count_if(F.col("has_pro_se_party")).alias("pro_se_cases")))


def pro_se_rate_by_court(index: DataFrame) -> DataFrame:
    per_court = index.groupBy("court").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(F.col("has_pro_se_party")).alias("pro_se_cases"))
    return per_court.withColumn(
        "pro_se_share", F.col("pro_se_cases").cast("double") / F.col("cases").cast("double"))


def monthly_filings_rolling(index: DataFrame) -> DataFrame:
    """Filings per court and month with the total of that month and the two before."""
    monthly = (index.where(F.col("filing_date").isNotNull())
               .groupBy("court", F.trunc("filing_date", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("filings")))
    month_no = F.year("month") * 12 + F.month("month")
    trailing = (Window.partitionBy("court").orderBy(month_no).rangeBetween(-2, 0))
    return monthly.withColumn("filings_3m", F.sum("filings").over(trailing))


def pending_cases_by_month(index: DataFrame) -> DataFrame:
    """Per court and month: cases filed, terminated, and pending on the month's last day.

    A case is pending from its filing until the day before its termination, or without
    end if it is open.  It adds at most one row for each of these two months, and the
    backlog is the running total of their changes.
    """
    filed, ended = F.trunc("filing_date", "month"), F.trunc("terminating_date", "month")
    counted = F.when(ended.isNull(), ~F.col("is_closed")).otherwise(ended > filed).cast("int")
    moves = F.array(
        F.struct(filed.alias("month"), F.lit(1).alias("filed"), F.lit(0).alias("terminated"), counted.alias("change")),
        F.struct(ended.alias("month"), F.lit(0).alias("filed"), F.lit(1).alias("terminated"), (-counted).alias("change")))
    monthly = (index.where(F.col("filing_date").isNotNull())
               .select("court", F.inline(moves)).where(F.col("month").isNotNull())
               .groupBy("court", "month")
               .agg(*[F.sum(c).alias(c) for c in ("filed", "terminated", "change")]))
    until = Window.partitionBy("court").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("court", "month", "filed", "terminated", F.sum("change").over(until).alias("pending"))


def caseload_coverage(index: DataFrame, court_dim: DataFrame, day: dt.date) -> DataFrame:
    """Each directory court's indexed cases pending on ``day``, beside its official caseload."""
    ended = F.col("terminating_date")
    pending = (F.col("filing_date") <= F.lit(day)) & F.when(ended.isNull(), ~F.col("is_closed")).otherwise(ended > F.lit(day))
    kinds = {"civil": "cv", "criminal": "cr"}
    indexed = index.where(pending & F.col("case_type").isin(*kinds.values())).groupBy("court").agg(
        *[F.count_if(F.col("case_type") == code).alias(f"indexed_{kind}") for kind, code in kinds.items()])
    both = court_dim.join(indexed, on="court", how="left").fillna(0, [f"indexed_{kind}" for kind in kinds])
    shares = [F.try_divide(F.col(f"indexed_{kind}"), F.col(f"pending_cases_{kind}")).alias(f"{kind}_coverage")
              for kind in kinds]
    return both.select("court", *[f"indexed_{kind}" for kind in kinds], *[f"pending_cases_{kind}" for kind in kinds], *shares)


def _durations(index: DataFrame) -> DataFrame:
    return (index.where(F.col("filing_date").isNotNull()
                        & F.col("terminating_date").isNotNull()
                        & F.col("nature_suit_code").isNotNull())
            .select("nature_suit_code",
                    F.datediff("terminating_date", "filing_date").alias("duration_days")))


def case_duration_by_nos(index: DataFrame) -> DataFrame:
    """Exact count, mean and median of days to termination per NOS code.

    The exact median keeps a count per distinct duration (days), so its memory
    follows the range of durations, not the number of cases.
    """
    return (_durations(index).groupBy("nature_suit_code")
            .agg(F.count(F.lit(1)).alias("cases"),
                 F.avg("duration_days").cast("double").alias("mean_days"),
                 F.percentile(F.col("duration_days"), F.lit(0.5)).cast("double")
                 .alias("median_days")))


def case_duration_quantiles(index: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles and 90th percentile of days to termination per NOS code."""
    q = F.percentile_approx(F.col("duration_days"), [0.25, 0.5, 0.75, 0.9], accuracy)
    return (_durations(index).groupBy("nature_suit_code")
            .agg(F.count(F.lit(1)).alias("cases"), q.alias("q"))
            .select("nature_suit_code", "cases",
                    *[F.col("q")[i].cast("int").alias(n)
                      for i, n in enumerate(["p25", "p50", "p75", "p90"])]))


def approx_distinct_judges_by_court(index: DataFrame, mentions: DataFrame,
                                    lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Indexed cases with a mention, and approximate distinct judges, per court.

    Mentions are first reduced to one HLL sketch per case, then joined to the
    index (one row per case on both sides), then sketches are merged per court.
    """
    per_case = mentions.groupBy("ucid").agg(
        F.hll_sketch_agg(F.col("sjid"), lg_config_k).alias("sk"))
    return (index.select("ucid", "court").join(per_case, on="ucid", how="inner")
            .groupBy("court")
            .agg(F.count(F.lit(1)).alias("cases"),
                 F.hll_union_agg(F.col("sk"), True).alias("sk"))
            .select("court", "cases", F.hll_sketch_estimate("sk").cast("bigint")
                    .alias("distinct_judges")))


def assigned_judge_caseload(assigned: DataFrame, index: DataFrame) -> DataFrame:
    """Cases, distinct courts and filing span per assigned judge."""
    pairs = (assigned.where(F.col("sjid").isNotNull()).select("ucid", "sjid")
             .join(index.select("ucid", "court", "filing_date"), on="ucid", how="inner"))
    return pairs.groupBy("sjid").agg(
        F.count(F.lit(1)).alias("cases"),
        F.countDistinct("court").alias("courts"),
        F.min("filing_date").alias("first_filing"),
        F.max("filing_date").alias("last_filing"))


def top_assigned_judges_by_court(assigned: DataFrame, index: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` assigned judges with most cases per court (ties by sjid)."""
    per_judge = (index.select("ucid", "court")
                 .join(assigned.where(F.col("sjid").isNotNull()).select("ucid", "sjid"),
                       on="ucid", how="inner")
                 .groupBy("court", "sjid").agg(F.count(F.lit(1)).alias("cases")))
    order = Window.partitionBy("court").orderBy(F.desc("cases"), F.asc("sjid"))
    return (per_judge.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("court", F.col("rank").cast("int"), "sjid", "cases"))


def nos_by_appointing_party(index: DataFrame, commissions: DataFrame) -> DataFrame:
    party = commissions.where(F.col("fjc_party_of_appointing_pres").isNotNull()).select(
        "ucid", "fjc_party_of_appointing_pres")
    return (index.where(F.col("nature_suit_code").isNotNull())
            .select("ucid", "nature_suit_code")
            .join(party, on="ucid", how="inner")
            .groupBy("nature_suit_code", "fjc_party_of_appointing_pres")
            .agg(F.count(F.lit(1)).alias("cases")))


def commission_share(cohort: DataFrame, commissions: DataFrame) -> DataFrame:
    """Per court: cohort cases, those with an assigned judge, those with a commission."""
    assigned = commissions.select("ucid", F.lit(True).alias("_assigned"),
                                  F.col("fjc_position_used").isNotNull().alias("_commissioned"))
    per_court = (cohort.select("ucid", "court")
                 .join(assigned, on="ucid", how="left")
                 .groupBy("court")
                 .agg(F.count(F.lit(1)).alias("cases"),
                      F.count_if(F.coalesce(F.col("_assigned"), F.lit(False))).alias("assigned"),
                      F.count_if(F.coalesce(F.col("_commissioned"), F.lit(False)))
                      .alias("commissioned")))
    return per_court.withColumn(
        "commissioned_share",
        F.col("commissioned").cast("double") / F.col("cases").cast("double"))


def cohort_sizes(tagged: DataFrame, scope_names: DataFrame) -> DataFrame:
    """Cases and closed cases per scope; scopes holding nothing get zeros.

    ``tagged`` carries ``scope_name`` and ``is_closed`` per (scope, case).
    """
    sizes = tagged.groupBy("scope_name").agg(
        F.count(F.lit(1)).alias("cases"), F.count_if(F.col("is_closed")).alias("closed_cases"))
    return (scope_names.select("scope_name").join(sizes, on="scope_name", how="left")
            .select("scope_name",
                    F.coalesce(F.col("cases"), F.lit(0)).cast("bigint").alias("cases"),
                    F.coalesce(F.col("closed_cases"), F.lit(0)).cast("bigint")
                    .alias("closed_cases")))


def changed_cases(before: DataFrame, after: DataFrame, keys: tuple[str, ...] = ("ucid",)) -> DataFrame:
    """Cases that only one of two cohorts holds, or that differ in any column, and how."""
    def rows(cohort: DataFrame, name: str) -> DataFrame:
        return cohort.select(*keys, F.struct(*[c for c in after.columns if c not in keys]).alias(name))

    change = (F.when(F.col("before").isNull(), "entered").when(F.col("after").isNull(), "left")
              .otherwise("updated"))
    return (rows(before, "before").join(rows(after, "after"), on=list(keys), how="full")
            .where(~F.col("before").eqNullSafe(F.col("after")))
            .select(*keys, change.alias("change")))
