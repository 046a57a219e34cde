"""Suits that a plaintiff brings against the same defendant again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketlens.sources.scratch import saved


def _recurring_names(names: DataFrame, party_type: str) -> DataFrame:
    """Per case, the names of its parties of one type that cases of other days have, too."""
    names = names.where(F.col("party_type") == party_type).drop("party_type")
    recurring = (names.groupBy("name").agg(F.min("filing_date").alias("first"), F.max("filing_date").alias("last"))
                 .where("first < last").select("name"))
    return names.join(recurring, on="name", how="left_semi").withColumnRenamed("name", party_type)


def refiled_cases(index: DataFrame, parties: DataFrame) -> DataFrame:
    """Cases with an earlier suit between a plaintiff and a defendant of the same names, and that suit.

    Of several earlier suits the latest counts; of those filed on one day, the one with
    the first ``ucid``.  Names are compared in lower case without white space at their
    ends.  A case without a filing date takes no part.

    Cases are never paired with each other.  Each pair of names keeps one suit per day,
    and a case looks up the day before its own, so a pair of names that very many cases
    share costs a row per day and not one per pair of cases.
    """
    pair = ["plaintiff", "defendant"]
    cases = index.where(F.col("filing_date").isNotNull()).select("ucid", "filing_date", "is_closed")
    name = F.btrim(F.lower("name"), F.lit(" \t\r\n"))
    names = (parties.where(F.col("party_type").isin(*pair)).select("ucid", "party_type", name.alias("name"))
             .where("name != ''").distinct().join(cases, on="ucid"))
    # Read several times below; the documents are only read for it once.
    names = saved(names, "party-names")
    suits = _recurring_names(names, "plaintiff").join(
        _recurring_names(names, "defendant").select("ucid", "defendant"), on="ucid")
    days = suits.groupBy(*pair, "filing_date").agg(F.min(F.struct("ucid", "is_closed")).alias("suit"))
    before = F.lag(F.struct("filing_date", "suit")).over(Window.partitionBy(*pair).orderBy("filing_date"))
    earlier = days.select(*pair, "filing_date", before.alias("before")).where("before IS NOT NULL")
    nearest = F.min(F.struct(F.date_diff("filing_date", "before.filing_date").alias("days"), "before.suit"))
    return (suits.join(earlier, on=[*pair, "filing_date"]).groupBy("ucid").agg(nearest.alias("n"))
            .select("ucid", F.col("n.suit.ucid").alias("previous_ucid"), F.col("n.days").alias("days_between"),
                    F.col("n.suit.is_closed").alias("previous_closed")))
