"""When, and in which order, named events first show on a case's docket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlens.functions.dates import with_parsed_dates
from docketlens.operators.cases import case_features, latest_documents
from docketlens.operators.scope import Scope

EVENTS = ("answer", "settlement", "dismissal", "judgment")


def _shows(text: Column, word: str) -> Column:
    """Whether a text has ``word`` with no letter or digit next to it, in any case of A-Z."""
    return text.rlike(rf"(?i)(?<![\p{{L}}\p{{Nd}}])\Q{word}\E(?![\p{{L}}\p{{Nd}}])")


def _dates(word: str) -> Column:
    """Dates of the entries that show ``word``."""
    return F.transform(F.filter("docket", lambda entry: _shows(entry["docket_text"], word)),
                       lambda entry: entry["date_filed"])


def case_event_timing(docs: DataFrame, events: tuple[str, ...] = EVENTS) -> DataFrame:
    """Per case and event: the entries that show it, the earliest date, and days since filing.

    Entries are searched where the documents lie; only the dates of those that
    show an event are shuffled, never the docket texts.
    """
    found = F.array(*[F.struct(F.lit(word.lower()).alias("event"), _dates(word).alias("dates"))
                      for word in events])
    # Unlike explode, explode_outer adds no test of the array to the plan, which would search the entries twice.
    entries = (latest_documents(docs).select("ucid", "filing_date", F.explode_outer(found).alias("e"))
               .select("ucid", "filing_date", "e.event", F.explode("e.dates").alias("date_filed")))
    dated = with_parsed_dates(entries, {"date_filed": (F.col("date_filed"), "date"),
                                        "filing_date": (F.col("filing_date"), "date")})
    first = F.min("date_filed")
    return dated.groupBy("ucid", "event").agg(
        F.count(F.lit(1)).alias("entries"), first.alias("first_date"),
        F.date_diff(first, F.first("filing_date")).alias("days_from_filing"))


def _pathway(texts: Column, events: tuple[str, ...]) -> Column:
    """The events that a docket's entries show, in the order of their first entries."""
    def first(word: str) -> Column:
        return F.array_position(F.transform(texts, lambda text: F.coalesce(_shows(text, word), F.lit(False))), True)

    words = dict.fromkeys(word.lower() for word in events)
    found = F.array(*[F.struct(first(word).alias("entry"), F.lit(order).alias("order"), F.lit(word).alias("word"))
                      for order, word in enumerate(words)])
    shown = F.array_sort(F.filter(found, lambda event: event["entry"] > 0))
    return F.array_join(F.transform(shown, lambda event: event["word"]), " > ")


def case_pathways(docs: DataFrame, cohort: Scope, events: tuple[str, ...] = EVENTS) -> DataFrame:
    """The cohort's cases by the order in which events first show on their dockets.

    Whether a case belongs to the cohort is read off its document, so dockets are
    searched where they lie, only those of the cohort, and never shuffled.  The exact
    median keeps a count per number of days, not per case.
    """
    cases = cohort.apply(case_features(latest_documents(docs), carry=("docket",)))
    days = F.date_diff("terminating_date", "filing_date")
    return (cases.select(_pathway(F.col("raw_docket.docket_text"), events).alias("pathway"), "is_closed", days.alias("days"))
            .groupBy("pathway")
            .agg(F.count(F.lit(1)).alias("cases"), F.count_if("is_closed").alias("closed_cases"),
                 F.percentile("days", F.lit(0.5)).alias("median_days")))
