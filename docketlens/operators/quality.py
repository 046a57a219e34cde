"""Validation reports: rows that later steps cannot use, and why.

Exact repeats are recognised by a digest of the whole row, so de-duplication shuffles a few narrow columns
instead of whole documents with their docket texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlens.functions.dates import iso_date, with_parsed_dates


def row_fingerprint(df: DataFrame) -> Column:
    """A digest of all columns of ``df``; nulls, empty values and columns stay apart."""
    return F.sha2(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}), 256)


def _reasons(*pairs: tuple[Column, str]) -> Column:
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for cond, name in pairs]),
                    lambda r: r.isNotNull())


def flagged_documents(docs: DataFrame) -> DataFrame:
    """Whole documents with unusable dates, stamps or arrays, the reasons and a row digest.

    Documents are judged where they lie, so nothing is shuffled.
    """
    filing, terminating = F.col("filing_date"), F.col("terminating_date")
    checked = with_parsed_dates(
        docs.withColumn("row_digest", row_fingerprint(docs)),
        {"_filing": (filing, "date"), "_terminating": (terminating, "date"),
         "_download": (F.col("download_timestamp"), "timestamp")})
    reasons = _reasons(
        (filing.isNotNull() & F.col("_filing").isNull(), "bad_filing_date"),
        (terminating.isNotNull() & F.col("_terminating").isNull(), "bad_terminating_date"),
        (F.col("_download").isNull(), "bad_download_timestamp"),
        (F.col("docket").isNull(), "null_docket"),
        (F.col("parties").isNull(), "null_parties"))
    return (checked.select(*docs.columns, "row_digest", reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def case_quarantine(flagged: DataFrame) -> DataFrame:
    """Each distinct flagged document's id, download stamp and reasons."""
    return (flagged.select("ucid", "download_timestamp", "reasons", "row_digest")
            .dropDuplicates(["row_digest"]).drop("row_digest"))


def duplicate_case_versions(docs: DataFrame) -> DataFrame:
    """Cases held by more than one document: documents, distinct versions, latest stamp."""
    keyed = docs.select("ucid", "download_timestamp", row_fingerprint(docs).alias("_fp"))
    per_case = (with_parsed_dates(keyed, {"ts": (F.col("download_timestamp"), "timestamp")})
                .groupBy("ucid")
                .agg(F.count(F.lit(1)).alias("documents"),
                     F.countDistinct("_fp").alias("versions"),
                     F.max("ts").alias("latest_download")))
    return per_case.where(F.col("documents") > 1)


def mention_orphans(mentions: DataFrame, docs: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Mentions naming no known case, no judge, or a judge missing from the crosswalk."""
    known_cases = docs.select("ucid").distinct().withColumn("_case", F.lit(True))
    known_judges = (crosswalk.where(F.col("sjid").isNotNull()).select("sjid").distinct()
                    .withColumn("_judge", F.lit(True)))
    joined = (mentions.select("line_no", "ucid", "sjid")
              .join(known_cases, on="ucid", how="left")
              .join(known_judges, on="sjid", how="left"))
    problem = (F.when(F.col("_case").isNull(), F.lit("unknown_case"))
               .when(F.col("sjid").isNull(), F.lit("null_sjid"))
               .when(F.col("_judge").isNull(), F.lit("unknown_sjid")))
    return (joined.select("line_no", "ucid", "sjid", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def scope_checks(scopes: DataFrame, directory: DataFrame) -> DataFrame:
    """Scopes with bad dates, an empty date range or courts missing from the directory."""
    lo, hi = F.col("min_date"), F.col("max_date")
    courts = directory.select(F.col("abbreviation").alias("_court"), F.lit(True).alias("_known"))
    unknown = (scopes.select("scope_name", F.explode("exclude_courts").alias("_court"))
               .join(courts, on="_court", how="left")
               .groupBy("scope_name")
               .agg(F.max(F.col("_known").isNull()).alias("_unknown_court")))
    checked = scopes.join(unknown, on="scope_name", how="left")
    reasons = _reasons(
        ((lo.isNotNull() & iso_date(lo).isNull()) | (hi.isNotNull() & iso_date(hi).isNull()),
         "bad_date"),
        (F.coalesce(iso_date(lo) > iso_date(hi), F.lit(False)), "empty_range"),
        (F.coalesce(F.col("_unknown_court"), F.lit(False)), "unknown_court"))
    return (checked.select("scope_name", reasons.alias("reasons"))
            .where(F.size("reasons") > 0))
