"""Case-document operators: per-document features and the global case index.

The index keeps, per ``ucid``, the latest crawled version.  All features are
computed map-side first, so the dedupe shuffle moves only narrow feature rows
and never the bulky docket texts.  The dedupe is an aggregation with a
map-side partial step: re-downloads of one case collapse before the shuffle,
and a case with very many copies costs one row per map task, not one task.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlens import schemas
from docketlens.functions import cases as fc
from docketlens.functions.dates import with_parsed_dates
from docketlens.sources.scratch import saved

# Index columns that come from the case document itself (the rest are court
# attributes joined on afterwards).
CASE_FEATURE_COLUMNS = [c for c in schemas.GLOBAL_INDEX_COLUMNS
                        if c not in schemas.COURT_COLUMNS]
_VERSION = "_version"
# Where a document is stored.
_PLACE = "struct(xxhash64(_metadata.file_path) AS file, _metadata.row_index AS row) AS _place"


# Only the entry dates are read from the docket (``docket.date_filed`` lets the
# Parquet scan skip the entry texts).
_ENTRY_DATES = "docket.date_filed"


def _first_date_text() -> Column:
    return F.try_element_at(F.col(_ENTRY_DATES), F.lit(1))


def _last_date_text() -> Column:
    return F.try_element_at(F.col(_ENTRY_DATES), F.lit(-1))


def docket_date_bounds(docs: DataFrame) -> DataFrame:
    return with_parsed_dates(
        docs.select("ucid", "download_timestamp", _first_date_text().alias("first_entry_date"),
                    _last_date_text().alias("last_entry_date")),
        {"first_entry_date": (F.col("first_entry_date"), "date"),
         "last_entry_date": (F.col("last_entry_date"), "date")})


def docket_entry_count(docs: DataFrame) -> DataFrame:
    return docs.select("ucid", "download_timestamp",
                       fc.entry_count(F.col(_ENTRY_DATES)).alias("num_entries"))


def pro_se_flag(docs: DataFrame) -> DataFrame:
    return docs.select("ucid", "download_timestamp",
                       fc.has_pro_se_party(F.col("parties")).alias("has_pro_se_party"))


def party_counts(docs: DataFrame) -> DataFrame:
    parties = F.col("parties")
    return docs.select("ucid", "download_timestamp",
                       fc.party_type_count(parties, "defendant").alias("num_defendants"),
                       fc.party_type_count(parties, "plaintiff").alias("num_plaintiffs"),
                       fc.party_count(parties).alias("num_parties"))


def drop_case_payload(docs: DataFrame) -> DataFrame:
    return docs.drop(*schemas.CASE_PAYLOAD_FIELDS)


def nature_suit_code(docs: DataFrame) -> DataFrame:
    return docs.select("ucid", "download_timestamp", "nature_suit",
                       fc.nature_suit_code(F.col("nature_suit")).alias("nature_suit_code"))


def closed_flag(docs: DataFrame) -> DataFrame:
    parsed = with_parsed_dates(docs.select("ucid", "download_timestamp", "terminating_date",
                                           "case_flags"),
                               {"_terminating": (F.col("terminating_date"), "date")})
    return parsed.select("ucid", "download_timestamp",
                         fc.is_closed(F.col("_terminating"), F.col("case_flags")).alias("is_closed"))


def parse_dates_lenient(docs: DataFrame) -> DataFrame:
    parsed = with_parsed_dates(
        docs.select("ucid", "download_timestamp", "filing_date", "terminating_date"),
        {"filing_date": (F.col("filing_date"), "date"),
         "terminating_date": (F.col("terminating_date"), "date"),
         "download_ts": (F.col("download_timestamp"), "timestamp")})
    return parsed.select("ucid", "download_timestamp", "filing_date", "terminating_date",
                         "download_ts")


def case_features(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One typed feature row per document (no dedupe, no court columns).

    ``carry`` names raw document columns kept alongside as ``raw_<name>``.
    """
    parties = F.col("parties")
    base = docs.select(
        "ucid", "court", "case_type", "filing_date", "terminating_date", "download_timestamp",
        "nature_suit", "case_flags", "case_name", "judge",
        _first_date_text().alias("first_entry_date"),
        _last_date_text().alias("last_entry_date"),
        fc.entry_count(F.col(_ENTRY_DATES)).alias("num_entries"),
        fc.has_pro_se_party(parties).alias("has_pro_se_party"),
        fc.party_type_count(parties, "defendant").alias("num_defendants"),
        fc.party_type_count(parties, "plaintiff").alias("num_plaintiffs"),
        fc.party_count(parties).alias("num_parties"),
        fc.nature_suit_code(F.col("nature_suit")).alias("nature_suit_code"),
        *[F.col(c).alias(f"raw_{c}") for c in carry])
    typed = with_parsed_dates(base, {
        "filing_date": (F.col("filing_date"), "date"),
        "terminating_date": (F.col("terminating_date"), "date"),
        "download_timestamp": (F.col("download_timestamp"), "timestamp"),
        "first_entry_date": (F.col("first_entry_date"), "date"),
        "last_entry_date": (F.col("last_entry_date"), "date"),
    })
    return typed.select(
        *CASE_FEATURE_COLUMNS[:CASE_FEATURE_COLUMNS.index("is_closed")],
        fc.is_closed(F.col("terminating_date"), F.col("case_flags")).alias("is_closed"),
        *[f"raw_{c}" for c in carry])


# Columns of the index that need neither the docket nor the parties.
PLAIN_COLUMNS = ["ucid", "download_timestamp", "court", "case_type", "filing_date",
                 "terminating_date", "nature_suit", "case_flags", "case_name", "judge",
                 "nature_suit_code", "is_closed"]
# What the version key compares, in order.
_KEY_COLUMNS = [*PLAIN_COLUMNS[1:], *[c for c in CASE_FEATURE_COLUMNS if c not in PLAIN_COLUMNS]]


def version_key(columns: list[str] = _KEY_COLUMNS) -> Column:
    """Order of versions of one case: parsed download time, then content.

    A null or unparseable stamp ranks lowest.  Copies downloaded at the same
    time are ordered by their feature values, column by column (nulls lowest),
    so every place that applies the rule (batch index, merges, streams,
    flattening) keeps the same copy.
    """
    return F.struct(*columns)


def latest_versions(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep, per ``ucid``, the row with the greatest version key.

    ``columns`` are the ones kept (default: the case feature columns).  The key
    holds the features themselves, so the greatest key is the row.  It is compared
    from left to right: what lies beyond the last column asked for cannot change
    the values before it, and is neither compared nor computed.
    """
    payload = [c for c in columns or CASE_FEATURE_COLUMNS if c != "ucid"]
    if set(payload) <= set(_KEY_COLUMNS):
        key = version_key(_KEY_COLUMNS[:1 + max(map(_KEY_COLUMNS.index, payload), default=0)])
        best = features.select("ucid", key.alias("_row")).groupBy("ucid").agg(F.max("_row").alias("_row"))
    else:
        best = (features
                .select("ucid", version_key().alias(_VERSION), F.struct(*payload).alias("_row"))
                .groupBy("ucid")
                .agg(F.max_by(F.col("_row"), F.col(_VERSION)).alias("_row")))
    return best.select("ucid", *[F.col("_row").getField(c).alias(c) for c in payload])


def attach_courts(index: DataFrame, court_dim: DataFrame) -> DataFrame:
    """Left-join court attributes on the exact court code."""
    return index.join(court_dim, on="court", how="left").select(*schemas.GLOBAL_INDEX_COLUMNS)


def global_index(docs: DataFrame, court_dim: DataFrame) -> DataFrame:
    """One typed row per case: latest version, docket/party features, court data."""
    return attach_courts(latest_versions(case_features(docs)), court_dim)


def latest_documents(docs: DataFrame) -> DataFrame:
    """The documents whose features the index keeps, whole, one per case.

    A document is known by its file and row.  Only cases with several documents are
    compared, and only their choices meet the documents again, so dockets and parties
    stay where they are unless even those choices are too many to send to every task.
    Of documents with equal features the one in the last place is taken, everywhere.
    Documents that do not come from files are first written to some.
    """
    try:
        placed = docs.selectExpr("*", _PLACE)
    except AnalysisException:
        placed = saved(docs, "documents").selectExpr("*", _PLACE)
    repeated = placed.groupBy("ucid").agg(F.count(F.lit(1)).alias("documents")).where("documents > 1")
    copies = placed.join(saved(repeated.select("ucid"), "repeated-cases"), on="ucid", how="left_semi")
    choice = F.max(F.struct(version_key().alias("version"), F.col("raw__place").alias("place")))
    chosen = case_features(copies, carry=("_place",)).groupBy("ucid").agg(choice.alias("_chosen"))
    chosen = saved(chosen.select("ucid", F.col("_chosen.place").alias("_chosen")), "chosen-documents")
    latest = placed.join(chosen, on="ucid", how="left")
    return latest.where(F.col("_chosen").isNull() | (F.col("_chosen") == F.col("_place"))).select(docs.columns)


# Stored index columns held as text that ``parse_dates_strict`` types again.
STORED_DATE_COLUMNS = {"filing_date": "date", "terminating_date": "date",
                       "first_entry_date": "date", "last_entry_date": "date",
                       "download_timestamp": "timestamp"}


def parse_dates_strict(index_text: DataFrame) -> DataFrame:
    """Type the stored index's date texts again; any value that does not parse fails.

    Nulls stay null.  Used when reading an index kept as text, where a bad
    value means the file is damaged and must not be silently dropped.
    """
    typed = with_parsed_dates(
        index_text.select("ucid", *STORED_DATE_COLUMNS),
        {name: (F.col(name), kind) for name, kind in STORED_DATE_COLUMNS.items()}, strict=True)
    return typed.select("ucid", *STORED_DATE_COLUMNS)
