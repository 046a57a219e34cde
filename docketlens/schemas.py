"""Declared schemas of the inputs and the column lists of the outputs."""

from __future__ import annotations

from pyspark.sql import types as T

COUNSEL = T.StructType([T.StructField("name", T.StringType())])
PARTY = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("party_type", T.StringType()),
    T.StructField("counsel", T.ArrayType(COUNSEL)),
])
DOCKET_ENTRY = T.StructType([
    T.StructField("date_filed", T.StringType()),
    T.StructField("ind", T.StringType()),
    T.StructField("docket_text", T.StringType()),
])

# One crawled case document.  Dates stay text here; they are parsed later.
CASE_DOC = T.StructType([
    T.StructField("ucid", T.StringType()),
    T.StructField("court", T.StringType()),
    T.StructField("case_type", T.StringType()),
    T.StructField("filing_date", T.StringType()),
    T.StructField("terminating_date", T.StringType()),
    T.StructField("download_timestamp", T.StringType()),
    T.StructField("nature_suit", T.StringType()),
    T.StructField("case_flags", T.ArrayType(T.StringType())),
    T.StructField("docket", T.ArrayType(DOCKET_ENTRY)),
    T.StructField("parties", T.ArrayType(PARTY)),
    T.StructField("is_multi", T.BooleanType()),
    T.StructField("case_system_id", T.StringType()),
    T.StructField("download_url", T.StringType()),
    T.StructField("n_docket_reports", T.IntegerType()),
    T.StructField("case_name", T.StringType()),
    T.StructField("judge", T.StringType()),
])
CASE_DOC_REQUIRED = ("ucid", "court")
# Bulky or crawler-only fields left out of the index.
CASE_PAYLOAD_FIELDS = ("docket", "parties", "is_multi", "case_system_id", "download_url",
                       "n_docket_reports")

JUDGE_MENTION = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("ucid", T.StringType()),
    T.StructField("sjid", T.StringType()),
    T.StructField("judge_label", T.StringType()),
    T.StructField("_entity_extraction_method", T.StringType()),
    T.StructField("docket_source", T.StringType()),
    T.StructField("docket_index", T.IntegerType()),
    T.StructField("entity_text", T.StringType()),
])

JUDGE_CROSSWALK = T.StructType([
    T.StructField("sjid", T.StringType()),
    T.StructField("nid", T.LongType()),
])

# Number of appointment slots a biography carries.
BIO_SLOTS = 6
BIO_PERSON_FIELDS = ("first_name", "middle_name", "last_name", "suffix", "birth_year",
                     "gender", "race_or_ethnicity")
BIO_SLOT_FIELDS = ("court_type", "court_name", "party_of_appointing_president",
                   "commission_date")
JUDGE_BIO = T.StructType(
    [T.StructField("nid", T.LongType())]
    + [T.StructField(f, T.StringType()) for f in BIO_PERSON_FIELDS]
    + [T.StructField(f"{f}_{i}", T.StringType())
       for i in range(1, BIO_SLOTS + 1) for f in BIO_SLOT_FIELDS])

COURT_DIRECTORY = T.StructType([
    T.StructField("abbreviation", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("circuit", T.StringType()),
    T.StructField("cardinal", T.StringType()),
])

PENDING_CASELOAD = T.StructType([
    T.StructField("abbreviation", T.StringType()),
    T.StructField("civil", T.StringType()),
    T.StructField("criminal", T.StringType()),
    T.StructField("total", T.StringType()),
])

STUDY_SCOPE = T.StructType([
    T.StructField("scope_name", T.StringType()),
    T.StructField("case_type", T.StringType()),
    T.StructField("min_date", T.StringType()),
    T.StructField("max_date", T.StringType()),
    T.StructField("closed_only", T.BooleanType()),
    T.StructField("exclude_courts", T.ArrayType(T.StringType())),
    T.StructField("exclude_nos_codes", T.ArrayType(T.IntegerType())),
])

GLOBAL_INDEX = T.StructType([
    T.StructField("ucid", T.StringType()),
    T.StructField("court", T.StringType()),
    T.StructField("case_type", T.StringType()),
    T.StructField("filing_date", T.DateType()),
    T.StructField("terminating_date", T.DateType()),
    T.StructField("download_timestamp", T.TimestampNTZType()),
    T.StructField("nature_suit", T.StringType()),
    T.StructField("case_flags", T.ArrayType(T.StringType())),
    T.StructField("case_name", T.StringType()),
    T.StructField("judge", T.StringType()),
    T.StructField("first_entry_date", T.DateType()),
    T.StructField("last_entry_date", T.DateType()),
    T.StructField("num_entries", T.LongType()),
    T.StructField("has_pro_se_party", T.BooleanType()),
    T.StructField("num_defendants", T.LongType()),
    T.StructField("num_plaintiffs", T.LongType()),
    T.StructField("num_parties", T.LongType()),
    T.StructField("nature_suit_code", T.IntegerType()),
    T.StructField("is_closed", T.BooleanType()),
    T.StructField("court_name", T.StringType()),
    T.StructField("circuit", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("pending_cases_civil", T.LongType()),
    T.StructField("pending_cases_criminal", T.LongType()),
])
GLOBAL_INDEX_COLUMNS = [f.name for f in GLOBAL_INDEX.fields]
COURT_COLUMNS = ["court_name", "circuit", "district", "pending_cases_civil",
                 "pending_cases_criminal"]

# Judge-role labels counted in the judge profile, as they appear after
# recoding (Article III Judge folds into District Judge).
COUNTED_JUDGE_LABELS = ("Bankruptcy Judge", "District Judge", "Magistrate Judge",
                        "Nondescript Judge")

COMMISSION_COLUMNS = [
    ("fjc_court_type", T.StringType()),
    ("fjc_court_name", T.StringType()),
    ("fjc_party_of_appointing_pres", T.StringType()),
    ("fjc_commission_date", T.DateType()),
    ("fjc_position_used", T.IntegerType()),
    ("fjc_first_name", T.StringType()),
    ("fjc_middle_name", T.StringType()),
    ("fjc_last_name", T.StringType()),
    ("fjc_suffix", T.StringType()),
    ("fjc_birth_year", T.StringType()),
    ("fjc_gender", T.StringType()),
    ("fjc_race_or_ethnicity", T.StringType()),
]


def judge_count_column(label: str) -> str:
    """``judge_count_`` plus the label in lower case with spaces as underscores."""
    return "judge_count_" + label.lower().replace(" ", "_")


JUDGE_PROFILE = T.StructType(
    [T.StructField("ucid", T.StringType())]
    + [T.StructField(judge_count_column(lbl), T.LongType()) for lbl in COUNTED_JUDGE_LABELS]
    + [T.StructField("judge_label", T.StringType()),
       T.StructField("sjid", T.StringType()),
       T.StructField("fjc_nid", T.LongType())]
    + [T.StructField(n, t) for n, t in COMMISSION_COLUMNS])
JUDGE_PROFILE_COLUMNS = [f.name for f in JUDGE_PROFILE.fields]
