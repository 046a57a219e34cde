"""Case-level analyses: document features, the global index and the court dimension.

Each function takes a session and a table root and returns a DataFrame; the
caller decides whether to collect, write or stream it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from docketlens.operators import cases as case_ops
from docketlens.operators import commissions as commission_ops
from docketlens.operators import courts as court_ops
from docketlens.operators import events
from docketlens.operators import flatten
from docketlens.operators import quality
from docketlens.operators import refilings
from docketlens.operators import reports
from docketlens.operators.scope import PATHWAYS
from docketlens.plans.catalog import DocketData
from docketlens.plans.index_store import build_global_index
from docketlens.session import scratch_folder
from docketlens.sources import files, store, tables

# The day that the official pending caseloads describe.
CASELOAD_DAY = dt.date(2019, 9, 30)


def parse_dates_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Each document's filing, terminating and download dates, parsed leniently."""
    return case_ops.parse_dates_lenient(DocketData(spark, root).docs)


def docket_date_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last docket entry dates of each document, by position."""
    return case_ops.docket_date_bounds(DocketData(spark, root).docs)


def docket_entry_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of docket entries of each document."""
    return case_ops.docket_entry_count(DocketData(spark, root).docs)


def pro_se_flag(spark: SparkSession, root: str) -> DataFrame:
    """Whether some party of each document acts as its own counsel."""
    return case_ops.pro_se_flag(DocketData(spark, root).docs)


def party_counts(spark: SparkSession, root: str) -> DataFrame:
    """Defendants, plaintiffs and all parties of each document."""
    return case_ops.party_counts(DocketData(spark, root).docs)


def drop_case_payload(spark: SparkSession, root: str) -> DataFrame:
    """Documents without docket, parties and crawler bookkeeping."""
    return case_ops.drop_case_payload(DocketData(spark, root).docs_all)


def nature_suit_code(spark: SparkSession, root: str) -> DataFrame:
    """The numeric nature-of-suit code of each document."""
    return case_ops.nature_suit_code(DocketData(spark, root).docs)


def closed_flag(spark: SparkSession, root: str) -> DataFrame:
    """Whether each document's case is closed."""
    return case_ops.closed_flag(DocketData(spark, root).docs)


def distinct_case_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each case id the documents hold, once."""
    return DocketData(spark, root).docs.select("ucid").distinct()


def global_index(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per case (latest crawl) with docket, party and court features."""
    return DocketData(spark, root).index


def stored_global_index(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the index as a table, in place of an earlier one, and read it back with court data.

    The default place is a new folder in the shared scratch space.
    """
    data = DocketData(spark, root)
    path = out_path or scratch_folder(spark, "global-index")
    return build_global_index(data.docs, data.court_dim, path, buckets=None)


def court_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Directory courts with their pending civil and criminal caseloads."""
    data = DocketData(spark, root)
    return court_ops.court_dimension(data.directory, data.pending)


def cases_with_courts(spark: SparkSession, root: str) -> DataFrame:
    """Each indexed case with its court's name, circuit, district and caseloads."""
    return court_ops.cases_with_courts(DocketData(spark, root).index)


def unknown_courts(spark: SparkSession, root: str) -> DataFrame:
    """Court codes of indexed cases that the directory lacks."""
    data = DocketData(spark, root)
    return court_ops.unknown_courts(data.plain_index, data.directory)


def read_court_directory(spark: SparkSession, root: str) -> DataFrame:
    """The court directory under the index's column names."""
    return tables.read_court_directory(DocketData(spark, root).directory)


def read_pending_caseload(spark: SparkSession, root: str) -> DataFrame:
    """Pending caseloads with clean court codes and integer counts."""
    return tables.read_pending_caseload(DocketData(spark, root).pending)


def read_judge_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Judge mentions with declared types, ``line_no`` keeping the export order."""
    return DocketData(spark, root).mentions


def read_judge_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """The judge entity to biography id map, exact repeats collapsed."""
    return DocketData(spark, root).crosswalk


def read_judge_biographies(spark: SparkSession, root: str) -> DataFrame:
    """Validated judge biographies with six appointment slots."""
    return DocketData(spark, root).bios


def normalize_column_names(spark: SparkSession, root: str) -> DataFrame:
    """Biographies under ``fjc_``-prefixed lower-case names."""
    return commission_ops.normalize_column_names(DocketData(spark, root).bios)


def commission_slots(spark: SparkSession, root: str) -> DataFrame:
    """One row per biography appointment slot, commission date parsed."""
    return commission_ops.commission_slots(DocketData(spark, root).bios)


def docket_entries(spark: SparkSession, root: str) -> DataFrame:
    """One row per docket entry of each indexed case's latest document."""
    return flatten.docket_entries(case_ops.latest_documents(DocketData(spark, root).docs))


def party_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per party of each indexed case's latest document."""
    return flatten.party_rows(case_ops.latest_documents(DocketData(spark, root).docs))


def case_quarantine(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Documents with unusable dates, stamps or arrays, and why.

    The whole documents are first written to a quarantine table at ``out_path``
    (default: a new folder in the shared scratch space), where they can be mended.
    """
    path = out_path or scratch_folder(spark, "case-quarantine")
    store.write_table(quality.flagged_documents(DocketData(spark, root).docs_all), path)
    return quality.case_quarantine(store.read_table(spark, path))


def case_event_timing(spark: SparkSession, root: str,
                      event_words: tuple[str, ...] = events.EVENTS) -> DataFrame:
    """When each event first shows on each case's docket, and how long after filing."""
    return events.case_event_timing(DocketData(spark, root).docs, event_words)


def pending_caseload_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Caseload rows of the original sheet beside those of the stored table, with their counts."""
    sheet = files.caseload_sheet_rows(tables.read_table(spark, root, "caseload_sheet"))
    return court_ops.compare_caseloads(tables.read_pending_caseload(sheet),
                                       read_pending_caseload(spark, root))


def duplicate_case_versions(spark: SparkSession, root: str) -> DataFrame:
    """Cases crawled more than once: copies, distinct versions, latest download."""
    return quality.duplicate_case_versions(DocketData(spark, root).docs_all)


def case_counts_by_court_year(spark: SparkSession, root: str) -> DataFrame:
    """Indexed cases by court, filing year and type, with closed and pro se counts."""
    return reports.case_counts_by_court_year(DocketData(spark, root).index)


def pro_se_rate_by_court(spark: SparkSession, root: str) -> DataFrame:
    """Share of each court's indexed cases with a self-represented party."""
    return reports.pro_se_rate_by_court(DocketData(spark, root).index)


def monthly_filings_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Monthly filings per court with a trailing three-month total."""
    return reports.monthly_filings_rolling(DocketData(spark, root).plain_index)


def case_duration_by_nos(spark: SparkSession, root: str) -> DataFrame:
    """Exact count, mean and median days to termination per nature of suit."""
    return reports.case_duration_by_nos(DocketData(spark, root).plain_index)


def case_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate duration quartiles and 90th percentile per nature of suit."""
    return reports.case_duration_quantiles(DocketData(spark, root).plain_index)


def pending_cases_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Each court's cases filed, terminated and still pending, month by month."""
    return reports.pending_cases_by_month(DocketData(spark, root).plain_index)


def caseload_coverage(spark: SparkSession, root: str, day: dt.date = CASELOAD_DAY) -> DataFrame:
    """How much of each court's official caseload of ``day`` the index holds."""
    data = DocketData(spark, root)
    return reports.caseload_coverage(data.plain_index, data.court_dim, day)


def case_pathways(spark: SparkSession, root: str, event_words: tuple[str, ...] = events.EVENTS) -> DataFrame:
    """The pathways study's cases by the order in which events first show on their dockets."""
    return events.case_pathways(DocketData(spark, root).docs, PATHWAYS, event_words)


def refiled_cases(spark: SparkSession, root: str, parties: DataFrame | None = None) -> DataFrame:
    """Cases in which a plaintiff sues a defendant again, with the suit before.

    ``parties`` takes the place of the indexed cases' own party rows, for instance with
    names brought to one form.
    """
    parties = party_rows(spark, root) if parties is None else parties
    return refilings.refiled_cases(DocketData(spark, root).plain_index, parties)
