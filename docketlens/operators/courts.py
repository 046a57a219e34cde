"""Court dimension: directory entries with their pending caseloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlens.sources.tables import read_court_directory, read_pending_caseload


def court_dimension(directory: DataFrame, pending: DataFrame) -> DataFrame:
    """One row per directory court with pending civil and criminal caseloads.

    Caseload codes are trimmed before matching; courts missing from the
    directory drop out.  Should two caseload rows trim to the same code, one
    of them supplies both counts.
    """
    courts = read_court_directory(directory)
    loads = (read_pending_caseload(pending)
             .groupBy("court")
             .agg(F.min(F.struct("pending_cases_civil", "pending_cases_criminal")).alias("p"))
             .select("court", "p.pending_cases_civil", "p.pending_cases_criminal"))
    return courts.join(loads, on="court", how="left")


def cases_with_courts(index: DataFrame) -> DataFrame:
    return index.select("ucid", "court", "court_name", "circuit", "district",
                        "pending_cases_civil", "pending_cases_criminal")


def unknown_courts(index: DataFrame, directory: DataFrame) -> DataFrame:
    """Court codes of indexed cases with no exact directory entry, with case counts.

    Cases are counted per court first (partial aggregation), so the anti-join
    only sees one row per court code.
    """
    per_court = index.groupBy("court").agg(F.count(F.lit(1)).alias("cases"))
    known = directory.select(F.col("abbreviation").alias("court"))
    return per_court.join(known, on="court", how="left_anti").select(
        "court", "cases")


def compare_caseloads(sheet: DataFrame, table: DataFrame) -> DataFrame:
    """Each distinct caseload row of the two, and how often the sheet and the table hold it."""
    both = sheet.withColumn("_sheet", F.lit(True)).unionByName(table.withColumn("_sheet", F.lit(False)))
    return both.groupBy(*table.columns).agg(F.count_if("_sheet").alias("sheet_rows"),
                                            F.count_if(~F.col("_sheet")).alias("table_rows"))
