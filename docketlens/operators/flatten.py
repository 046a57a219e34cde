"""Flatten nested arrays into one row per element."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlens.functions import cases as fc
from docketlens.functions.dates import with_parsed_dates


def docket_entries(latest: DataFrame) -> DataFrame:
    """One row per docket entry with its zero-based position and parsed date."""
    entries = (latest.select("ucid", F.posexplode("docket").alias("entry_pos", "e"))
               .select("ucid", F.col("entry_pos").cast("int"),
                       F.col("e.date_filed").alias("date_filed"),
                       F.col("e.ind").alias("ind"), F.col("e.docket_text").alias("docket_text")))
    return with_parsed_dates(entries, {"date_filed": (F.col("date_filed"), "date")})


def party_rows(latest: DataFrame) -> DataFrame:
    """One row per party with its counsel count and whether it is its own counsel."""
    return (latest.select("ucid", F.posexplode("parties").alias("party_pos", "p"))
            .select("ucid", F.col("party_pos").cast("int"),
                    F.col("p.name").alias("name"), F.col("p.party_type").alias("party_type"),
                    F.when(F.col("p.counsel").isNull(), F.lit(0))
                    .otherwise(F.size("p.counsel")).cast("int").alias("num_counsel"),
                    fc.own_counsel(F.col("p")).alias("own_counsel")))
