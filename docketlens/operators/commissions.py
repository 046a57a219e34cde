"""The district commission an assigned judge held as of a case's last docket entry.

Biographies list up to six appointment slots as wide columns.  They are folded
once into an ordered ``slots`` array of structs (with commission dates parsed)
on the small biography table, before it is broadcast.  The as-of lookup is
then one array expression per case: keep the slots that are district-court
commissions dated on or before the last entry, take the highest-numbered one.
The highest *slot* wins, not the latest date.  No per-row Python is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlens import schemas
from docketlens.functions.dates import with_parsed_dates
from docketlens.operators.judges import COMMISSION_ELIGIBLE_LABELS

# The court type of a district-court commission, matched exactly.
DISTRICT_COURT_TYPE = "U.S. District Court"
# Slots considered for the as-of lookup (slot 6 is never used).
MAX_COMMISSION_SLOT = 5

COMMISSION_COLUMN_NAMES = [n for n, _ in schemas.COMMISSION_COLUMNS]


def normalize_column_names(df: DataFrame, prefix: str = "fjc_") -> DataFrame:
    """Prefix each column name and write it in lower case with ``_`` for spaces."""
    return df.toDF(*[prefix + c.lower().replace(" ", "_") for c in df.columns])


def _with_commission_dates(bios: DataFrame, slots: int) -> DataFrame:
    return with_parsed_dates(bios, {f"_commission_date_{i}": (F.col(f"commission_date_{i}"), "date")
                                    for i in range(1, slots + 1)})


def _slot_array(slots: int, party_name: str) -> F.Column:
    return F.array(*[
        F.struct(F.lit(i).alias("slot"),
                 F.col(f"court_type_{i}").alias("court_type"),
                 F.col(f"court_name_{i}").alias("court_name"),
                 F.col(f"party_of_appointing_president_{i}").alias(party_name),
                 F.col(f"_commission_date_{i}").alias("commission_date"))
        for i in range(1, slots + 1)])


def commission_slots(bios: DataFrame) -> DataFrame:
    """One row per biography and filled slot (``court_type`` not null)."""
    dated = _with_commission_dates(bios, schemas.BIO_SLOTS)
    return (dated.select("nid", F.inline(_slot_array(schemas.BIO_SLOTS,
                                                     "party_of_appointing_president")))
            .where(F.col("court_type").isNotNull()))


def biography_slots(bios: DataFrame, max_slot: int = MAX_COMMISSION_SLOT) -> DataFrame:
    """Biographies keyed by ``fjc_nid`` with person fields and the ordered slot array."""
    dated = _with_commission_dates(bios, max_slot)
    return dated.select(F.col("nid").alias("fjc_nid"),
                        *[F.col(f).alias(f"bio_{f}") for f in schemas.BIO_PERSON_FIELDS],
                        _slot_array(max_slot, "party").alias("slots"))


def commission_as_of(assigned: DataFrame, bios: DataFrame,
                     max_slot: int = MAX_COMMISSION_SLOT) -> DataFrame:
    """Add the twelve commission columns to assigned-judge rows.

    ``assigned`` needs ``judge_label``, ``fjc_nid`` and ``last_entry_date``.
    All twelve columns are null when no slot qualifies: no eligible label, no
    biography, no last entry date, or no district commission by that date.
    """
    bio = biography_slots(bios, max_slot)
    joined = assigned.join(bio, on="fjc_nid", how="left")
    eligible = (F.col("judge_label").isin(*COMMISSION_ELIGIBLE_LABELS)
                & F.col("fjc_nid").isNotNull() & F.col("last_entry_date").isNotNull())
    qualifying = F.filter(
        F.col("slots"),
        lambda s: (s.getField("court_type") == F.lit(DISTRICT_COURT_TYPE))
        & (s.getField("commission_date") <= F.col("last_entry_date")))
    chosen = F.when(eligible, F.try_element_at(qualifying, F.lit(-1)))
    person = {f"fjc_{f}": F.col(f"bio_{f}") for f in schemas.BIO_PERSON_FIELDS}
    slot_fields = {
        "fjc_court_type": F.col("_chosen.court_type"),
        "fjc_court_name": F.col("_chosen.court_name"),
        "fjc_party_of_appointing_pres": F.col("_chosen.party"),
        "fjc_commission_date": F.col("_chosen.commission_date"),
        "fjc_position_used": F.col("_chosen.slot"),
    }
    has = F.col("_chosen").isNotNull()
    out = joined.withColumn("_chosen", chosen)
    values = {**slot_fields, **person}
    keep = [c for c in assigned.columns if c not in COMMISSION_COLUMN_NAMES]
    return out.select(*keep, *[
        F.when(has, values[name]).cast(dtype).alias(name)
        for name, dtype in schemas.COMMISSION_COLUMNS])
