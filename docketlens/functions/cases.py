"""Column builders for per-document case features.

All of these are expressions over one case document row (nested ``docket``
and ``parties`` arrays), so they run map-side in a single projection with no
shuffle.  Null arrays count as empty and every flag or count is never null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The flag that marks a closed case; matched as a whole element, case-sensitive.
CLOSED_FLAG = "CLOSED"


def _len(arr: Column) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("bigint")


def entry_count(docket: Column) -> Column:
    """Number of docket entries, 0 for a null docket."""
    return _len(docket)


def has_pro_se_party(parties: Column) -> Column:
    """True when a named party lists itself among its own counsel (any case, no trim)."""
    return F.coalesce(
        F.exists(parties, lambda p: p.getField("name").isNotNull() & F.coalesce(
            F.exists(p.getField("counsel"), lambda c: F.coalesce(
                F.lower(c.getField("name")) == F.lower(p.getField("name")), F.lit(False))),
            F.lit(False))),
        F.lit(False))


def own_counsel(party: Column) -> Column:
    """For one party struct: some non-null counsel name equals its name ignoring case."""
    return F.coalesce(
        party.getField("name").isNotNull() & F.exists(
            party.getField("counsel"),
            lambda c: F.coalesce(F.lower(c.getField("name")) == F.lower(party.getField("name")),
                                 F.lit(False))),
        F.lit(False))


def party_type_count(parties: Column, party_type: str) -> Column:
    """Parties whose type equals ``party_type`` exactly; duplicates count."""
    return _len(F.filter(parties, lambda p: p.getField("party_type") == F.lit(party_type)))


def party_count(parties: Column) -> Column:
    """All parties, including ones with null fields."""
    return _len(parties)


def nature_suit_code(nature_suit: Column) -> Column:
    """First white-space token of the nature-of-suit text as an int, if all digits."""
    token = F.regexp_extract(nature_suit, r"^\s*(\S+)", 1)
    return F.when(token.rlike(r"^[0-9]+$"), token.try_cast("int"))


def flags_contain_closed(case_flags: Column) -> Column:
    """The flags array holds exactly ``CLOSED``; null arrays hold nothing."""
    return F.coalesce(F.array_contains(case_flags, F.lit(CLOSED_FLAG)), F.lit(False))


def is_closed(terminating_date: Column, case_flags: Column) -> Column:
    """Closed when a terminating date parsed or the flags say so."""
    return terminating_date.isNotNull() | flags_contain_closed(case_flags)
