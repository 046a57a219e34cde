"""Declarative study scopes: which indexed cases a study covers.

A ``Scope`` holds up to six criteria; each one that is unset (None, False or
an empty list) is switched off, so an empty scope keeps every case.  A date bound
that is no ISO date, such as empty text, lets no case in.  A scope
becomes one boolean ``Column`` over the index, so filters on stored indexes
reach the Parquet scan.  To apply all scopes of a table at once, ``tag_scopes``
evaluates the definitions as data, in one pass over the index.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from docketlens.functions.dates import iso_date

# Nature-of-suit codes the pathways study leaves out: bankruptcy (422, 423),
# immigration (462, 463, 465), prisoner petitions (510, 530, 535, 540, 560)
# and social security (861-865).
PATHWAYS_EXCLUDED_NOS = (422, 423, 462, 463, 465, 510, 530, 535, 540, 560,
                         861, 862, 863, 864, 865)
# The settlement study also leaves out foreclosure (220).
SETTLEMENT_EXCLUDED_NOS = (220,) + PATHWAYS_EXCLUDED_NOS


def _bound(value: dt.date | str) -> Column:
    """A date bound; a text that is no ISO date is null, which no date meets."""
    return iso_date(F.lit(value)) if isinstance(value, str) else F.lit(value)


@dataclass(frozen=True)
class Scope:
    """Cohort criteria over the global index (all optional, all ANDed)."""

    case_type: str | None = None
    min_date: dt.date | str | None = None
    max_date: dt.date | str | None = None
    closed_only: bool = False
    exclude_courts: tuple[str, ...] = field(default_factory=tuple)
    exclude_nos_codes: tuple[int, ...] = field(default_factory=tuple)

    def __post_init__(self):
        object.__setattr__(self, "exclude_courts", tuple(self.exclude_courts or ()))
        object.__setattr__(self, "exclude_nos_codes",
                           tuple(int(c) for c in (self.exclude_nos_codes or ())))

    @classmethod
    def from_row(cls, row: Row) -> "Scope":
        return cls(case_type=row["case_type"], min_date=row["min_date"],
                   max_date=row["max_date"], closed_only=bool(row["closed_only"]),
                   exclude_courts=tuple(row["exclude_courts"] or ()),
                   exclude_nos_codes=tuple(row["exclude_nos_codes"] or ()))

    def case_type_predicate(self) -> Column | None:
        return None if self.case_type is None else F.col("case_type") == F.lit(self.case_type)

    def filing_date_predicates(self) -> list[Column]:
        preds = []
        if self.min_date is not None:
            preds.append(F.col("filing_date") >= _bound(self.min_date))
        if self.max_date is not None:
            preds.append(F.col("filing_date") <= _bound(self.max_date))
        return preds

    def closed_predicate(self) -> Column | None:
        return F.col("is_closed") if self.closed_only else None

    def court_predicate(self) -> Column | None:
        if not self.exclude_courts:
            return None
        return F.col("court").isNull() | ~F.col("court").isin(*self.exclude_courts)

    def nos_predicate(self) -> Column | None:
        if not self.exclude_nos_codes:
            return None
        code = F.col("nature_suit_code")
        return code.isNull() | ~code.isin(*self.exclude_nos_codes)

    def predicates(self) -> list[Column]:
        parts = [self.case_type_predicate(), *self.filing_date_predicates(),
                 self.closed_predicate(), self.court_predicate(), self.nos_predicate()]
        return [p for p in parts if p is not None]

    def predicate(self) -> Column:
        """AND of the set criteria; never null (a null comparison means out)."""
        return F.coalesce(reduce(lambda a, b: a & b, self.predicates(), F.lit(True)),
                          F.lit(False))

    def apply(self, index: DataFrame) -> DataFrame:
        return index.where(self.predicate())


# The pathways study: civil cases filed 2016-2017 outside the excluded suits.
PATHWAYS = Scope(case_type="cv", min_date="2016-01-01", max_date="2017-12-31",
                 exclude_nos_codes=PATHWAYS_EXCLUDED_NOS)
# The settlement study: the closed pathways cases, also without foreclosures.
SETTLEMENT = Scope(case_type="cv", min_date="2016-01-01", max_date="2017-12-31",
                   closed_only=True, exclude_nos_codes=SETTLEMENT_EXCLUDED_NOS)


def load_scope(scopes: DataFrame, scope_name: str) -> Scope:
    rows = scopes.where(F.col("scope_name") == scope_name).limit(2).collect()
    if len(rows) != 1:
        raise KeyError(f"scope {scope_name!r} is not defined exactly once")
    return Scope.from_row(rows[0])


def _holds(scope: Column) -> Column:
    """Whether a row of the index meets a scope given as a struct; never null."""
    def named(name: str, value: str) -> Column:
        return F.coalesce(F.array_contains(scope[name], F.col(value)), F.lit(False))

    return F.coalesce(
        (scope["case_type"].isNull() | (F.col("case_type") == scope["case_type"]))
        & (scope["min_date"].isNull() | (F.col("filing_date") >= iso_date(scope["min_date"])))
        & (scope["max_date"].isNull() | (F.col("filing_date") <= iso_date(scope["max_date"])))
        & (~F.coalesce(scope["closed_only"], F.lit(False)) | F.col("is_closed"))
        & ~named("exclude_courts", "court")
        & ~named("exclude_nos_codes", "nature_suit_code"),
        F.lit(False))


def tag_scopes(index: DataFrame, scopes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per (scope, case) the scope holds: ``scope_name`` plus ``keep`` columns.

    The definitions reach each index row as one array, a scalar subquery of the
    plan, so no job runs while the query is built and the plan has the same size
    for any number of scopes.  A scope with a date that is not ``yyyy-MM-dd``
    holds no case; other scopes are not affected.
    """
    definitions = scopes.agg(F.collect_list(F.struct(*scopes.columns))).scalar()
    held = F.transform(F.filter("_scopes", _holds), lambda scope: scope["scope_name"])
    tagged = index.withColumn("_scopes", definitions)
    return tagged.select(F.explode(held).alias("scope_name"), *(keep or ["ucid"]))
