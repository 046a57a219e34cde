"""Parsing of the mixed-format date texts found in crawled case documents.

Crawled documents carry dates in many hand-typed shapes.  ``with_parsed_dates``
accepts, after trimming white space, a date in the first fitting shape of

* ``yyyy-M-d``                (ISO; month and day take one or two digits)
* ``M/d/yyyy``, else ``d/M/yyyy``   (``03/04/2016`` is March 4, ``13/4/2016`` April 13)
* ``yyyy/M/d``
* ``MMMM d, yyyy`` and ``MMM d, yyyy``  (English month names, any letter case)
* ``yyyyMMdd``
* ``M/d/yy``                  (``yy`` 69-99 is 19yy, else 20yy)

optionally followed by a time ``H:mm:ss`` after a space or ``T``, with up to six
fraction digits.  Impossible calendar days or times, years outside 1678-2261,
empty text and anything else give null.  One pattern holds all shapes, and
one regular-expression pass rewrites a text into its fields in a fixed order
(year, month, day, time), whichever shape matched (``date_parts``).
``with_parsed_dates`` then types the fields in one narrow projection and
builds the value in the next, so each field is computed once per value and
the generated code stays small enough for the JIT compiler; all of it stays
inside the JVM.  Texts in plain ISO form, by far the most, are cast as they are and
skip those steps.

With ``strict=True`` the same shapes apply but a non-null value that does
not parse stops the job, for re-typing stored text that must be valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Full English month names, January to December.
MONTH_NAMES = ["january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december"]
# Three-letter English month abbreviations, Jan to Dec.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug",
                       "sep", "oct", "nov", "dec"]

# Years a parsed value may have (inclusive).
MIN_YEAR = 1678
MAX_YEAR = 2261
# Two-digit years from this value up are 19yy, below it 20yy.
TWO_DIGIT_CENTURY_PIVOT = 69

# The accepted shapes as one pattern.  Capture groups, numbered from 1:
#  1-3 yyyy-M-d | 4-6 a/b/yyyy | 7-9 yyyy/M/d | 10-12 month-name d, yyyy |
#  13-15 yyyyMMdd | 16-18 M/d/yy | 19-22 optional time H, mm, ss, fraction.
_DATE_SHAPES = (r"(\d{4})-(\d{1,2})-(\d{1,2})"
                r"|(\d{1,2})/(\d{1,2})/(\d{4})"
                r"|(\d{4})/(\d{1,2})/(\d{1,2})"
                r"|([A-Za-z]+) (\d{1,2}), (\d{4})"
                r"|(\d{4})(\d{2})(\d{2})"
                r"|(\d{1,2})/(\d{1,2})/(\d{2})")
_TIME_SUFFIX = r"(?:[ T](\d{1,2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?)?"
DATE_PATTERN = "^(?:" + _DATE_SHAPES + ")" + _TIME_SUFFIX + r"\z"
# The fields ``date_parts`` returns, as replacement groups of DATE_PATTERN.
# Groups of shapes that did not match are empty, so concatenating the groups
# that hold the same field across shapes leaves the one that matched.
_FIELD_GROUPS = {
    "year": (1, 6, 7, 12, 13),       # four-digit year
    "short_year": (18,),             # two-digit year
    "month": (2, 4, 8, 14, 16),      # month number (month-first for a/b/yyyy)
    "month_name": (10,),
    "day": (3, 5, 9, 11, 15, 17),
    "slash": (4,),                   # set when a/b/yyyy matched (day-first fallback)
    "hour": (19,), "minute": (20,), "second": (21,), "fraction": (22,),
}
FIELDS = list(_FIELD_GROUPS)
_REPLACEMENT = "|".join("".join(f"${g}" for g in groups) for groups in _FIELD_GROUPS.values())
# ISO texts with two-digit fields, in years that are all accepted: a cast reads them alike.
_PLAIN_ISO = r"^(?:1[7-9]|2[01])\d\d-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?\z"
_ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})\z"
# The characters Java's ``\s`` matches: space, tab, line feed, vertical tab,
# form feed, carriage return.
_WHITE_SPACE = " \t\n\x0b\f\r"


def trim_white_space(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(c, F.lit(_WHITE_SPACE))


def date_parts(c: Column) -> Column:
    """Split a date text into the text fields named by ``FIELDS``, in that order.

    Null when the text has none of the accepted shapes; fields the matched
    shape lacks are empty.
    """
    text = trim_white_space(c)
    return F.when(text.rlike(DATE_PATTERN),
                  F.split(F.regexp_replace(text, DATE_PATTERN, _REPLACEMENT), r"\|"))


def _sql_list(values: list[str]) -> str:
    return ", ".join(f"'{v}'" for v in values)


# The typed fields ``with_parsed_dates`` builds from a ``date_parts`` array.
TYPED_FIELDS = ("year", "month", "day", "swap", "hour", "minute", "second")


def typed_fields_sql(parts: str) -> dict[str, str]:
    """Spark SQL for the typed calendar fields of the ``date_parts`` column ``parts``.

    ``year`` resolves a two-digit year, ``month`` a month name, ``swap`` is
    true for the a/b/yyyy shape and the clock fields default to midnight.
    Written as SQL text so that each field costs one call to build.
    """
    def text(name: str) -> str:
        return f"{parts}[{FIELDS.index(name)}]"

    def num(name: str) -> str:
        # The pattern admits only ASCII digits here, so a non-empty field
        # always casts; testing for empty avoids a failed cast per value.
        return f"(CASE WHEN {text(name)} != '' THEN CAST({text(name)} AS INT) END)"

    short = num("short_year")
    name = f"lower({text('month_name')})"
    return {
        "year": (f"coalesce({num('year')}, CASE WHEN {short} >= {TWO_DIGIT_CENTURY_PIVOT} "
                 f"THEN {short} + 1900 ELSE {short} + 2000 END)"),
        "month": (f"coalesce({num('month')}, CAST(coalesce("
                  f"nullif(array_position(array({_sql_list(MONTH_NAMES)}), {name}), 0), "
                  f"nullif(array_position(array({_sql_list(MONTH_ABBREVIATIONS)}), {name}), 0))"
                  f" AS INT))"),
        "day": num("day"),
        "swap": f"{text('slash')} != ''",
        "hour": f"coalesce({num('hour')}, 0)",
        "minute": f"coalesce({num('minute')}, 0)",
        "second": (f"coalesce(CASE WHEN {text('second')} != '' THEN CAST(concat("
                   f"{text('second')}, '.', {text('fraction')}, '0') AS DECIMAL(8,6)) END, "
                   f"CAST(0 AS DECIMAL(8,6)))"),
    }


def timestamp_sql(fields: dict[str, str]) -> str:
    """Spark SQL for the ``timestamp_ntz`` that typed field columns stand for, or null.

    One calendar check builds the value; a/b/yyyy falls back to day-first
    when month-first is not a real date.
    """
    y, mo, d = fields["year"], fields["month"], fields["day"]
    clock = f"{fields['hour']}, {fields['minute']}, {fields['second']}"
    return (f"CASE WHEN {y} BETWEEN {MIN_YEAR} AND {MAX_YEAR} AND {fields['second']} < 60 THEN coalesce("
            f"try_make_timestamp_ntz({y}, {mo}, {d}, {clock}), "
            f"CASE WHEN {fields['swap']} THEN try_make_timestamp_ntz({y}, {d}, {mo}, {clock}) END)"
            f" END")


def parsed_type(kind: str) -> str:
    """The Spark type of a parsed ``"date"`` or ``"timestamp"``."""
    return "date" if kind == "date" else "timestamp_ntz"


def iso_date(c: Column) -> Column:
    """A strict ISO ``yyyy-MM-dd`` calendar date, null for anything else."""
    def field(i: int) -> Column:
        return F.regexp_extract(c, _ISO_DATE, i).try_cast("int")
    return F.when(c.rlike(_ISO_DATE),
                  F.try_make_timestamp_ntz(field(1), field(2), field(3), F.lit(0), F.lit(0),
                                           F.lit(0).cast("decimal(8,6)"))).cast("date")


def with_parsed_dates(df: DataFrame, specs: dict[str, tuple[Column, str]],
                      strict: bool = False) -> DataFrame:
    """Add or replace columns parsed leniently from text.

    ``specs`` maps an output name to ``(text column, "date" | "timestamp")``.
    Four projections: plain ISO texts are cast, the others are split into fields,
    the fields typed, and the values built, so each step runs once per value.  With
    ``strict`` a non-null text that does not parse stops the job.
    """
    keys = {name: i for i, name in enumerate(specs)}

    def staged(name: str, part: str) -> str:
        return f"__{part}_{keys[name]}"

    texts = df.select("*", *[text.alias(staged(name, "text"))
                             for name, (text, _) in specs.items()])
    plain = texts.select("*", *[
        F.when(F.col(staged(name, "text")).rlike(_PLAIN_ISO), F.col(staged(name, "text")).try_cast("timestamp_ntz"))
        .alias(staged(name, "plain")) for name in specs])
    split = plain.select("*", *[
        F.when(F.col(staged(name, "plain")).isNull(), date_parts(F.col(staged(name, "text"))))
        .alias(staged(name, "parts")) for name in specs])
    typed_fields = split.select("*", *[
        F.expr(sql).alias(staged(name, field))
        for name in specs
        for field, sql in typed_fields_sql(f"`{staged(name, 'parts')}`").items()])

    def value(name: str) -> Column:
        built = F.expr(timestamp_sql({field: f"`{staged(name, field)}`"
                                      for field in TYPED_FIELDS}))
        built = F.coalesce(F.col(staged(name, "plain")), built)
        kind = specs[name][1]
        if kind == "date":
            built = F.to_date(built)
        if strict:
            raw = F.col(staged(name, "text"))
            built = F.when(raw.isNull() | built.isNotNull(), built).otherwise(F.raise_error(
                F.concat(F.lit(f"unparseable {kind} in {name}: '"), raw, F.lit("'")))
                .cast(parsed_type(kind)))
        return built.alias(name)

    out = [value(c) if c in specs else F.col(c) for c in df.columns]
    out += [value(name) for name in specs if name not in df.columns]
    return typed_fields.select(*out)
