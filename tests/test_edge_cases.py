"""Edge cases on small hand-made rows (all names, ids and courts are made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from docketlens import schemas
from docketlens.functions import dates
from docketlens.functions.dates import with_parsed_dates
from docketlens.operators import cases as case_ops
from docketlens.operators import commissions as commission_ops
from docketlens.operators import judges as judge_ops
from docketlens.operators import scope as scope_ops
from docketlens.operators.cases import parse_dates_strict
from docketlens.operators.events import case_event_timing, case_pathways
from docketlens.operators.refilings import refiled_cases
from docketlens.operators.reports import caseload_coverage, pending_cases_by_month

D = dt.date


def _doc(ucid, **fields):
    row = {f.name: None for f in schemas.CASE_DOC.fields}
    row.update(ucid=ucid, court="aaxd", **fields)
    return row


def _docs(spark, rows):
    return spark.createDataFrame(rows, schemas.CASE_DOC)


def test_lenient_dates(spark):
    cases = {"03/04/2016": D(2016, 3, 4), "2016-03-04": D(2016, 3, 4),
             "March 4, 2016": D(2016, 3, 4), "13/04/2016": D(2016, 4, 13),
             "02/30/2016": None, "junk": None, "": None, "0016-03-04": None,
             "20160304": D(2016, 3, 4), "3/4/99": D(1999, 3, 4), "3/4/16": D(2016, 3, 4)}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = dict(with_parsed_dates(df, {"d": (F.col("s"), "date")}).collect())
    assert got == cases


def test_strict_dates_fail_on_junk(spark):
    df = spark.createDataFrame([("c1", "junk", None, None, None, None)],
                               "ucid string, filing_date string, terminating_date string, "
                               "first_entry_date string, last_entry_date string, "
                               "download_timestamp string")
    with pytest.raises((Py4JJavaError, PySparkException)):
        parse_dates_strict(df).collect()


def test_docket_features(spark):
    rows = [
        _doc("empty", docket=[]),
        _doc("null"),
        _doc("unordered", docket=[{"date_filed": "2017-05-01", "ind": "1", "docket_text": "x"},
                                  {"date_filed": "2016-01-01", "ind": "2", "docket_text": "y"}]),
    ]
    got = {r["ucid"]: r for r in case_ops.case_features(_docs(spark, rows)).collect()}
    assert got["empty"]["first_entry_date"] is None and got["empty"]["num_entries"] == 0
    assert got["null"]["num_entries"] == 0
    assert got["unordered"]["first_entry_date"] == D(2017, 5, 1)
    assert got["unordered"]["last_entry_date"] == D(2016, 1, 1)


def test_party_features(spark):
    def party(name, ptype, counsel):
        return {"name": name, "party_type": ptype, "counsel": [{"name": c} for c in counsel]}
    rows = [
        _doc("self", parties=[party("Ann Lee", "plaintiff", ["ANN LEE"])]),
        _doc("other", parties=[party("Ann Lee", "plaintiff", []),
                               party("Bo Ray", "defendant", ["Ann Lee"])]),
        _doc("space", parties=[party("Ann Lee", "plaintiff", ["ann lee "])]),
        _doc("nulls", parties=[party(None, "plaintiff", [None])]),
        _doc("types", parties=[party("a", "defendant", []), party("b", "Defendant", []),
                               party("c", "plaintiff", []), party("d", None, [])]),
    ]
    got = {r["ucid"]: r for r in case_ops.case_features(_docs(spark, rows)).collect()}
    assert got["self"]["has_pro_se_party"] is True
    assert got["other"]["has_pro_se_party"] is False
    assert got["space"]["has_pro_se_party"] is False
    assert got["nulls"]["has_pro_se_party"] is False
    assert (got["types"]["num_defendants"], got["types"]["num_plaintiffs"],
            got["types"]["num_parties"]) == (1, 1, 4)


def test_codes_and_closure(spark):
    rows = [
        _doc("a", nature_suit="440 Civil Rights", case_flags=["CLOSED"]),
        _doc("b", nature_suit="   440 Civil Rights", case_flags=["CLOSED_APPEAL"]),
        _doc("c", nature_suit="Unknown"),
        _doc("d", nature_suit="", terminating_date="n/a"),
        _doc("e", nature_suit="Employment 442", terminating_date="2016-01-02", case_flags=[]),
    ]
    got = {r["ucid"]: r for r in case_ops.case_features(_docs(spark, rows)).collect()}
    assert [got[k]["nature_suit_code"] for k in "abcde"] == [440, 440, None, None, None]
    assert [got[k]["is_closed"] for k in "abcde"] == [True, False, False, False, True]


def test_latest_version_wins(spark):
    rows = [
        _doc("x", download_timestamp="2020-01-01 00:00:00", case_name="old"),
        _doc("x", download_timestamp="2021-01-01 00:00:00", case_name="new"),
        _doc("x", download_timestamp="junk", case_name="bad stamp"),
    ]
    idx = case_ops.latest_versions(case_ops.case_features(_docs(spark, rows)))
    assert [r["case_name"] for r in idx.collect()] == ["new"]


def test_scope_keeps_nulls_and_handles_bounds(spark):
    df = spark.createDataFrame(
        [("a", None, None, D(2016, 1, 1), True), ("b", "gxwd", 530, D(2017, 12, 31), False),
         ("c", "zzzd", 110, D(2018, 1, 1), True), ("d", "zzzd", None, None, True)],
        "ucid string, court string, nature_suit_code int, filing_date date, is_closed boolean")
    keep = scope_ops.Scope(exclude_courts=("gxwd",), exclude_nos_codes=(530,))
    assert sorted(r.ucid for r in keep.apply(df).collect()) == ["a", "c", "d"]
    window = scope_ops.Scope(min_date="2016-01-01", max_date="2017-12-31")
    assert sorted(r.ucid for r in window.apply(df).collect()) == ["a", "b"]
    assert scope_ops.Scope().apply(df).count() == 4
    assert scope_ops.Scope(min_date="2016-03-01", max_date="2016-02-01").apply(df).count() == 0


def _mentions(spark, rows):
    return spark.createDataFrame(
        [(n, u, s, lbl, m, src, None, None) for n, u, s, lbl, m, src in rows],
        schemas.JUDGE_MENTION)


def test_keep_first_does_not_depend_on_partitioning(spark):
    rows = [(9, "c", "SJ1", "Magistrate Judge", "assigned_judge", "header_metadata"),
            (3, "c", "SJ2", "District Judge", "assigned_judge", "header_metadata"),
            (10, "c", "SJ1", "District Judge", "text_match", "line_entry"),
            (1, "d", None, "District Judge", "text_match", "line_entry"),
            (2, "d", None, "District Judge", "text_match", "line_entry"),
            (4, "e", "SJ3", None, "text_match", "line_entry"),
            (6, "e", "SJ3", "District Judge", "text_match", "line_entry"),
            (7, "f", "SJ4", "Ambiguous", "text_match", "line_entry"),
            (8, "f", "SJ4", "District Judge", "text_match", "line_entry")]
    base = _mentions(spark, rows)
    for parts in (1, 3, 7):
        m = base.repartition(parts)
        first = {r.ucid: r.line_no for r in judge_ops.first_assigned_judge(m).collect()}
        assert first == {"c": 3}
        counts = {(r.ucid, r.judge_label): r.counts
                  for r in judge_ops.judge_counts_long(m).collect()}
        assert counts == {("c", "Magistrate Judge"): 1, ("c", "District Judge"): 1,
                          ("d", "District Judge"): 1, ("f", "District Judge"): 1}


def _bio(nid, slots):
    row = {f.name: None for f in schemas.JUDGE_BIO.fields}
    row.update(nid=nid, first_name="Ann", last_name="Lee")
    for i, (court_type, date) in slots.items():
        row[f"court_type_{i}"] = court_type
        row[f"commission_date_{i}"] = date
        row[f"court_name_{i}"] = f"Court {i}"
    return row


def test_commission_picks_highest_qualifying_slot(spark):
    district, appeals = "U.S. District Court", "U.S. Court of Appeals"
    bios = spark.createDataFrame([
        _bio(1, {1: (district, "2010-01-01"), 2: (district, "2005-01-01")}),
        _bio(2, {1: (district, "2010-01-01"), 2: (appeals, "2011-01-01")}),
        _bio(3, {1: (district, "2016-06-01")}),
        _bio(4, {6: (district, "2001-01-01")}),
    ], schemas.JUDGE_BIO)
    assigned = spark.createDataFrame([
        ("a", "District Judge", 1, D(2016, 1, 1)), ("b", "Article III Judge", 2, D(2016, 1, 1)),
        ("c", "District Judge", 3, D(2016, 6, 1)), ("d", "Magistrate Judge", 1, D(2016, 1, 1)),
        ("e", "District Judge", 1, None), ("f", "District Judge", 4, D(2016, 1, 1))],
        "ucid string, judge_label string, fjc_nid bigint, last_entry_date date")
    got = {r.ucid: r for r in commission_ops.commission_as_of(assigned, bios).collect()}
    assert got["a"].fjc_position_used == 2
    assert got["b"].fjc_position_used == 1
    assert got["c"].fjc_position_used == 1
    for ucid in "def":
        assert got[ucid].fjc_position_used is None and got[ucid].fjc_first_name is None
        assert got[ucid].fjc_nid is not None


def _rule_timestamp(text):
    """The date rule written plainly in Python, to check the Spark expression against."""
    import re
    from docketlens.plans.sql import DATE_PATTERN
    from docketlens.functions.dates import (MAX_YEAR, MIN_YEAR, MONTH_ABBREVIATIONS,
                                            MONTH_NAMES, TWO_DIGIT_CENTURY_PIVOT)
    if text is None:
        return None
    m = re.fullmatch(DATE_PATTERN, text.strip(" \t\n\x0b\f\r"), re.ASCII)
    if not m:
        return None
    g = [None] + list(m.groups())
    swap = None
    if g[1]:
        y, mo, d = int(g[1]), int(g[2]), int(g[3])
    elif g[4]:
        y, mo, d = int(g[6]), int(g[4]), int(g[5])
        swap = (y, int(g[5]), int(g[4]))
    elif g[7]:
        y, mo, d = int(g[7]), int(g[8]), int(g[9])
    elif g[10]:
        name = g[10].lower()
        mo = (MONTH_NAMES.index(name) + 1 if name in MONTH_NAMES else
              MONTH_ABBREVIATIONS.index(name) + 1 if name in MONTH_ABBREVIATIONS else None)
        y, d = int(g[12]), int(g[11])
    elif g[13]:
        y, mo, d = int(g[13]), int(g[14]), int(g[15])
    else:
        short = int(g[18])
        y, mo, d = short + (1900 if short >= TWO_DIGIT_CENTURY_PIVOT else 2000), int(g[16]), int(g[17])
    if not MIN_YEAR <= y <= MAX_YEAR:
        return None
    clock = (int(g[19] or 0), int(g[20] or 0), int(g[21] or 0), int((g[22] or "").ljust(6, "0")))
    for year, month, day in [(y, mo, d)] + ([swap] if swap else []):
        try:
            return dt.datetime(year, month, day, *clock)
        except (TypeError, ValueError):
            continue
    return None


def test_lenient_parse_matches_rule_on_generated_texts(spark):
    import random
    rng = random.Random(7)
    months = ["January", "feb", "MARCH", "Sep", "sept", "Foo", "dec"]

    def num(lo, hi, width=None):
        v = rng.randint(lo, hi)
        return str(v).zfill(width) if width else str(v)

    shapes = [
        lambda: f"{num(1600, 2300)}-{num(0, 13)}-{num(0, 32)}",
        lambda: f"{num(0, 31)}/{num(0, 31)}/{num(1600, 2300)}",
        lambda: f"{num(1600, 2300)}/{num(0, 13)}/{num(0, 32)}",
        lambda: f"{rng.choice(months)} {num(0, 32)}, {num(1600, 2300)}",
        lambda: f"{num(1600, 2300)}{num(0, 13, 2)}{num(0, 32, 2)}",
        lambda: f"{num(0, 13)}/{num(0, 32)}/{num(0, 99, 2)}",
        lambda: rng.choice(["", "junk", "--", "N/A", "2016-03", "2016-03-04x", "12345678901"]),
    ]
    clocks = ["", f" {num(0, 25)}:{num(0, 59, 2)}:{num(0, 59, 2)}",
              f"T{num(0, 23)}:{num(0, 59, 2)}:{num(0, 59, 2)}.{num(0, 999999)}"]
    pads = ["", " ", "\t", "\n "]
    texts = [None]
    for _ in range(3000):
        texts.append(rng.choice(pads) + rng.choice(shapes)() + rng.choice(clocks) + rng.choice(pads))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = dict(with_parsed_dates(df, {"ts": (F.col("s"), "timestamp")})
               .select("i", "ts").collect())
    mismatches = [(t, got[i], _rule_timestamp(t)) for i, t in enumerate(texts)
                  if got[i] != _rule_timestamp(t)]
    assert not mismatches[:10]
    parsed = sum(v is not None for v in got.values())
    assert 0.2 * len(texts) < parsed < 0.9 * len(texts)


def test_dates_with_leap_seconds_or_line_ends_inside(spark):
    texts = {"2016-12-31 23:59:60": None, "2016-12-31 23:59:59": dt.datetime(2016, 12, 31, 23, 59, 59),
             "2016-12-31 23:59:59\x85": None, "2016-12-31\u2028": None, "2016-12-31\r\n": dt.datetime(2016, 12, 31)}
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert dict(with_parsed_dates(df, {"ts": (F.col("s"), "timestamp")}).select("s", "ts").collect()) == texts


def test_many_scopes_and_one_with_a_bad_date(spark, small_root):
    from docketlens.operators.scope import tag_scopes
    from docketlens.plans.catalog import DocketData
    data = DocketData(spark, small_root)
    count = data.plain_index.count()
    scopes = spark.range(12_000).selectExpr(
        "string(id) scope_name", "string(null) case_type", "if(id = 7, '2016-13-01', null) min_date",
        "string(null) max_date", "false closed_only", "array('nowhere') exclude_courts", "array(0) exclude_nos_codes")
    sizes = tag_scopes(data.plain_index, scopes).groupBy("scope_name").count()
    assert sizes.where(F.col("count") == count).count() == 11_999
    assert sizes.where("scope_name = '7'").count() == 0


def test_histogram_reads_no_docket_or_parties(spark, small_root):
    from docketlens.plans.scopes import nos_histogram
    plan = nos_histogram(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    columns = plan[plan.index("FileScan parquet ["):].partition("]")[0]
    assert "nature_suit#" in columns and "docket#" not in columns and "parties#" not in columns


def test_documents_differing_in_nulls_only_are_distinct(spark):
    from docketlens.operators import quality
    docs = spark.createDataFrame(
        [("a", None, "x", None, None, None), ("a", None, "x", None, [], None), ("a", None, None, "x", None, None), ("a", None, None, "x", None, None)],
        "ucid string, download_timestamp string, filing_date string, terminating_date string, docket array<string>, parties array<string>")
    assert quality.case_quarantine(quality.flagged_documents(docs)).count() == 3
    assert quality.duplicate_case_versions(docs).first()["versions"] == 3


def test_events_are_whole_words_dated_by_the_earliest_entry(spark):
    # Made-up docket lines.
    entry = lambda date, text: {"date_filed": date, "ind": None, "docket_text": text}
    docket = [entry("2016-03-09", "SETTLEMENT."), entry("03/04/2016", "first settlement, settlement"),
              entry(None, "Settlement"), entry("2016-01-01", "settlements reached"), entry("2016-01-01", None)]
    docs = _docs(spark, [_doc("c1", filing_date="2016-03-05", docket=docket), _doc("c2"), _doc("c3", docket=[])])
    assert [tuple(r) for r in case_event_timing(docs).collect()] == [("c1", "settlement", 3, D(2016, 3, 4), -1)]


def test_names_end_the_text_of_a_mention(spark):
    # Made-up judges.
    mentions = spark.createDataFrame(
        [(1, "c", None, "JUDGE Ann \t Lee "), (2, "c", "S1", "Ann Lee"), (3, "c", "S9", "Joann Lee"), (4, "c", None, None)],
        "line_no long, ucid string, sjid string, entity_text string")
    crosswalk = spark.createDataFrame([("S1", None), (None, 7)], "sjid string, nid long")
    bios = spark.createDataFrame([(7, "Ann", "Lee"), (8, "ann", "LEE"), (9, " ", "")], "nid long, first_name string, last_name string")
    found = judge_ops.unlinked_mention_candidates(mentions, crosswalk, bios).collect()
    assert sorted(tuple(r) for r in found) == [(1, "c", 7, 2), (1, "c", 8, 2)]


def test_pathways_follow_positions_and_name_each_event_once(spark):
    def docket(*texts):
        return [{"date_filed": None, "ind": None, "docket_text": text} for text in texts]

    rows = [_doc("a", docket=docket("Judgment and ANSWER", None, "settlement", "answer"), filing_date="2016-01-01", terminating_date="2016-01-11"),
            _doc("b", docket=docket("answers", "x", "answer, judgment", "Settlement."), filing_date="2016-01-01"),
            _doc("c", docket=docket("unanswered")), _doc("d", docket=[]), _doc("e", case_flags=["CLOSED"])]
    got = {tuple(r) for r in case_pathways(_docs(spark, rows), scope_ops.Scope()).collect()}
    assert got == {("answer > judgment > settlement", 2, 1, 10.0), ("", 3, 1, None)}


def _index(spark, rows):
    return spark.createDataFrame(rows, "ucid string, court string, case_type string, filing_date date, terminating_date date, is_closed boolean")


def test_backlog_counts_cases_until_the_day_before_they_end(spark):
    rows = [("a", "x", "cv", D(2019, 1, 31), D(2019, 3, 31), True), ("b", "x", "cv", D(2019, 1, 5), None, False),
            ("c", "x", "cr", D(2019, 1, 5), None, True), ("d", "x", "cr", D(2019, 3, 5), D(2019, 2, 1), True),
            ("e", "x", None, D(2019, 3, 1), D(2019, 3, 2), True), ("f", "x", "cv", None, D(2018, 1, 1), True)]
    index = _index(spark, rows)
    assert {tuple(r) for r in pending_cases_by_month(index).collect()} == {
        ("x", D(2019, 1, 1), 3, 0, 2), ("x", D(2019, 2, 1), 0, 1, 2), ("x", D(2019, 3, 1), 2, 2, 1)}
    courts = spark.createDataFrame([("x", 4, 0), ("y", None, 7)], "court string, pending_cases_civil long, pending_cases_criminal long")
    covered = {day: {tuple(r) for r in caseload_coverage(index, courts, day).collect()} for day in (D(2019, 3, 30), D(2019, 3, 31))}
    assert covered[D(2019, 3, 30)] == {("x", 2, 0, 4, 0, 0.5, None), ("y", 0, 0, None, 7, None, 0.0)}
    assert covered[D(2019, 3, 31)] == {("x", 1, 0, 4, 0, 0.25, None), ("y", 0, 0, None, 7, None, 0.0)}


def test_judges_act_on_entries_that_exist(spark):
    mentions = spark.createDataFrame(
        [("a", "J1", "line_entry", 0), ("a", "J1", "line_entry", 0), ("a", "J1", "line_entry", 2), ("a", "J2", "line_entry", 2),
         ("a", "J3", "line_entry", 1), ("a", "J3", "line_entry", 9), ("a", None, "line_entry", 2), ("a", "J4", "header_metadata", 2)],
        "ucid string, sjid string, docket_source string, docket_index int")
    entries = spark.createDataFrame([("a", 0, D(2020, 5, 1)), ("a", 1, None), ("a", 2, D(2020, 1, 1))], "ucid string, entry_pos int, date_filed date")
    assigned = spark.createDataFrame([("a", "J2")], "ucid string, sjid string")
    got = {tuple(r) for r in judge_ops.judge_docket_activity(mentions, entries, assigned).collect()}
    assert got == {("a", "J1", 2, 0, 2, D(2020, 1, 1), D(2020, 5, 1), False, True),
                   ("a", "J2", 1, 2, 2, D(2020, 1, 1), D(2020, 1, 1), True, True),
                   ("a", "J3", 1, 1, 1, None, None, False, False)}


def test_a_suit_follows_the_latest_one_between_the_same_names(spark, scratch):
    days = {"a": D(2019, 1, 1), "b": D(2019, 2, 1), "c": D(2019, 2, 1), "d": D(2019, 3, 1), "swapped": D(2019, 4, 1), "undated": None}
    index = _index(spark, [(ucid, "x", "cv", day, None, ucid == "b") for ucid, day in days.items()])
    sides = {ucid: (" Ann Oak\t", "ACME") for ucid in days} | {"swapped": ("acme", "ann oak")}
    rows = [(ucid, name, kind) for ucid, names in sides.items() for name, kind in zip(names, ("plaintiff", "defendant"))]
    rows += [(ucid, name, "plaintiff") for ucid in days for name in (None, " ")] + [("d", "ann oak", "plaintiff")]
    parties = spark.createDataFrame(rows, "ucid string, name string, party_type string")
    assert {tuple(r) for r in refiled_cases(index, parties).collect()} == {
        ("b", "a", 31, False), ("c", "a", 31, False), ("d", "b", 28, True)}


def test_plain_iso_texts_are_not_split_into_fields(spark, monkeypatch):
    monkeypatch.setattr(dates, "date_parts", lambda c: F.raise_error(F.concat(F.lit("split: "), c)).cast("array<string>"))
    texts = {"2016-03-04": dt.datetime(2016, 3, 4), "1700-01-01 23:59:59": dt.datetime(1700, 1, 1, 23, 59, 59),
             "2199-12-31T01:02:03.5": dt.datetime(2199, 12, 31, 1, 2, 3, 500000)}
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert dict(dates.with_parsed_dates(df, {"ts": (F.col("s"), "timestamp")}).select("s", "ts").collect()) == texts
