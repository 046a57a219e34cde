"""Stored studies: the registry, rebuilds, and updates by changed cases (all rows made up or from the test tables)."""

from __future__ import annotations

import uuid

import pytest

from docketlens import schemas
from docketlens.operators.scope import PATHWAYS, SETTLEMENT, Scope
from docketlens.plans import scopes as scope_plans
from docketlens.plans import studies, study
from docketlens.plans.catalog import DocketData


@pytest.fixture
def out(scratch):
    return f"{scratch}/studies-{uuid.uuid4().hex}"


def rows(spark, root, name=None):
    found = []
    for table in studies.TABLES:
        df = studies.open_study(spark, root, name, table) if name else studies.open_all(spark, root, table)
        found.append(sorted(map(str, df.select(sorted(df.columns)).collect())))
    return found


def test_names_open_studies_and_are_taken_once(spark, small_root, out):
    first = {"Settlement": SETTLEMENT, "settlement ": Scope(case_type="cr"), "none/../": Scope(min_date="")}
    studies.build_studies(spark, small_root, out, studies.scope_rows(spark, first))
    data = DocketData(spark, small_root)
    assert studies.open_study(spark, out, "Settlement").count() == data.settlement.count()
    assert studies.open_study(spark, out, "settlement ").where("case_type != 'cr'").count() == 0
    assert all(studies.open_study(spark, out, "none/../", table).count() == 0 for table in studies.TABLES)
    with pytest.raises(LookupError, match="settlement'"):
        studies.stored_nos_report(spark, out, "settlement")

    before = rows(spark, out)
    with pytest.raises(studies.StudyNameTaken):
        studies.build_studies(spark, small_root, out, studies.scope_rows(spark, {"new": PATHWAYS, "Settlement": PATHWAYS}))
    assert rows(spark, out) == before
    studies.build_studies(spark, small_root, out, studies.scope_rows(spark, {"Settlement": SETTLEMENT}), f"{out}/index")
    assert rows(spark, out) == before


def test_a_profile_of_older_mentions_is_refused(spark, small_root, out):
    profile = study.judge_profile(spark, small_root, out)
    assert profile.columns == schemas.JUDGE_PROFILE_COLUMNS
    study.study_mentions(spark, small_root, out)
    with pytest.raises(LookupError):
        study.read_study_table(spark, out, "processed_judges")


def test_a_bound_that_is_no_date_holds_nothing(spark, small_root):
    index = DocketData(spark, small_root).plain_index
    for bad in ("", "2016-13-01", "20160101", "2016-01-01 "):
        assert Scope(min_date=bad).apply(index).count() == 0
    assert Scope(case_type="").apply(index).count() == 0
    given = studies.scope_rows(spark, {"empty": Scope(min_date=""), "all": Scope()})
    assert {r.scope_name for r in scope_plans.scope_ops.tag_scopes(index, given).collect()} == {"all"}
    assert scope_plans.scope_filing_dates(spark, small_root, None, None).count() == index.count()
