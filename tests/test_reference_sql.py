"""Each analysis equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from docketlens.plans import cases, judges, scopes, sql, studies, study
from tests.compare import diff, duckdb_rows, spark_rows

PLAN_MODULES = (cases, judges, scopes, studies, study)


def _with_sql():
    names = []
    for const in dir(sql):
        if const.endswith("_SQL") and not const.startswith("_"):
            names.append(const[: -len("_SQL")].lower())
    return sorted(names)


def _plan(name):
    for module in PLAN_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", _with_sql())
def test_matches_reference_sql(spark, name, root_name):
    import os
    from tests.conftest import data_dir
    root = os.path.join(data_dir(), root_name)
    df = _plan(name)(spark, root)
    columns, expected = duckdb_rows(root, getattr(sql, name.upper() + "_SQL"))
    assert df.columns == columns
    got = spark_rows(df)
    assert got == expected, diff(got, expected)
