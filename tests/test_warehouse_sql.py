"""The SQL KPIs over a stored full load equal the DataFrame reports on the extracts."""

from __future__ import annotations

import pytest

from adstar.plans import reports
from adstar.plans.warehouse import Warehouse, full_load
from adstar.plans.warehouse_sql import KPI_SQL, run_kpi
from adstar.sources.extracts import read_sources


@pytest.fixture(scope="module")
def loaded(spark, sf001, tmp_path_factory):
    s = read_sources(spark, sf001)
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("sqlwh") / "wh"))
    full_load(wh, s.campaign, s.impressions, s.clicks)
    return wh


@pytest.mark.parametrize("name", sorted(KPI_SQL))
def test_sql_kpi_equals_dataframe_report(spark, sf001, loaded, name):
    got = run_kpi(loaded, name)
    expected = getattr(reports, name)(spark, sf001)
    assert got.columns == expected.columns
    assert sorted(got.collect()) == sorted(expected.collect())


def test_sql_daily_ctr_is_sorted(loaded):
    rows = run_kpi(loaded, "daily_ctr").collect()
    assert all(a["ctr"] >= b["ctr"] for a, b in zip(rows, rows[1:]))
