"""Every job with a SQL statement of its result returns exactly what DuckDB returns for it.

Runs on the sf0.01 tables and on the small tables with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

from pathlib import Path

import pytest

from adstar.plans import model, platform, reports, storage, streams
from compare import compare

SQL_DIR = Path(__file__).resolve().parent.parent / "adstar" / "plans" / "sql"
JOBS = {path.stem: path for path in sorted(SQL_DIR.glob("*.sql"))}


def job(name):
    for module in (reports, model, storage, streams, platform):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, sf001, name):
    assert compare(job(name)(spark, sf001), JOBS[name].read_text(), sf001) == []


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert compare(job(name)(spark, odd), JOBS[name].read_text(), odd) == []
