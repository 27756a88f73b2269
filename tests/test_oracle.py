"""Every query with a DuckDB statement returns exactly that statement's rows."""

from __future__ import annotations

import os

import pytest

from arrecon.plans import jobs
from arrecon.plans.sql import oracle_queries
from tests.compare import assert_same_rows

ORACLES = oracle_queries()
SCALES = ("sf0.001", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql(spark, data_root, name, scale):
    base = os.path.join(data_root, scale)
    if not os.path.isdir(base):
        pytest.skip(f"{base} missing")
    df = getattr(jobs, name)(spark, base)
    assert_same_rows(df, ORACLES[name], base)
