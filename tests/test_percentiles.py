"""Approximate days-outstanding percentiles against exact ranks computed by brute force."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from arrecon.operators import balances
from arrecon.params import ReportParams
from arrecon.sources.scan import Ledger


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_percentiles_are_within_rank_tolerance(spark, data_root, tables):
    ledger = Ledger.load(spark, os.path.join(data_root, tables))
    days = balances.days_outstanding(balances.term_groups(ledger.tx, ledger.accounts, ReportParams()))
    values = defaultdict(list)
    for row in days.where("active_days IS NOT NULL").select("debtor_number", "active_days").collect():
        values[row[0]].append(row[1])
    got = {r["debtor_number"]: r for r in balances.days_outstanding_percentiles(days).collect()}
    assert set(got) == set(values)
    for debtor, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[debtor]
        assert row["groups"] == n
        for p, name in ((0.5, "p50_days"), (0.9, "p90_days")):
            v = row[name]
            assert v in vals, "the estimate is one of the debtor's own values"
            below = sum(1 for x in vals if x < v)
            at_most = sum(1 for x in vals if x <= v)
            tolerance = 0.01 * n + 1
            assert below <= p * n + tolerance and at_most >= p * n - tolerance, (debtor, name, v)
