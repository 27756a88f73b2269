"""The report reads the ledger few times, and filters by type reach the files."""

from __future__ import annotations

import pytest

from arrecon.plans import jobs
from arrecon.sources.scan import Ledger


@pytest.mark.parametrize(
    "query, most", [(jobs.receivables_fact, 2), (jobs.active_debtors, 2), (jobs.pay_dates_by_city, 4), (jobs.pay_date_range_by_city, 4)]
)
def test_ledger_scans(spark, small_dir, query, most):
    scans = [s for s in query(spark, small_dir)._jdf.queryExecution().sparkPlan().collectLeaves().mkString("\n").split("\n") if "bank_transactions" in s]
    assert 0 < len(scans) <= most


def test_rollforward_shuffles_the_ledger_once(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan shows what it reuses only once it has run
    try:
        plan = jobs.receivables_rollforward(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "ReusedExchange" in plan


@pytest.mark.parametrize("query, code", [(jobs.posted_terms, "W"), (jobs.matched_totals, "W"), (jobs.live_settlements, "S")])
def test_types_are_filtered_by_the_reader(spark, small_dir, query, code):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert f"StringStartsWith(type,{code})" in plan


@pytest.mark.parametrize("ignore_case, found", [(False, [1, 2]), (True, [1, 2, 3])])
def test_stored_spaces_and_case_of_types(spark, ignore_case, found):
    rows = spark.createDataFrame([(1, "W"), (2, "W  "), (3, "w "), (4, "WX"), (5, " W"), (6, "S"), (7, None)], "id long, type string")
    ledger = Ledger(rows, rows, rows, ignore_case)
    assert sorted(r.id for r in ledger.tx_of_type("W").collect()) == found
