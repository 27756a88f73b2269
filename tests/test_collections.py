"""Days sales outstanding and credit-limit breaches on a small hand-worked ledger.

The partners, invoices and amounts are made up for the test.  Cases: a
breach that a later receipt cures, an invoice paid the same day it is
raised (no breach within the day), a balance exactly at the limit, a
debtor without a credit line, an invoice outside the sales window, a
debtor with only a credit note, a match to a missing settlement and a
settled term without a due date.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from arrecon.operators import balances
from arrecon.operators.matching import invoice_terms
from arrecon.params import ReportParams
from arrecon.plans import jobs
from arrecon.sources.scan import Ledger
from arrecon.sources.schemas import ACCOUNTS_SCHEMA, LEDGER_ACCOUNTS_SCHEMA, TRANSACTIONS_SCHEMA
from tests.test_golden import _transaction


def day(month, d, year=2021):
    return dt.datetime(year, month, d)


# id, type, debtor, invoice, date, amount, match_id, overrides
LINES = [
    (1, "W", "1", "A1", day(4, 1), 80, 2, {}),
    (2, "S", "1", "A1", day(4, 5), 80, None, {}),
    (3, "W", "1", "A2", day(4, 3), 50, None, {}),
    (4, "W", "2", "B1", day(4, 1), 200, 5, {}),
    (5, "S", "2", "B1", day(4, 1), 200, None, {}),
    (6, "W", "2", "B2", day(4, 2), 100, None, {}),
    (7, "W", "3", "C1", day(4, 1), 10, None, {}),
    (10, "W", "3", "C2", day(1, 1), 40, None, {}),
    (8, "W", "4", "D1", day(4, 1), 10, None, {}),
    (9, "W", "4", "D2", day(4, 2), Decimal("0.01"), None, {}),
    (11, "W", "5", "E1", day(4, 1), -30, None, {}),
    (12, "W", "3", "C3", day(4, 1), 5, 999, {}),
    (13, "W", "3", "C4", day(4, 1), 0, 2, {"due_date": None}),
]

# account id, debtor number, relation, name, type, city, country, credit line
PARTNERS = [
    (1, "1", "R1", "Ash", "C", "Leeds", "GB", 100),
    (2, "2", "R2", "Beech", "C", "York", "GB", 150),
    (3, "3", "R3", "Cherry", "C", "Hull", "GB", None),
    (4, "4", "R4", "Damson", "C", "Bath", "GB", 10),
    (5, "5", "R5", "Elder", "C", "Ely", "GB", 0),
]


@pytest.fixture(scope="module")
def ledger(spark):
    tx = spark.createDataFrame([_transaction(line) for line in LINES], TRANSACTIONS_SCHEMA)
    accounts = spark.createDataFrame(
        [p[:7] + (None if p[7] is None else Decimal(p[7]),) for p in PARTNERS], ACCOUNTS_SCHEMA
    )
    ledger_accounts = spark.createDataFrame([("1300", "D", "Debtors", "B")], LEDGER_ACCOUNTS_SCHEMA)
    return Ledger(tx, accounts, ledger_accounts)


def test_credit_limit_breaches(ledger):
    terms = invoice_terms(ledger.tx, ledger.accounts, ReportParams())
    got = sorted(tuple(r) for r in balances.credit_limit_breaches(terms, ledger.accounts).collect())
    assert got == [
        ("1", Decimal(100), dt.date(2021, 4, 3), Decimal(130)),
        ("4", Decimal(10), dt.date(2021, 4, 2), Decimal("10.01")),
    ]


def test_dso_by_debtor(ledger):
    groups = balances.term_groups(ledger.tx, ledger.accounts, ReportParams())
    got = {r["debtor_number"]: r for r in balances.dso_by_debtor(groups, day(5, 12)).collect()}
    assert {k: (r["saldo"], r["window_sales"]) for k, r in got.items()} == {
        "1": (50, 130),
        "2": (100, 300),
        "3": (50, 15),
        "4": (Decimal("10.01"), Decimal("10.01")),
        "5": (-30, -30),
    }
    assert got["1"]["dso_days"] == pytest.approx(50 / 130 * 90)
    assert got["2"]["dso_days"] == pytest.approx(30.0)
    assert got["3"]["dso_days"] == pytest.approx(300.0)
    assert got["4"]["dso_days"] == pytest.approx(90.0)
    assert got["5"]["dso_days"] is None


def test_ageing_buckets_at_their_bounds(spark, ledger):
    """One invoice for each number of days past due; its amount tells where it went."""
    late = [None, -5, 0, 1, 30, 31, 60, 61, 90, 91, 400]
    due = [None if d is None else {"due_date": day(5, 12) - dt.timedelta(d)} for d in late]
    lines = [(k, "W", "1", f"A{k}", day(4, 1), 2**k, None, d or {"due_date": None}) for k, d in enumerate(due)]
    tx = spark.createDataFrame([_transaction(line) for line in lines], TRANSACTIONS_SCHEMA)
    groups = balances.term_groups(tx, ledger.accounts, ReportParams())
    (row,) = balances.ageing_buckets(groups, day(5, 12)).collect()
    assert tuple(row) == ("1", 1 + 2 + 4, 8 + 16, 32 + 64, 128 + 256, 512 + 1024, 2047)


def test_each_line_counts_once(spark, scratch, ledger):
    """A line sent twice, one corrected later, an invoice after the report day and a customer on
    two partner rows change nothing but what they say."""
    rows = [_transaction(line) for line in LINES]
    later = _transaction((20, "W", "2", "B9", day(6, 1), 70, None, {}))
    old = _transaction((3, "W", "1", "A2", day(4, 3), 999, None, {"modified_at": day(1, 1, 2019)}))
    spark.createDataFrame([*rows, rows[0], old, later], TRANSACTIONS_SCHEMA).write.parquet(f"{scratch}/bank_transactions.parquet")
    twin = ledger.raw_accounts.where("account_id = 1").selectExpr(
        "9L account_id", "debtor_number", "debtor_code", "'Ash Ltd' account_name", "account_type", "city", "country", "credit_line"
    )
    ledger.raw_accounts.unionByName(twin).write.parquet(f"{scratch}/accounts.parquet")
    delays = {r["debtor_number"]: r["settled_terms"] for r in jobs.payment_delays(spark, scratch).collect()}
    assert delays == {"1": 1, "2": 1}
    saldo = {r["debtor_number"]: r["saldo"] for r in jobs.dso_by_debtor(spark, scratch).collect()}
    assert (saldo["1"], saldo["2"]) == (50, 100)
    breaches = sorted(tuple(r)[:3] for r in jobs.credit_limit_breaches(spark, scratch).collect())
    assert breaches[0] == ("1", Decimal(100), dt.date(2021, 4, 3))
    ageing = {r["debtor_number"]: r["saldo"] for r in jobs.ageing_buckets(spark, scratch).collect()}
    assert ageing["1"] == 50


def test_payment_delays(ledger):
    got = {r["debtor_number"]: tuple(r)[1:] for r in balances.payment_delays(ledger.tx, ledger.accounts).collect()}
    assert got == {
        "1": (1, 1, 4.0, 4, Decimal(80)),
        "2": (1, 0, 0.0, 0, None),
    }
