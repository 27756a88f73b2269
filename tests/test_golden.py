"""A hand-worked ledger of 18 lines with every result stated in advance.

The partners, invoices and amounts are made up for the test.  Each line
exercises one case: paid in full, open, overpaid, paid the same day, a credit
note dated by a void settlement, a term after the cutoff, an unallocated
receipt, lines dropped for a non-customer, a blank relation code or a
missing journal entry, a discount, and an invoice paid in two instalments.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from arrecon.operators.fact import receivables_fact
from arrecon.operators.matching import matched_totals
from arrecon.params import ReportParams, at_cutoff
from arrecon.sources.scan import Ledger
from arrecon.sources.schemas import ACCOUNTS_SCHEMA, LEDGER_ACCOUNTS_SCHEMA, TRANSACTIONS_SCHEMA


def day(month, d):
    return dt.datetime(2021, month, d)


# id, type, debtor, invoice, date, amount, match_id, overrides
LINES = [
    (1, "W", "1", "I1", day(4, 1), 100, 2, {}),
    (2, "S", "1", "I1", day(4, 11), 100, None, {}),
    (3, "W", "1", "I2", day(5, 2), 50, None, {}),
    (4, "W", "2", "I3", day(4, 1), 60, 5, {}),
    (5, "S", "2", "I3", day(4, 21), 100, None, {}),
    (6, "W", "2", "I4", day(4, 5), 30, 7, {}),
    (7, "S", "2", "I4", day(4, 5), 30, None, {}),
    (8, "W", "1", "I5", day(4, 1), -20, 9, {}),
    (9, "S", "1", "I5", day(4, 11), -20, None, {"status": "V"}),
    (10, "W", "5", "I6", day(5, 10), 70, None, {}),
    (11, "S", "2", "I7", day(4, 15), 25, None, {}),
    (12, "W", "3", "I8", day(4, 1), 10, None, {}),
    (13, "W", "4", "I9", day(4, 1), 10, None, {}),
    (14, "W", "1", "I10", day(4, 1), 10, None, {"entry_number": ""}),
    (15, "W", "1", "I2", day(5, 2), -5, None, {"transaction_type": "F", "entry_number": "E3"}),
    (16, "W", "2", "I11", day(4, 1), 40, 17, {}),
    (17, "S", "2", "I11", day(4, 6), 40, None, {}),
    (18, "W", "2", "I11", day(4, 1), 60, None, {"entry_number": "E16"}),
]

PARTNERS = [
    (1, "1", "D1", "Alder", "C", "Utrecht", "NL", 1000),
    (2, "2", "D2", "Birch", "C", "Ghent", "BE", 500),
    (3, "3", "D3", "Cedar", "S", "Lyon", "FR", 0),
    (4, "4", "", "Dogwood", "C", "Lyon", "FR", 0),
    (5, "5", "D5", "Elm", "C", "Basel", "CH", 200),
]


def _transaction(line):
    ident, kind, debtor, invoice, date, amount, match, override = line
    row = dict.fromkeys(TRANSACTIONS_SCHEMA.names)
    row.update(
        id=ident,
        type=kind,
        status="C",
        match_id=match,
        transaction_type="K",
        payment_type="B",
        entry_number=f"E{ident}",
        invoice_number=invoice,
        debtor_number=debtor,
        offset_ledger_account="1300",
        invoice_date=date,
        value_date=date,
        due_date=date,
        processing_date=date,
        amount_dc=Decimal(amount),
        amount_tc=Decimal(amount),
        tc_code="EUR",
        exchange_rate=1.0,
        modified_at=date,
    )
    row.update(override)
    return tuple(row[name] for name in TRANSACTIONS_SCHEMA.names)


@pytest.fixture(scope="module")
def golden(spark):
    tx = spark.createDataFrame([_transaction(line) for line in LINES], TRANSACTIONS_SCHEMA)
    accounts = spark.createDataFrame(
        [p[:7] + (Decimal(p[7]),) for p in PARTNERS], ACCOUNTS_SCHEMA
    )
    ledger_accounts = spark.createDataFrame(
        [("1300", "D", "Debtors", "B"), ("1600", "C", "Creditors", "B"), ("8000", "N", "Sales", "W")],
        LEDGER_ACCOUNTS_SCHEMA,
    )
    return Ledger(tx, accounts, ledger_accounts)


def _fact(golden, params=ReportParams()):
    return receivables_fact(golden.tx, golden.accounts, golden.ledger_accounts, params)


def _dec(v):
    return None if v is None else Decimal(v)


def _none_first(row):
    return tuple((v is not None, str(v)) for v in row)


def test_fact_rows(golden):
    got = list(
        (
            r["offset_number"],
            r["invoice_number"],
            r["invoice_amount"],
            r["receipt_paid"],
            r["saldo"],
            r["active_days"],
            r["paid"],
        )
        for r in _fact(golden).collect()
    )
    want = [
        ("1", "I1", 100, 100, 0, 10, 1),
        ("1", "I2", 50, None, 50, 10, 0),
        ("2", "I3", 60, 60, 0, 20, 1),
        ("2", "I3", None, 100, -100, None, 0),
        (None, "I3", None, 40, -40, None, 0),
        ("2", "I4", 30, 30, 0, None, 1),
        ("1", "I5", -20, -20, 0, 10, 1),
        ("5", "I6", 70, None, 70, 2, 0),
        ("2", "I7", None, 25, -25, None, 0),
        ("2", "I11", 100, 40, 60, 41, 0),
    ]
    want = [(o, i, _dec(a), _dec(r), _dec(s), d, p) for o, i, a, r, s, d, p in want]
    assert sorted(got, key=_none_first) == sorted(want, key=_none_first)


def test_fact_rows_at_cutoff(golden):
    """A line processed after the cutoff is gone, and open invoices have aged to the cutoff only."""
    rows = _fact(golden, at_cutoff()).collect()
    assert len(rows) == 9 and "I6" not in {r["invoice_number"] for r in rows}
    days = {r["invoice_number"]: r["active_days"] for r in rows if r["invoice_amount"] is not None}
    assert days == {"I1": 10, "I2": 3, "I3": 20, "I4": None, "I5": 10, "I11": 34}
    open_ = {r["invoice_number"]: r["saldo"] for r in rows if r["invoice_amount"] is not None and r["saldo"]}
    assert open_ == {"I2": 50, "I11": 60}


def test_matched_totals(golden):
    got = {r["match_id"]: r["matched_amount"] for r in matched_totals(golden.tx).collect()}
    assert got == {2: 100, 5: 60, 7: 30, 9: -20, 17: 40}


def test_fact_options(golden):
    aligned = _fact(golden, ReportParams(align_parties=True))
    remainder = [r for r in aligned.collect() if r["item_kind"] == "residual"]
    assert [r["offset_number"] for r in remainder] == ["2"]

    net = _fact(golden, ReportParams(net_receipts=True)).collect()
    assert len(net) == 9
    assert not [r for r in net if r["invoice_number"] == "I3" and r["item_kind"] == "invoice" and r["invoice_amount"] is None]

    every = {r["invoice_number"]: r for r in _fact(golden, ReportParams(transaction_types=None)).collect()}
    i2 = every["I2"]
    assert (i2["invoice_amount"], i2["invoice_amount_with_disc_surc"], i2["disc_surc"], i2["saldo"]) == (
        45,
        50,
        -5,
        45,
    )
