"""Open-item queries equal plain loops over the same ledger, on regular and on odd tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from arrecon.operators import open_items
from arrecon.plans import jobs
from tests.compare import canonical_rows

REPORT_DAY = dt.date(2021, 5, 12)
LAST = dt.datetime.max


def cents(amount):
    return (amount or Decimal(0)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def text(value):
    return value.rstrip(" ") if isinstance(value, str) else value


class Rows:
    """Current ledger rows and customers, read without Spark."""

    def __init__(self, base):
        self.base = base
        stored = pq.read_table(f"{base}/bank_transactions.parquet").to_pylist()
        latest = {}
        for row in stored:
            order = (row["modified_at"], [(v is not None, v) if v is not None else (False,) for v in row.values()])
            if row["id"] not in latest or order > latest[row["id"]][0]:
                latest[row["id"]] = (order, row)
        self.lines = {i: {k: text(v) for k, v in row.items()} for i, (_, row) in latest.items()}
        self.posted = [
            r for r in self.lines.values()
            if r["type"] == "W" and r["status"] in ("C", "A", "P", "J") and r["entry_number"]
        ]
        self.settled = [r for r in self.lines.values() if r["type"] == "S" and r["status"] not in (None, "V")]
        matched = {r["match_id"] for r in self.posted}
        self.receipts = [r for r in self.settled if r["id"] not in matched]
        self.open = [r for r in self.posted if r["transaction_type"] == "K" and r["match_id"] is None]
        self.customers = {
            text(r["debtor_number"])
            for r in pq.read_table(f"{base}/accounts.parquet").to_pylist()
            if text(r["account_type"]) == "C" and text(r["debtor_code"])
        } - {None}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def rows(request, data_root):
    return Rows(os.path.join(data_root, request.param))


def same(df, expected):
    got = canonical_rows(tuple(r) for r in df.collect())
    assert expected and got == canonical_rows(expected)


def test_suggestions_pair_equal_amounts(spark, rows):
    expected = [
        (r["id"], t["id"], r["debtor_number"], cents(r["amount_dc"]), r["value_date"], t["invoice_number"], t["invoice_date"])
        for r in rows.receipts
        for t in rows.open
        if r["debtor_number"] is not None
        and r["debtor_number"] == t["debtor_number"]
        and cents(r["amount_dc"]) == cents(t["amount_dc"]) != 0
    ]
    same(jobs.settlement_allocation_suggestions(spark, rows.base), expected)


def test_receipts_pay_the_oldest_terms_first(spark, rows):
    queues = defaultdict(lambda: ([], []))
    for side, found, date in ((0, rows.receipts, "value_date"), (1, rows.open, "invoice_date")):
        for r in sorted(found, key=lambda r: (r[date] or LAST, r["id"])):
            if r["debtor_number"] is not None and (r["amount_dc"] or 0) > 0:
                queues[r["debtor_number"]][side].append([r["amount_dc"], r])
    expected = []
    for debtor, (receipts, terms) in queues.items():
        while receipts and terms:
            paid = min(receipts[0][0], terms[0][0])
            receipts[0][0] -= paid
            terms[0][0] -= paid
            term = terms[0][1]
            expected.append((receipts[0][1]["id"], term["id"], debtor, term["invoice_number"], paid, terms[0][0]))
            for queue in (receipts, terms):
                if queue[0][0] == 0:
                    queue.pop(0)
    same(jobs.receipt_allocation(spark, rows.base), expected)


def test_statements_list_open_items(spark, rows):
    matched = defaultdict(Decimal)
    for r in rows.posted:
        matched[r["match_id"]] += cents(r["amount_dc"])
    items = [(r, r["invoice_date"], r["amount_dc"] or Decimal(0)) for r in rows.open]
    for r in rows.settled:
        rest = (r["amount_dc"] or Decimal(0)) - matched[r["id"]]
        if r["transaction_type"] == "K" and cents(rest) != 0:
            items.append((r, r["value_date"], -rest))
    balance, expected = defaultdict(Decimal), []
    for r, date, amount in sorted(items, key=lambda i: (i[1] or LAST, i[0]["id"])):
        if r["debtor_number"] in rows.customers:
            balance[r["debtor_number"]] += amount
            expected.append(
                (r["debtor_number"], r["id"], r["type"], r["invoice_number"], date, amount, balance[r["debtor_number"]])
            )
    same(jobs.customer_statements(spark, rows.base), expected)


def test_rollforward_has_every_month(spark, rows):
    moves = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for r in rows.posted:
        if r["transaction_type"] != "K" or not r["invoice_date"] or r["debtor_number"] not in rows.customers:
            continue
        days = [r["invoice_date"].date()]
        if r["match_id"] is not None:
            date = rows.lines.get(r["match_id"], {}).get("value_date")
            days.append(date.date() if date else REPORT_DAY)
        for kind, day in enumerate(days):
            if day <= REPORT_DAY:
                moves[r["debtor_number"], day.year * 12 + day.month - 1][kind] += r["amount_dc"] or 0
    first = {}
    for debtor, month in moves:
        first[debtor] = min(month, first.get(debtor, month))
    expected = []
    for debtor, start in first.items():
        closing = Decimal(0)
        for month in range(start, 2021 * 12 + 5):
            opening, (invoiced, settled) = closing, moves.get((debtor, month), (Decimal(0), Decimal(0)))
            closing += invoiced - settled
            expected.append((debtor, dt.date(month // 12, month % 12 + 1, 1), opening, invoiced, settled, closing))
    same(jobs.receivables_rollforward(spark, rows.base), expected)


def test_rollforward_of_odd_lines(spark):
    """Made-up lines: a term without id or amount, matches to missing and undated rows, and a debtor held twice."""
    day = dt.datetime
    term = ("W", "C", "1", "K")
    lines = [
        (None, *term, None, "a", day(2021, 3, 9), None, Decimal(5)),
        (1, *term, 4, "a", day(2021, 4, 1), None, Decimal(7)),
        (2, *term, 9, "a", day(2021, 4, 2), None, Decimal(1)),
        (3, *term, 5, "a", day(2021, 4, 3), None, None),
        (6, *term, None, None, day(2021, 4, 3), None, Decimal(3)),
        (4, "S", None, None, None, None, None, None, day(2021, 4, 30), Decimal(7)),
        (5, None, None, None, None, None, None, None, None, None),
    ]
    names = "id long, type string, status string, entry_number string, transaction_type string, match_id long, debtor_number string"
    table = spark.createDataFrame(lines, names + ", invoice_date timestamp_ntz, value_date timestamp_ntz, amount_dc decimal(19,4)")
    accounts = spark.createDataFrame([("a", "x", "C"), ("a", "y", "C"), (None, "z", "C")], "debtor_number string, debtor_code string, account_type string")
    found = open_items.receivables_rollforward(table, accounts, day(2021, 5, 12))
    months = [(dt.date(2021, 3, 1), 0, 5, 0, 5), (dt.date(2021, 4, 1), 5, 8, 7, 6), (dt.date(2021, 5, 1), 6, 0, 1, 5)]
    assert sorted(tuple(r) for r in found.collect()) == [("a", *m) for m in months]
    assert open_items.receivables_rollforward(table.limit(0), accounts, day(2021, 5, 12)).count() == 0


def test_clearing_groups_are_connected(spark, rows):
    lines = {r["id"]: r for r in rows.posted + rows.settled}
    group = {i: i for i in lines}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    invoices = {}
    for r in lines.values():
        links = [r["match_id"]] if r["type"] == "W" and r["match_id"] in lines else []
        if r["debtor_number"] is not None and r["invoice_number"]:
            links.append(invoices.setdefault((r["debtor_number"], r["invoice_number"]), r["id"]))
        for other in links:
            low, high = sorted((root(r["id"]), root(other)))
            group[high] = low
    sums = defaultdict(lambda: [0, Decimal(0)])
    for r in lines.values():
        sums[root(r["id"])][0] += 1
        sums[root(r["id"])][1] += (r["amount_dc"] or 0) * (1 if r["type"] == "S" else -1)
    same(
        jobs.clearing_groups(spark, rows.base),
        [(r["id"], r["type"], root(r["id"]), *sums[root(r["id"])]) for r in lines.values()],
    )


def test_letter_case_matters_only_where_spellings_differ(spark, rows, scratch):
    found = {r["debtor_number"]: r for r in jobs.letter_case_differences(spark, rows.base).collect()}
    assert found
    for name in ("bank_transactions", "accounts"):
        df = spark.read.parquet(f"{rows.base}/{name}.parquet")
        codes = [c for c, kind in df.dtypes if kind == "string" and c != "account_name"]
        upper = df.selectExpr(*[f"upper({c}) {c}" if c in codes else c for c in df.columns])
        upper.write.parquet(f"{scratch}/{name}.parquet")
    assert jobs.letter_case_differences(spark, scratch).count() == 0
    totals = {r["debtor_number"]: r for r in jobs.debtor_open_totals(spark, scratch).collect()}
    for number, row in found.items():
        want = (totals[number]["invoices"], totals[number]["saldo"]) if number in totals else (0, 0)
        assert (row["invoices_any_case"], row["saldo_any_case"]) == want


def test_one_large_amount_leaves_others_spread(spark):
    from pyspark.sql import functions as F

    from arrecon.operators.open_items import in_parts

    ends = spark.range(20_000).select(F.lit("1").alias("debtor_number"), (F.col("id") + F.when(F.col("id") > 19_990, 1e12).otherwise(0)).cast("decimal(38,4)").alias("end"))
    parts = in_parts(ends).groupBy("part").count().collect()
    assert len(parts) > 200 and max(r["count"] for r in parts) < 400
