"""Receipt matching and payment behaviour equal plain loops over the same ledger, on regular and on odd tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations
from statistics import median

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from arrecon.operators import partners
from arrecon.operators.upsert import known_at, line_history
from arrecon.plans import jobs
from tests.test_open_items import REPORT_DAY, Rows, text

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def rows(request, data_root):
    base = os.path.join(data_root, request.param)
    return Rows(base) if os.path.isdir(base) else pytest.skip(f"no folder {request.param}")


def terms(rows):
    """Posted invoice terms of customers."""
    return [r for r in rows.posted if r["transaction_type"] == "K" and r["debtor_number"] in rows.customers]


def paid_on(rows, term):
    found = rows.lines.get(term["match_id"])
    return found and found["value_date"]


def same(frame, wanted):
    found = sorted((tuple(r) for r in frame.collect()), key=str)
    assert len(found) == len(wanted)
    for a, b in zip(found, sorted(wanted, key=str)):
        assert a == pytest.approx(b) if any(isinstance(x, float) for x in a) else a == b


def test_receipt_reference_matches(spark, rows):
    def names(description, number):
        description, number, at = (description or "").lower(), number.lower(), -1
        while number and (at := description.find(number, at + 1)) >= 0:
            around = description[at - 1 : at] + description[at + len(number) : at + len(number) + 1]
            if not any(c.isalpha() or unicodedata.category(c) == "Nd" for c in around):
                return True
        return False

    known, wanted = defaultdict(list), []
    for t in rows.open:
        known[(t["invoice_number"] or "").strip(" ")].append(t)
    for r in rows.receipts:
        for t in (t for number, some in known.items() if names(r["description"], number) for t in some):
            mine = r["debtor_number"] is not None and r["debtor_number"] == t["debtor_number"]
            wanted.append((r["id"], t["id"], t["invoice_number"], mine, r["amount_dc"], t["amount_dc"]))
    same(jobs.receipt_reference_matches(spark, rows.base), wanted)


def first_combination(amounts, total):
    for size in (2, 3):
        for some in combinations(range(len(amounts)), size):
            if sum(amounts[k] for k in some) == total:
                return some
    return None


def test_realised_exchange_differences(spark, rows):
    rates, wanted = defaultdict(list), []
    for r in rows.lines.values():
        rate = r["exchange_rate"]
        if rate is not None and 0 < rate < math.inf and r["value_date"] and r["tc_code"] is not None:
            rates[r["tc_code"].upper()].append((r["value_date"], r["id"], rate))
    for t in terms(rows):
        code, day = (t["tc_code"] or "").upper(), paid_on(rows, t)
        if code.strip() in ("", "EUR") or not day or t["amount_dc"] is None or t["amount_tc"] is None:
            continue
        rate = max((x for x in rates[code] if x[0] <= day), default=(None,) * 3)[2]
        wanted.append((t["id"], t["debtor_number"], code, day, rate, rate and float(t["amount_tc"]) / rate - float(t["amount_dc"])))
    found = {r.id: r for r in jobs.realised_exchange_differences(spark, rows.base).collect()}
    assert len(found) == len(wanted)
    for key, *rest, difference in wanted:
        assert tuple(found[key])[1:5] == tuple(rest) and found[key].difference == pytest.approx(difference, abs=1e-6)


def test_overdue_periods(spark, rows):
    days = defaultdict(lambda: defaultdict(list))
    for t in terms(rows):
        if t["due_date"] and (t["amount_dc"] or 0) > 0:
            settled = (paid_on(rows, t) or dt.datetime.combine(REPORT_DAY, dt.time())).date() if t["match_id"] is not None else dt.date.max
            day = t["due_date"].date() + DAY
            while day < settled and day <= REPORT_DAY:
                days[t["debtor_number"]][day].append(t)
                day += DAY
    wanted = []
    for debtor, overdue in days.items():
        for day in sorted(overdue):
            if day - DAY not in overdue:
                wanted.append([debtor, day, day, set(), Decimal(0)])
            run = wanted[-1]
            run[2], run[4] = day, max(run[4], sum(t["amount_dc"] for t in overdue[day]))
            run[3] |= {t["id"] for t in overdue[day]}
    same(jobs.overdue_periods(spark, rows.base), [(a, b, c, len(d), e) for a, b, c, d, e in wanted])


def survival(rows):
    ages, paid = [], Counter()
    for t in terms(rows):
        if t["invoice_date"] and t["invoice_date"].date() <= REPORT_DAY:
            day = paid_on(rows, t) if t["match_id"] is not None else None
            done = day is not None and day.date() <= REPORT_DAY
            ages.append((max(0, ((day.date() if done else REPORT_DAY) - t["invoice_date"].date()).days), done, t))
            paid[ages[-1][0]] += done
    table, share = [], 1.0
    for days in sorted(d for d, n in paid.items() if n):
        at_risk = sum(age >= days for age, *_ in ages)
        share *= 1 - paid[days] / at_risk
        table.append((days, at_risk, paid[days], share))
    return ages, table


def test_payment_survival_and_forecast(spark, rows):
    ages, table = survival(rows)
    found = sorted(tuple(r) for r in jobs.payment_survival(spark, rows.base).collect())
    assert [r[:3] for r in found] == [r[:3] for r in table]
    assert [r[3] for r in found] == pytest.approx([r[3] for r in table])
    left = lambda n: next((share for days, _, _, share in reversed(table) if days <= n), 1.0)
    wanted = defaultdict(float)
    for age, done, t in ages:
        if not done and (t["amount_dc"] or 0) > 0:
            for week in range(13):
                gone = (left(age + 7 * week) - left(age + 7 * week + 7)) / left(age) if left(age) else 0
                wanted[t["debtor_number"], REPORT_DAY + DAY * (1 + 7 * week)] += float(t["amount_dc"]) * gone
    forecast = {(r.debtor_number, r.week_start): r.expected for r in jobs.cash_forecast(spark, rows.base).collect()}
    assert forecast == pytest.approx(dict(wanted))


def test_unusual_amounts(spark, rows):
    sizes, wanted = defaultdict(list), {}
    for t in terms(rows):
        if t["invoice_date"] and (t["amount_dc"] or 0) > 0:
            sizes[t["debtor_number"]].append((math.log(t["amount_dc"]), t["id"]))
    for some in sizes.values():
        usual = median(s for s, _ in some)
        spread = median(abs(s - usual) for s, _ in some)
        if len(some) >= 10:
            wanted |= {i: (math.exp(usual), abs(s - usual) / spread if spread else None) for s, i in some if abs(s - usual) > 5 * spread}
    found = {r.id: (r.usual_amount, r.spreads) for r in jobs.unusual_amounts(spark, rows.base).collect()}
    assert found.keys() == wanted.keys()
    assert all(found[i] == pytest.approx(wanted[i]) for i in wanted)


def test_distinct_payers_by_period(spark, rows):
    months = defaultdict(set)
    for r in rows.settled:
        if (r["amount_dc"] or 0) > 0 and r["value_date"] and r["debtor_number"] is not None:
            months[r["value_date"].date().replace(day=1)].add(r["debtor_number"])
    found = {(r.first_month, r.last_month): r.payers for r in jobs.distinct_payers_by_period(spark, rows.base).collect()}
    assert len(found) == len(months) * (len(months) + 1) // 2
    for (first, last), payers in found.items():
        exact = len(set().union(*[some for month, some in months.items() if first <= month <= last]))
        assert abs(payers - exact) <= max(1, 0.05 * exact)


def test_receivables_subtotals(spark, rows):
    places, sums = {}, defaultdict(lambda: [set(), 0, Decimal(0)])
    for r in sorted(pq.read_table(f"{rows.base}/accounts.parquet").to_pylist(), key=lambda r: r["account_id"]):
        if text(r["account_type"]) == "C" and text(r["debtor_code"]):
            places.setdefault(text(r["debtor_number"]), (text(r["country"]), text(r["city"])))
    for t in rows.open:
        debtor = t["debtor_number"]
        if debtor is not None and debtor in places:
            country, city = places[debtor]
            for key in (("customer", country, city, debtor), ("city", country, city, None), ("country", country, None, None), ("total", None, None, None)):
                held = sums[key]
                held[0].add(debtor)
                held[1], held[2] = held[1] + 1, held[2] + (t["amount_dc"] or 0)
    same(jobs.receivables_subtotals(spark, rows.base), [(*k, len(a), b, c) for k, (a, b, c) in sums.items()])


def test_similar_partner_names(spark, rows):
    names = {}
    for r in pq.read_table(f"{rows.base}/accounts.parquet").to_pylist():
        name = partners.plain_name(r["account_name"])
        if name:
            names[r["account_id"]] = {name[k : k + 3] for k in range(max(1, len(name) - 2))}
    wanted = []
    for a, b in combinations(sorted(names), 2):
        shared = len(names[a] & names[b]) / len(names[a] | names[b])
        if shared >= 0.8:
            wanted.append((a, b, shared))
    found = {(r[0], r[1]): r[2] for r in jobs.similar_partner_names(spark, rows.base).collect()}
    assert found == pytest.approx({(a, b): s for a, b, s in wanted})


def test_ledger_as_known_at(spark, rows):
    stored = pq.read_table(f"{rows.base}/bank_transactions.parquet").to_pylist()
    history = jobs.ledger_as_known_at(spark, rows.base)
    assert history.count() == len({(r["id"], r["modified_at"]) for r in stored})
    newest = {r.id: text(r.status) for r in history.where("valid_to IS NULL").collect()}
    assert newest == {i: r["status"] for i, r in rows.lines.items()}
    moment = sorted(r["modified_at"] for r in stored)[len(stored) // 2]
    latest = defaultdict(lambda: dt.datetime.min)
    for r in stored:
        if r["modified_at"] <= moment:
            latest[r["id"]] = max(latest[r["id"]], r["modified_at"])
    assert {r.id: r.modified_at for r in known_at(history, moment).collect()} == latest


def test_history_has_no_gaps(spark):
    at = [dt.datetime(2021, 1, d) for d in (1, 2, 3)]
    table = spark.createDataFrame(
        [(1, "b", at[0]), (1, "a", at[0]), (1, None, at[0]), (1, "a", at[2]), (1, "a", at[2]), (2, None, at[1])], "id long, v string, modified_at timestamp_ntz"
    )
    found = sorted(tuple(r) for r in line_history(table).select("id", F.coalesce("v", F.lit("")), "modified_at", "valid_to").collect())
    assert found == [(1, "a", at[2], None), (1, "b", at[0], at[2]), (2, "", at[1], None)]
