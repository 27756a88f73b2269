"""What is owed: balances, ageing and exposure over invoice groups of posted terms.

An invoice group collapses the posted invoice terms of one invoice, journal
entry, debtor, creditor, partner name, relation code and currency (see
``arrecon.operators.rollup.invoice_rollup``).  The functions here read such
groups, or the ledger itself, and answer collection questions: what is still
open, what is overdue, how long invoices wait for their money, and how much
sits in each currency or payment method.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrecon.functions.rules import (
    AMOUNT,
    active_days,
    add_days,
    day_count,
    open_balance,
    paid_flag,
    payment_method_label,
)
from arrecon.operators.matching import (
    customer_columns,
    eligible_terms,
    invoice_terms,
    live_settlements,
    posted_terms,
    with_settlement_date,
)
from arrecon.operators.rollup import ITEM_KEYS, invoice_rollup
from arrecon.params import ReportParams


def term_groups(tx: DataFrame, accounts: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """Invoice groups built from posted invoice terms alone, without settlement lines."""
    return invoice_rollup(invoice_terms(tx, accounts, params))


def open_balances(groups: DataFrame) -> DataFrame:
    """Invoice amount, receipts and the balance still owed per invoice group."""
    return groups.select(
        *ITEM_KEYS,
        "invoice_date",
        "invoice_amount",
        "receipt_paid",
        open_balance().cast(AMOUNT).alias("saldo"),
    )


def days_outstanding(groups: DataFrame) -> DataFrame:
    """First invoice time, last settlement (or report) time and the days between."""
    return groups.select(
        *ITEM_KEYS,
        F.col("invoice_date").alias("start_date"),
        F.col("active_date").alias("end_date"),
        active_days().cast("int").alias("active_days"),
    )


def paid_flags(groups: DataFrame) -> DataFrame:
    """Receipts, amount due and the paid flag per invoice group."""
    return groups.select(*ITEM_KEYS, "receipt_paid", "other_invoice", paid_flag().alias("paid"))


def overdue_balances(groups: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Groups still owing money whose last due day lies before the report day."""
    report_day = F.lit(as_of.date())
    return (
        groups.select(*ITEM_KEYS, "due_date", open_balance().cast(AMOUNT).alias("saldo"))
        .where((F.col("saldo") > 0) & (F.to_date("due_date") < report_day))
        .withColumn("days_overdue", F.datediff(report_day, F.to_date("due_date")))
    )


# Upper bounds, in days past due, of the ageing buckets after "not due"; the last is open-ended.
AGEING_BOUNDS = (30, 60, 90)


def ageing_buckets(groups: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Open balance per debtor split by days past due at the report date.

    A group is not due when its last due day is the report day or later, or
    unknown; otherwise it falls in 1-30, 31-60, 61-90 or over 90 days past
    due.  One aggregation with a conditional sum per bucket, so every bucket
    is summed map-side in the same pass.
    """
    report_day = F.lit(as_of.date())
    late = F.datediff(report_day, F.to_date("due_date"))
    saldo = open_balance()
    buckets = {"not_due": F.coalesce(late <= 0, F.lit(True))}
    low = 1
    for high in AGEING_BOUNDS:
        buckets[f"days_{low}_{high}"] = late.between(low, high)
        low = high + 1
    buckets[f"days_over_{AGEING_BOUNDS[-1]}"] = late > AGEING_BOUNDS[-1]
    return groups.groupBy("debtor_number").agg(
        *[F.sum(F.when(cond, saldo)).cast(AMOUNT).alias(name) for name, cond in buckets.items()],
        F.sum(saldo).cast(AMOUNT).alias("saldo"),
    )


def debtor_open_totals(groups: DataFrame) -> DataFrame:
    """Per debtor: invoice groups, open groups, summed balance and the credit limit check.

    The credit line is the greatest among the debtor's customer rows; every
    such row joins every posted term of the debtor, so the groups carry it.
    """
    saldo = open_balance()
    totals = groups.groupBy("debtor_number").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count(F.when(saldo != 0, 1)).alias("open_invoices"),
        F.sum(saldo).cast(AMOUNT).alias("saldo"),
        F.max("credit_line").alias("credit_line"),
    )
    return totals.withColumn(
        "over_limit",
        F.coalesce(F.col("credit_line").isNotNull() & (F.col("saldo") > F.col("credit_line")), F.lit(False)),
    )


def letter_case_differences(exact: DataFrame, any_case: DataFrame) -> DataFrame:
    """Debtors whose invoice groups or balance differ once letter case is ignored.

    Both inputs are ``debtor_open_totals``, the second of a ledger read with ``ignore_case``.
    Spellings of a debtor number that differ in case are summed; a debtor on one side only has
    0 on the other.
    """
    spelled = exact.groupBy(F.upper("debtor_number").alias("debtor_number")).agg(
        F.sum("invoices").alias("invoices"), F.sum("saldo").cast(AMOUNT).alias("saldo")
    )
    folded = any_case.select(
        "debtor_number", F.col("invoices").alias("invoices_any_case"), F.col("saldo").alias("saldo_any_case")
    )
    both = spelled.join(folded, "debtor_number", "full").fillna(0, ["invoices", "invoices_any_case"])
    both = both.withColumns({c: F.coalesce(c, F.lit(0).cast(AMOUNT)) for c in ("saldo", "saldo_any_case")})
    return both.where("invoices <> invoices_any_case OR saldo <> saldo_any_case").select(
        "debtor_number", "invoices", "saldo", "invoices_any_case", "saldo_any_case"
    )


def days_outstanding_percentiles(ageing: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of days outstanding per debtor.

    ``percentile_approx`` keeps a mergeable quantile sketch per debtor, so a
    debtor holding a third of all groups is summarised map-side instead of
    being gathered into one task.  Its rank error is at most n / accuracy.
    """
    return (
        ageing.where(F.col("active_days").isNotNull())
        .groupBy("debtor_number")
        .agg(
            F.count(F.lit(1)).alias("groups"),
            F.percentile_approx("active_days", 0.5, accuracy).cast("int").alias("p50_days"),
            F.percentile_approx("active_days", 0.9, accuracy).cast("int").alias("p90_days"),
        )
    )


def term_pay_dates(terms: DataFrame) -> DataFrame:
    """Pay date of each invoice term settled after its invoice day."""
    days = day_count("invoice_date", "active_date")
    return (
        terms.where(days > 0)
        .select("id", "debtor_number", "invoice_date", days.alias("days"))
        .withColumn("pay_date", add_days("invoice_date", "days"))
    )


def currency_exposure(tx: DataFrame) -> DataFrame:
    """Open (unmatched) posted terms per transaction currency."""
    return (
        posted_terms(tx)
        .where(F.col("match_id").isNull())
        .groupBy("tc_code")
        .agg(
            F.count(F.lit(1)).alias("terms"),
            F.sum("amount_dc").cast(AMOUNT).alias("amount_dc"),
            F.sum("amount_tc").cast(AMOUNT).alias("amount_tc"),
        )
    )


def payment_method_labels(tx: DataFrame) -> DataFrame:
    """Every payment code in the ledger with its method name and row count."""
    return (
        tx.groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("payment_type", payment_method_label().alias("label"), "rows")
    )


def payment_method_receipts(tx: DataFrame) -> DataFrame:
    """Live settlements per payment method label: receipts and money received.

    Rows are counted per code first (map-side), then codes are labelled and
    merged per label, so the label lookup runs once per code, not per row.
    """
    per_code = (
        live_settlements(tx)
        .groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("receipts"), F.sum("amount_dc").alias("amount_dc"))
    )
    return (
        per_code.withColumn("label", payment_method_label())
        .groupBy("label")
        .agg(F.sum("receipts").alias("receipts"), F.sum("amount_dc").cast(AMOUNT).alias("amount_dc"))
    )


# Length, in days, of the trailing sales window of days sales outstanding.
DSO_WINDOW_DAYS = 90


def dso_by_debtor(groups: DataFrame, as_of: dt.datetime, window_days: int = DSO_WINDOW_DAYS) -> DataFrame:
    """Days sales outstanding per debtor at the report date.

    The open balance of the debtor's invoice groups dated up to the report
    day, divided by what the debtor was invoiced in the ``window_days`` days up to and including the
    report day, times ``window_days``.  NULL when nothing positive was
    invoiced in the window.  One aggregation; the window sum is conditional.
    """
    report_day = F.lit(as_of.date())
    age = F.datediff(report_day, F.to_date("invoice_date"))
    in_window = (age >= 0) & (age < window_days)
    totals = groups.where(age >= 0).groupBy("debtor_number").agg(
        F.sum(open_balance()).cast(AMOUNT).alias("saldo"),
        F.sum(F.when(in_window, F.col("invoice_amount"))).cast(AMOUNT).alias("window_sales"),
    )
    dso = F.col("saldo").cast("double") / F.col("window_sales").cast("double") * F.lit(float(window_days))
    return totals.withColumn("dso_days", F.when(F.col("window_sales") > 0, dso))


def credit_limit_breaches(terms: DataFrame, accounts: DataFrame) -> DataFrame:
    """First day on which each debtor's running open balance exceeded its credit line.

    Every invoice term adds its invoice amount on its invoice day and, once
    matched, takes its receipt off on its settlement day; both changes come
    from one pass over the terms.  They are summed per debtor and day first,
    map-side, so the running sum over a debtor's days sorts at most one row
    per calendar day, however many terms the debtor holds.  The credit line
    is the greatest among the debtor's eligible customer rows, the same line
    the terms carry; debtors that never exceeded it are left out.
    """
    day, delta = F.col("day"), F.col("delta")
    changes = F.inline(
        F.array(
            F.struct(F.to_date("invoice_date").alias("day"), F.col("invoice_amount").alias("delta")),
            F.struct(F.to_date("active_date").alias("day"), (-F.col("receipt_paid")).alias("delta")),
        )
    )
    daily = (
        terms.select("debtor_number", changes)
        .where(day.isNotNull() & delta.isNotNull())
        .groupBy("debtor_number", "day")
        .agg(F.sum("delta").alias("delta"))
    )
    by_day = Window.partitionBy("debtor_number").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.select("debtor_number", "day", F.sum("delta").over(by_day).cast(AMOUNT).alias("balance"))
    limits = customer_columns(accounts).groupBy("debtor_number").agg(F.max("credit_line").alias("credit_line"))
    over = running.join(limits, "debtor_number").where(F.col("balance") > F.col("credit_line"))
    first = over.groupBy("debtor_number", "credit_line").agg(F.min(F.struct("day", "balance")).alias("_first"))
    return first.select(
        "debtor_number",
        "credit_line",
        F.col("_first.day").alias("first_breach_day"),
        F.col("_first.balance").alias("balance"),
    )


def payment_delays(tx: DataFrame, accounts: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """How late each debtor pays: settled invoice terms measured against their due day.

    A term counts when it is matched to a row that exists and dates it, and
    it has a due date; it is late by the days from its due day to that
    settlement day (negative when paid early).  Per debtor: settled terms,
    terms paid late, the mean and greatest days late and the amount paid
    late.  Every aggregate is partial, so a debtor holding a third of the
    ledger is summed map-side.
    """
    terms = eligible_terms(tx, accounts, params).where(F.col("match_id").isNotNull())
    settled = with_settlement_date(terms, tx, params).where(F.col("found") & F.col("due_date").isNotNull())
    late = F.datediff(F.to_date("active_date"), F.to_date("due_date"))
    return (
        settled.select("debtor_number", "amount_dc", late.alias("days_late"))
        .groupBy("debtor_number")
        .agg(
            F.count(F.lit(1)).alias("settled_terms"),
            F.count(F.when(F.col("days_late") > 0, 1)).alias("paid_late"),
            F.avg("days_late").alias("avg_days_late"),
            F.max("days_late").alias("max_days_late"),
            F.sum(F.when(F.col("days_late") > 0, F.col("amount_dc"))).cast(AMOUNT).alias("amount_paid_late"),
        )
    )
