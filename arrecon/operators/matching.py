"""Matching terms to settlements.

The ledger holds terms (type W, amounts due) and settlements (type S, money
received).  A term names its settlement through ``match_id``.  These
operators total the terms per settlement and derive the report lines: the
imbalanced settlements, the invoice terms dated by their settlement, and the
unallocated remainders of partly matched settlements.

All inputs are the trimmed views of the extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrecon.functions.rules import (
    AMOUNT,
    CENTS_TOTAL,
    classified_amounts,
    has_transaction_type,
    in_processing_window,
    is_control_account,
    is_eligible_customer,
    is_live_settlement,
    is_matched_payment,
    is_posted_term,
    non_blank,
    reciprocal_rate,
    round_money,
    truncate_text,
)
from arrecon.params import ReportParams
from arrecon.sources.schemas import MONEY


def posted_terms(tx: DataFrame) -> DataFrame:
    """Terms that count as posted: type W, status C/A/P/J and a journal entry."""
    return tx.where(is_posted_term())


def live_settlements(tx: DataFrame) -> DataFrame:
    """Settlements that are not void (a NULL status fails)."""
    return tx.where(is_live_settlement())


def eligible_customers(accounts: DataFrame) -> DataFrame:
    """Partner rows of type C with a relation code."""
    return accounts.where(is_eligible_customer())


def customer_columns(accounts: DataFrame) -> DataFrame:
    """Eligible customers with the columns a report line takes from them."""
    return eligible_customers(accounts).select(
        "debtor_number",
        "account_id",
        F.col("account_name").alias("offset_name"),
        F.col("debtor_code").alias("relation"),
        "credit_line",
    )


def one_row_per_customer(accounts: DataFrame) -> DataFrame:
    """Eligible customers with one row per debtor number: the one with the greatest credit line.

    Figures per customer use it, so that a number held by two partner rows counts its lines once.
    """
    best = F.max(F.struct("credit_line", *[c for c in accounts.columns if c != "credit_line"])).alias("best")
    return eligible_customers(accounts).groupBy("debtor_number").agg(best).select(
        *[F.col(f"best.{c}").alias(c) for c in accounts.columns]
    )


def join_customer(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Inner join of ledger rows to every eligible customer row with their debtor number.

    A debtor number held by two customer rows repeats the ledger row, as the
    report definition does.  The planner broadcasts the customers while their
    size is under the broadcast threshold and shuffles both sides otherwise;
    adaptive execution splits the partition of a hot debtor.
    """
    return lines.join(customer_columns(accounts), "debtor_number", "inner")


def control_accounts(ledger_accounts: DataFrame) -> DataFrame:
    """Distinct debtor and creditor control accounts."""
    return ledger_accounts.where(is_control_account()).select("ledger_account").distinct()


def on_control_account(tx: DataFrame, ledger_accounts: DataFrame) -> DataFrame:
    """Rows booked against a control account; an account listed twice adds no rows."""
    ctl = control_accounts(ledger_accounts)
    return tx.join(ctl, tx["offset_ledger_account"] == ctl["ledger_account"], "left_semi")


def matched_totals(tx: DataFrame) -> DataFrame:
    """Rounded total of the posted terms matched to each settlement id.

    Each amount is rounded to cents, summed and rounded again, halves away
    from zero.  One row per non-NULL ``match_id`` whether or not that id
    exists.  The sum aggregates map-side, so a settlement shared by many
    terms costs one partial row per task.
    """
    return (
        posted_terms(tx)
        .where(F.col("match_id").isNotNull())
        .groupBy("match_id")
        .agg(round_money(F.sum(round_money("amount_dc"))).cast(CENTS_TOTAL).alias("matched_amount"))
    )


def _keyed_totals(totals: DataFrame) -> DataFrame:
    """Matched totals keyed by ``settlement_id``, a fresh column, ready to join ledger rows."""
    return totals.select(F.col("match_id").alias("settlement_id"), "matched_amount")


def settlement_dates(tx: DataFrame) -> DataFrame:
    """Earliest non-NULL value date per id, over rows of any type or status."""
    return (
        tx.where(F.col("value_date").isNotNull())
        .groupBy("id")
        .agg(F.min("value_date").alias("settlement_value_date"))
    )


def with_settlement_date(
    terms: DataFrame, tx: DataFrame, params: ReportParams, dates: DataFrame | None = None
) -> DataFrame:
    """Add ``active_date``: the matched row's value date, else ``as_of``; and ``found``.

    The lookup keeps the row count: ``settlement_dates`` has one row per id.
    ``dates`` may hold those dates already (a stream keeps them as state);
    it must cover every matched id of ``terms``.  Open terms have no key;
    rather than hash all of them to the one partition of NULL, their own id
    stands in as the shuffle key and the extra condition keeps them from
    matching anything.
    """
    dates = (settlement_dates(tx) if dates is None else dates).withColumnRenamed("id", "_sd_id")
    key = F.coalesce(terms["match_id"], terms["id"])
    joined = terms.join(
        dates, (key == dates["_sd_id"]) & terms["match_id"].isNotNull(), "left"
    )
    return joined.withColumn("found", F.col("settlement_value_date").isNotNull()).withColumn(
        "active_date", F.coalesce(F.col("settlement_value_date"), params.as_of_literal())
    ).drop("_sd_id")


def branch_filter(df: DataFrame, params: ReportParams) -> DataFrame:
    """Transaction-type filter and, with a cutoff, the processing window."""
    df = df.where(has_transaction_type(params.transaction_types))
    if params.cutoff is not None:
        df = df.where(in_processing_window(params.cutoff, params.start))
    return df


def imbalanced_settlements(
    tx: DataFrame,
    accounts: DataFrame,
    ledger_accounts: DataFrame,
    params: ReportParams = ReportParams(),
    totals: DataFrame | None = None,
) -> DataFrame:
    """Live settlements on a control account whose size differs from their matched total.

    Sizes are compared as absolute cents, a missing total read as 0, so a
    wholly unmatched settlement is imbalanced.  Each row becomes a report
    line carrying the whole amount as receipt.  With ``net_receipts`` only
    settlements without any matched term are kept.
    """
    totals = matched_totals(tx) if totals is None else totals
    settlements = branch_filter(live_settlements(tx), params)
    settlements = on_control_account(settlements, ledger_accounts)
    joined = settlements.join(_keyed_totals(totals), F.col("id") == F.col("settlement_id"), "left")
    zero = F.lit(0)
    cond = F.abs(round_money(F.coalesce(F.col("amount_dc"), zero))) != F.abs(
        round_money(F.coalesce(F.col("matched_amount"), zero))
    )
    if params.net_receipts:
        cond = cond & F.col("settlement_id").isNull()
    kept = join_customer(joined.where(cond).drop("settlement_id"), accounts)
    return kept.select(
        "id",
        F.col("value_date").alias("invoice_date"),
        F.lit(None).cast("timestamp_ntz").alias("active_date"),
        "invoice_number",
        F.lit("").alias("supplier_invoice_number"),
        truncate_text("description").alias("description"),
        "due_date",
        F.lit(None).cast(MONEY).alias("invoice_amount"),
        F.col("amount_dc").cast(MONEY).alias("receipt_paid"),
        F.lit(None).cast(MONEY).alias("other"),
        F.lit(None).cast(MONEY).alias("disc_surc"),
        "payment_type",
        "transaction_type",
        "offset_ledger_account",
        "entry_number",
        "offset_reference",
        "order_number",
        "creditor_number",
        "debtor_number",
        "offset_name",
        "amount_tc",
        "tc_code",
        "relation",
        "credit_line",
        F.lit(None).cast("double").alias("exchange_rate"),
        "matched_amount",
    )


def classify_amounts(terms: DataFrame) -> DataFrame:
    """Add the routed amount columns and ``kept_type`` to posted terms."""
    return terms.withColumns(classified_amounts())


def eligible_terms(tx: DataFrame, accounts: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """Posted terms the report keeps, joined to their eligible customers, not yet dated.

    Matched terms of type Y or Z are payments and are dropped; the
    transaction-type filter and, with a cutoff, the processing window apply.
    """
    terms = posted_terms(tx).where(~is_matched_payment())
    terms = branch_filter(terms, params)
    return join_customer(terms, accounts)


def invoice_terms(
    tx: DataFrame,
    accounts: DataFrame,
    params: ReportParams = ReportParams(),
    dates: DataFrame | None = None,
) -> DataFrame:
    """Posted terms of eligible customers as report lines, dated by their settlement.

    Matched terms of type Y or Z are dropped.  ``active_date`` is the value
    date of the row the match points at, else ``as_of``; ``dates`` may give
    the settlement dates precomputed.  The exchange rate is inverted here.
    """
    terms = eligible_terms(tx, accounts, params)
    dated = with_settlement_date(classify_amounts(terms), tx, params, dates)
    return dated.select(
        "id",
        "invoice_date",
        "active_date",
        "invoice_number",
        "supplier_invoice_number",
        truncate_text("description").alias("description"),
        "due_date",
        F.col("invoice_amount").cast(MONEY).alias("invoice_amount"),
        F.col("receipt_paid").cast(MONEY).alias("receipt_paid"),
        F.col("other").cast(MONEY).alias("other"),
        F.col("disc_surc").cast(MONEY).alias("disc_surc"),
        "payment_type",
        F.col("kept_type").alias("transaction_type"),
        "offset_ledger_account",
        "entry_number",
        "offset_reference",
        "order_number",
        "creditor_number",
        "debtor_number",
        "offset_name",
        "amount_tc",
        "tc_code",
        "relation",
        "credit_line",
        reciprocal_rate("exchange_rate").alias("exchange_rate"),
    )


def settlement_residuals(
    tx: DataFrame,
    accounts: DataFrame,
    params: ReportParams = ReportParams(),
    totals: DataFrame | None = None,
) -> DataFrame:
    """Unallocated remainder of each partly matched live settlement.

    Settlements with a journal entry, of eligible customers, that have a
    matched total M, grouped by id, invoice, entry and currency; a group is
    kept when the signed sum of amount - M, NULLs read as 0, rounds to
    non-zero.  ``residual`` is the plain sum of amount - M.
    """
    totals = matched_totals(tx) if totals is None else totals
    settlements = branch_filter(live_settlements(tx).where(non_blank("entry_number")), params)
    settlements = settlements.join(_keyed_totals(totals), F.col("id") == F.col("settlement_id"), "inner")
    joined = join_customer(settlements, accounts)
    zero = F.lit(0)
    m = F.col("matched_amount")
    a = F.col("amount_dc")
    return (
        joined.groupBy("id", "invoice_number", "entry_number", "tc_code")
        .agg(
            F.sum(a - m).cast(AMOUNT).alias("residual"),
            round_money(F.sum(F.coalesce(a, zero) - F.coalesce(m, zero))).alias("_check"),
            F.min("value_date").alias("first_value_date"),
            F.max("value_date").alias("last_value_date"),
            F.max("debtor_number").alias("debtor_number"),
            F.max("creditor_number").alias("creditor_number"),
            F.sum("amount_tc").cast(AMOUNT).alias("amount_tc"),
            F.max(truncate_text("description")).alias("description"),
            F.max("due_date").alias("due_date"),
            F.max("payment_type").alias("payment_type"),
            F.max("transaction_type").alias("transaction_type"),
            F.max("offset_name").alias("offset_name"),
            F.max("relation").alias("relation"),
            F.max("credit_line").alias("credit_line"),
        )
        .where(F.col("_check") != 0)
        .drop("_check")
    )


def unallocated_receipts(tx: DataFrame) -> DataFrame:
    """Live settlements that no posted term is matched to."""
    matched_ids = posted_terms(tx).where(F.col("match_id").isNotNull()).select(
        F.col("match_id").alias("settlement_id")
    ).distinct()  # a settlement shared by many terms is looked up once
    return live_settlements(tx).join(matched_ids, F.col("id") == F.col("settlement_id"), "left_anti")


def partly_allocated_receipts(tx: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Live settlements with matched terms whose rounded total differs from the receipt."""
    totals = matched_totals(tx) if totals is None else totals
    joined = live_settlements(tx).join(_keyed_totals(totals), F.col("id") == F.col("settlement_id"), "inner")
    unallocated = (
        round_money(F.coalesce(F.col("amount_dc"), F.lit(0))) - F.coalesce(F.col("matched_amount"), F.lit(0))
    ).cast(CENTS_TOTAL)
    return joined.withColumn("unallocated", unallocated).where(F.col("unallocated") != 0)
