"""The receivables fact table: one row per invoice item with its measures.

Net invoice amount, open balance (``saldo``), days outstanding and the paid
flag are computed in a single projection over the items, each from the
item's own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrecon.functions.rules import (
    AMOUNT,
    active_days,
    net_invoice_amount,
    open_balance,
    paid_flag,
    payment_method_label,
)
from arrecon.operators.lines import report_items, report_lines
from arrecon.operators.matching import invoice_terms
from arrecon.operators.rollup import invoice_rollup
from arrecon.params import ReportParams

FACT_COLUMNS = (
    "relation",
    "offset_number",
    "offset_name",
    "date",
    "invoice_number",
    "entry_number",
    "supplier_invoice_number",
    "invoice_amount",
    "invoice_amount_with_disc_surc",
    "disc_surc",
    "other",
    "receipt_paid",
    "saldo",
    "due_date",
    "active_days",
    "paid",
    "description",
    "payment_type",
    "amount_tc",
    "tc_code",
    "transaction_type",
    "credit_line",
    "exchange_rate",
    "item_kind",
)


def fact_measures(items: DataFrame) -> DataFrame:
    """Turn items into fact rows.

    invoice_amount includes discount and surcharge, while
    invoice_amount_with_disc_surc is the unadjusted amount (the source
    report's names).  saldo reads each NULL as 0.  active_days counts days
    from invoice to settlement, NULL when the net amount or the count is 0.
    paid is 1 when receipts cover the amount due.  Payment codes get labels.
    """
    cols = [
        F.col("relation"),
        F.col("debtor_number").alias("offset_number"),
        F.col("offset_name"),
        F.col("invoice_date").alias("date"),
        F.col("invoice_number"),
        F.col("entry_number"),
        F.col("supplier_invoice_number"),
        net_invoice_amount().cast(AMOUNT).alias("invoice_amount"),
        F.col("invoice_amount").alias("invoice_amount_with_disc_surc"),
        F.col("disc_surc"),
        F.col("other"),
        F.col("receipt_paid"),
        open_balance().cast(AMOUNT).alias("saldo"),
        F.col("due_date"),
        active_days().cast("int").alias("active_days"),
        paid_flag().alias("paid"),
        F.col("description"),
        payment_method_label().alias("payment_type"),
        F.col("amount_tc"),
        F.col("tc_code"),
        F.col("transaction_type"),
        F.col("credit_line"),
        F.col("exchange_rate"),
    ]
    if "item_kind" in items.columns:
        cols.append(F.col("item_kind"))
    return items.select(*cols)


def receivables_items(
    tx: DataFrame,
    accounts: DataFrame,
    ledger_accounts: DataFrame,
    params: ReportParams = ReportParams(),
) -> DataFrame:
    """Invoice items and settlement remainders, before the fact measures.

    The ledger is scanned twice: for what settles each id, and for the lines.
    """
    return report_items(report_lines(tx, accounts, ledger_accounts, params), params.align_parties)


def receivables_fact(
    tx: DataFrame,
    accounts: DataFrame,
    ledger_accounts: DataFrame,
    params: ReportParams = ReportParams(),
) -> DataFrame:
    """The invoice fact table of the reconciliation report."""
    return fact_measures(receivables_items(tx, accounts, ledger_accounts, params))


def term_items(tx: DataFrame, accounts: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """Invoice groups of posted invoice terms only (no settlement lines)."""
    return invoice_rollup(invoice_terms(tx, accounts, params))
