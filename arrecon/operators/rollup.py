"""Invoice items: report lines collapsed per invoice, and settlement remainders.

An item is one invoice group (invoice, entry, debtor, creditor, partner
name, relation code and currency) or one unallocated settlement remainder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrecon.functions.rules import AMOUNT

# Grouping keys of an invoice item.
ITEM_KEYS = (
    "invoice_number",
    "entry_number",
    "debtor_number",
    "creditor_number",
    "offset_name",
    "relation",
    "tc_code",
)

# Columns of an item, in order.
ITEM_COLUMNS = (
    "invoice_date",
    "active_date",
    "invoice_number",
    "entry_number",
    "supplier_invoice_number",
    "description",
    "due_date",
    "invoice_amount",
    "receipt_paid",
    "other",
    "disc_surc",
    "other_invoice",
    "payment_type",
    "transaction_type",
    "debtor_number",
    "creditor_number",
    "offset_name",
    "relation",
    "credit_line",
    "amount_tc",
    "tc_code",
    "exchange_rate",
)


def union_lines(imbalanced: DataFrame, terms: DataFrame) -> DataFrame:
    """Imbalanced settlements and invoice terms as one bag of report lines, tagged by source."""
    left = imbalanced.drop("matched_amount").withColumn("source", F.lit("settlement"))
    right = terms.withColumn("source", F.lit("term"))
    return left.unionByName(right)


def invoice_rollup(lines: DataFrame) -> DataFrame:
    """Collapse report lines to one item per invoice group; NULL keys group together.

    Dates and codes take min or max column by column, amounts are summed, and
    ``other_invoice`` sums invoice + other + discount with NULLs read as 0.
    Every aggregate is partial, so Spark combines map-side before the shuffle.
    """
    z = F.lit(0)
    return (
        lines.groupBy(*ITEM_KEYS)
        .agg(
            F.min("invoice_date").alias("invoice_date"),
            F.max("active_date").alias("active_date"),
            F.max("supplier_invoice_number").alias("supplier_invoice_number"),
            F.max("description").alias("description"),
            F.max("due_date").alias("due_date"),
            F.sum("invoice_amount").cast(AMOUNT).alias("invoice_amount"),
            F.sum("receipt_paid").cast(AMOUNT).alias("receipt_paid"),
            F.sum("other").cast(AMOUNT).alias("other"),
            F.sum("disc_surc").cast(AMOUNT).alias("disc_surc"),
            F.sum(
                F.coalesce(F.col("invoice_amount"), z)
                + F.coalesce(F.col("other"), z)
                + F.coalesce(F.col("disc_surc"), z)
            )
            .cast(AMOUNT)
            .alias("other_invoice"),
            F.max("payment_type").alias("payment_type"),
            F.min("transaction_type").alias("transaction_type"),
            F.max("credit_line").alias("credit_line"),
            F.sum("amount_tc").cast(AMOUNT).alias("amount_tc"),
            F.max("exchange_rate").alias("exchange_rate"),
        )
        .select(*ITEM_COLUMNS)
    )


def residual_items(
    residuals: DataFrame, align_parties: bool = False, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Settlement remainders as items.

    The report definition appends remainders with the debtor and creditor columns
    in swapped positions, so a remainder's debtor column carries the
    creditor number.  ``align_parties`` keeps each number in its own column.
    ``carry`` names columns of ``residuals`` passed through after the item
    columns.
    """
    debtor, creditor = ("debtor_number", "creditor_number")
    if not align_parties:
        debtor, creditor = creditor, debtor
    none = F.lit(None).cast(AMOUNT)
    return residuals.select(
        F.col("first_value_date").alias("invoice_date"),
        F.col("last_value_date").alias("active_date"),
        "invoice_number",
        "entry_number",
        F.lit("").alias("supplier_invoice_number"),
        "description",
        "due_date",
        none.alias("invoice_amount"),
        F.col("residual").alias("receipt_paid"),
        none.alias("other"),
        none.alias("disc_surc"),
        none.alias("other_invoice"),
        "payment_type",
        "transaction_type",
        F.col(debtor).alias("debtor_number"),
        F.col(creditor).alias("creditor_number"),
        "offset_name",
        "relation",
        "credit_line",
        "amount_tc",
        "tc_code",
        F.lit(None).cast("double").alias("exchange_rate"),
        *carry,
    )
