"""All report lines of a ledger from two scans: what settles each id, and the lines themselves.

The report reads the ledger for the totals matched to each settlement, for the dates that settle
terms, for the terms, for imbalanced settlements and for their remainders.  Here one keyed pass
gathers what other rows say about an id, and one pass over the lines takes every part from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrecon.functions.rules import (
    AMOUNT,
    CENTS_TOTAL,
    classified_amounts,
    is_live_settlement,
    is_matched_payment,
    is_posted_term,
    non_blank,
    reciprocal_rate,
    round_money,
    truncate_text,
)
from arrecon.operators.matching import branch_filter, control_accounts, join_customer
from arrecon.operators.rollup import ITEM_COLUMNS, ITEM_KEYS
from arrecon.params import ReportParams

TERM, SETTLEMENT, RESIDUAL = "term", "settlement", "residual"


def settling_facts(tx: DataFrame) -> DataFrame:
    """Per id (``of``): its earliest value date, and the total and number of posted terms matched to it.

    Every row speaks for its own id and, as a posted term, for the id it is matched to.
    """
    matched = F.when(is_posted_term(), F.col("match_id"))
    about = F.array(
        F.struct(F.col("id").alias("of"), F.col("value_date").alias("dated"), F.lit(None).cast(CENTS_TOTAL).alias("amount"), F.lit(0).alias("terms")),
        F.struct(matched.alias("of"), F.lit(None).cast("timestamp_ntz").alias("dated"), round_money("amount_dc").cast(CENTS_TOTAL).alias("amount"), F.lit(1).alias("terms")),
    )
    return tx.select(F.inline(about)).where("of IS NOT NULL AND (terms = 1 OR dated IS NOT NULL)").groupBy("of").agg(
        F.min("dated").alias("settled_on"), F.sum("amount").cast(CENTS_TOTAL).alias("matched_amount"), F.sum("terms").alias("matched_terms")
    )


def report_lines(
    tx: DataFrame, accounts: DataFrame, ledger_accounts: DataFrame, params: ReportParams = ReportParams()
) -> DataFrame:
    """Invoice terms, imbalanced settlements and settlement remainders, told apart by ``source``.

    A partly matched settlement gives two lines: one with its whole amount, if it stands on a control
    account, and one with what its terms leave of it.  Remainders are not yet summed per settlement.
    """
    rows = branch_filter(tx.where(is_posted_term() | is_live_settlement()), params)
    control = control_accounts(ledger_accounts).withColumnRenamed("ledger_account", "control")
    rows = join_customer(rows, accounts).join(control, F.col("offset_ledger_account") == F.col("control"), "left")
    # An open term has nothing to look up; its own id spreads such rows over all tasks.
    key = F.when(F.col("type") == "W", F.coalesce("match_id", "id")).otherwise(F.col("id"))
    rows = rows.join(settling_facts(tx), key == F.col("of"), "left")

    zero, live = F.lit(0), is_live_settlement()
    size = lambda c: F.abs(round_money(F.coalesce(F.col(c), zero)))
    imbalanced = live & F.col("control").isNotNull() & (size("amount_dc") != size("matched_amount"))
    unmatched = F.coalesce("matched_terms", zero) == 0
    sources = F.array(
        F.when(is_posted_term() & ~is_matched_payment(), TERM),
        F.when(imbalanced & unmatched if params.net_receipts else imbalanced, SETTLEMENT),
        F.when(live & non_blank("entry_number") & ~unmatched, RESIDUAL),
    )
    rows = rows.withColumn("source", F.explode(F.array_compact(sources)))

    amounts = classified_amounts()
    is_term, is_rest = F.col("source") == TERM, F.col("source") == RESIDUAL
    of_term = lambda c, otherwise=None: F.when(is_term, c).otherwise(otherwise)
    settled_on = F.coalesce(F.when(F.col("match_id").isNotNull(), F.col("settled_on")), params.as_of_literal())
    receipt = F.col("amount_dc") - F.when(is_rest, F.col("matched_amount")).otherwise(zero)
    rest = F.coalesce("amount_dc", zero) - F.coalesce("matched_amount", zero)
    return rows.select(
        "source",
        "id",
        of_term(F.col("invoice_date"), F.col("value_date")).alias("invoice_date"),
        of_term(settled_on, F.when(is_rest, F.col("value_date"))).alias("active_date"),
        "invoice_number",
        of_term(F.col("supplier_invoice_number"), F.lit("")).alias("supplier_invoice_number"),
        truncate_text("description").alias("description"),
        "due_date",
        *[of_term(amounts[c]).cast(AMOUNT).alias(c) for c in ("invoice_amount", "other", "disc_surc")],
        of_term(amounts["receipt_paid"], receipt).cast(AMOUNT).alias("receipt_paid"),
        F.when(is_rest, rest).cast(AMOUNT).alias("rest"),
        "payment_type",
        of_term(amounts["kept_type"], F.col("transaction_type")).alias("transaction_type"),
        "entry_number",
        "creditor_number",
        "debtor_number",
        "offset_name",
        "amount_tc",
        "tc_code",
        "relation",
        "credit_line",
        of_term(reciprocal_rate("exchange_rate")).alias("exchange_rate"),
    )


def report_items(lines: DataFrame, align_parties: bool = False) -> DataFrame:
    """Invoice items and settlement remainders of :func:`report_lines`, grouped in one shuffle.

    Terms and whole settlements group by invoice; remainders by settlement, kept when they do not round
    to zero.  A remainder carries its creditor in the debtor column unless ``align_parties`` is set.
    """
    is_rest = F.col("source") == RESIDUAL
    party = [k for k in ITEM_KEYS if k not in ("invoice_number", "entry_number", "tc_code")]
    keys = [F.when(~is_rest, F.col(k)).alias(f"its_{k}") for k in party]
    zero, total = F.lit(0), lambda c: F.sum(c).cast(AMOUNT)
    invoiced = F.coalesce("invoice_amount", zero) + F.coalesce("other", zero) + F.coalesce("disc_surc", zero)
    items = lines.groupBy(
        F.when(is_rest, "residual").otherwise("invoice").alias("item_kind"), F.when(is_rest, F.col("id")).alias("settlement"),
        "invoice_number", "entry_number", "tc_code", *keys,
    ).agg(
        *[F.min(c).alias(c) for c in ("invoice_date", "transaction_type")],
        *[F.max(c).alias(c) for c in ("active_date", "supplier_invoice_number", "description", "due_date", "payment_type", "credit_line", "exchange_rate", *party)],
        *[total(c).alias(c) for c in ("invoice_amount", "receipt_paid", "other", "disc_surc", "amount_tc")],
        total(F.when(~is_rest, invoiced)).alias("other_invoice"),
        F.max("transaction_type").alias("last_type"),
        round_money(F.sum("rest")).alias("rest"),
    ).where("item_kind = 'invoice' OR rest <> 0")
    rest = F.col("item_kind") == "residual"
    crossed = {"debtor_number": "creditor_number", "creditor_number": "debtor_number"} if not align_parties else {}
    shown = {c: F.when(rest, F.col(other)).otherwise(F.col(c)) for c, other in (crossed | {"transaction_type": "last_type"}).items()}
    return items.select(*[shown.get(c, F.col(c)).alias(c) for c in ITEM_COLUMNS], "item_kind")
