"""Ledger checks: the dirt every report has to live with.

Each check returns the offending rows or keys, so a data team can see why a
total moved: repeated or corrected ledger lines, matches that point nowhere,
debtor numbers held twice or not at all, settlements dated by void rows and
lines processed after the cutoff.

All inputs are the trimmed views of the extracts unless a function says
otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrecon.functions.rules import AMOUNT, is_posted_term, processing_day


def dangling_matches(tx: DataFrame) -> DataFrame:
    """Terms of any status whose ``match_id`` names no ledger row."""
    terms = tx.where((F.col("type") == "W") & F.col("match_id").isNotNull())
    ids = tx.select(F.col("id").alias("_known_id")).distinct()
    return terms.join(ids, terms["match_id"] == ids["_known_id"], "left_anti")


def duplicate_transaction_ids(raw_tx: DataFrame) -> DataFrame:
    """Ids on two or more rows: how many rows, how many distinct versions, when changed.

    Takes the ledger exactly as stored, so a re-sent copy and a correction
    that only adds a trailing space are told apart.  The row count per id
    aggregates map-side over the id alone; only rows of repeated ids (about
    one in a hundred) are then compared column by column, nulls equal.
    """
    repeated = (
        raw_tx.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("modified_at").alias("first_modified"),
            F.max("modified_at").alias("last_modified"),
        )
        .where(F.col("rows") >= 2)
    )
    versions = (
        raw_tx.join(repeated.select("id"), "id", "left_semi")
        .distinct()
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("versions"))
    )
    return repeated.join(versions, "id", "inner").select(
        "id", "rows", "versions", "first_modified", "last_modified"
    )


def duplicate_debtor_accounts(accounts: DataFrame) -> DataFrame:
    """Debtor numbers on two or more partner rows, with distinct names and customer rows."""
    return (
        accounts.where(F.col("debtor_number").isNotNull())
        .groupBy("debtor_number")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.countDistinct("account_name").alias("names"),
            F.count(F.when(F.col("account_type") == "C", 1)).alias("customers"),
        )
        .where(F.col("accounts") >= 2)
    )


def orphan_debtor_lines(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ledger lines whose non-null debtor number matches no partner row."""
    known = accounts.where(F.col("debtor_number").isNotNull()).select(
        F.col("debtor_number").alias("_known_debtor")
    ).distinct()
    lines = tx.where(F.col("debtor_number").isNotNull())
    return lines.join(known, lines["debtor_number"] == known["_known_debtor"], "left_anti")


def void_settlement_dating(tx: DataFrame) -> DataFrame:
    """Posted terms whose matched id exists only as void rows, with the date they still take."""
    targets = tx.groupBy(F.col("id").alias("_target_id")).agg(
        F.bool_and(F.coalesce(F.col("status") == "V", F.lit(False))).alias("_all_void"),
        F.min("value_date").alias("settlement_value_date"),
    )
    terms = tx.where(is_posted_term() & F.col("match_id").isNotNull())
    return (
        terms.join(targets, terms["match_id"] == targets["_target_id"], "inner")
        .where(F.col("_all_void"))
        .select("id", "match_id", "debtor_number", "settlement_value_date")
    )


def late_processed_rows(tx: DataFrame, cutoff: dt.date) -> DataFrame:
    """Lines processed after ``cutoff`` (by processing day), with days from value day."""
    return tx.where(processing_day() > F.lit(cutoff)).select(
        "id",
        "type",
        "debtor_number",
        "value_date",
        "processing_date",
        F.datediff(processing_day(), F.to_date("value_date")).alias("days_late"),
    )


def invoice_status_summary(tx: DataFrame) -> DataFrame:
    """Rows, summed amount and null amounts per type, status and transaction type."""
    return tx.groupBy("type", "status", "transaction_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("amount_dc").cast(AMOUNT).alias("amount_dc"),
        F.count(F.when(F.col("amount_dc").isNull(), 1)).alias("null_amounts"),
    )


def settlement_match_counts(tx: DataFrame) -> DataFrame:
    """Per matched settlement id: posted terms, distinct invoices, and whether it exists."""
    counts = (
        tx.where(is_posted_term() & F.col("match_id").isNotNull())
        .groupBy("match_id")
        .agg(
            F.count(F.lit(1)).alias("terms"),
            F.countDistinct("invoice_number").alias("invoices"),
        )
    )
    settlement_ids = tx.where(F.col("type") == "S").select(F.col("id").alias("_sid")).distinct()
    return (
        counts.join(settlement_ids, counts["match_id"] == settlement_ids["_sid"], "left")
        .select(
            "match_id",
            "terms",
            "invoices",
            F.col("_sid").isNotNull().alias("settlement_exists"),
        )
    )
