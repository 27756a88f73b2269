"""Open items: what receipts could still pay, and what customers owe over time.

All functions read current lines: the latest row of each id, trimmed, so a
line that was sent again changes nothing.  Customers are looked up by a
semi-join, so a debtor number held by two partner rows counts its lines once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrecon.functions.rules import AMOUNT, INVOICE_TYPES, has_transaction_type, non_blank, round_money
from arrecon.operators.components import components
from arrecon.operators.matching import (
    eligible_customers,
    live_settlements,
    matched_totals,
    posted_terms,
    unallocated_receipts,
    with_settlement_date,
)
from arrecon.params import ReportParams
from arrecon.session import kept
from arrecon.sources.schemas import MONEY


def open_terms(lines: DataFrame) -> DataFrame:
    """Posted invoice terms that are matched to nothing."""
    return posted_terms(lines).where(has_transaction_type(INVOICE_TYPES) & F.col("match_id").isNull())


def of_customers(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Lines whose debtor number at least one eligible customer holds."""
    return lines.join(eligible_customers(accounts).select("debtor_number"), "debtor_number", "left_semi")


def allocation_suggestions(lines: DataFrame) -> DataFrame:
    """Unallocated receipts beside the open invoice terms of the same debtor and amount.

    Amounts are compared in cents with their sign; nothing pairs with an amount of 0.
    """
    cents = round_money("amount_dc").cast("decimal(19,2)").alias("amount")
    receipts = unallocated_receipts(lines).select(
        F.col("id").alias("receipt_id"), "debtor_number", cents, F.col("value_date").alias("receipt_date")
    )
    terms = open_terms(lines).select(
        F.col("id").alias("term_id"), "debtor_number", cents, "invoice_number", "invoice_date"
    )
    pairs = receipts.where("amount <> 0").join(terms, ["debtor_number", "amount"])
    return pairs.select(
        "receipt_id", "term_id", "debtor_number", "amount", "receipt_date", "invoice_number", "invoice_date"
    )


# Ids in one stretch of a debtor's undated items, which are in order of id alone.
UNDATED_STRETCH = 1_000_000


def with_running_total(items: DataFrame, date: str, total: str) -> DataFrame:
    """Add ``total``: the sum of the debtor's ``amount`` up to each item, by date (null last), then id.

    Amounts are first summed per debtor and day, so no task sorts more than one day of a debtor.
    """
    undated = F.lit(1 << 50) + F.expr(f"id div {UNDATED_STRETCH}")
    items = items.withColumn("stretch", F.coalesce(F.unix_date(F.to_date(date)).cast("long"), undated))
    stretches = items.groupBy("debtor_number", "stretch").agg(F.sum("amount").alias("sum"))
    earlier = Window.partitionBy("debtor_number").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = stretches.select(
        "debtor_number", "stretch", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before")
    )
    so_far = (
        Window.partitionBy("debtor_number", "stretch")
        .orderBy(date, "id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        items.join(before, ["debtor_number", "stretch"])
        .withColumn(total, (F.col("before") + F.sum("amount").over(so_far)).cast(AMOUNT))
        .drop("stretch", "before")
    )


# Parts that a debtor's items are cut into, so that no task holds all items of a large debtor.
ALLOCATION_PARTS = 256


def in_parts(ends: DataFrame) -> DataFrame:
    """Add ``part``: where among its debtor's items an ``end`` stands, each part with about as many of them.

    Parts are cut at quantiles, so one very large amount does not push all others into one part.
    """
    shares = [k / ALLOCATION_PARTS for k in range(1, ALLOCATION_PARTS)]
    cuts = ends.groupBy("debtor_number").agg(F.percentile_approx("end", shares, 10 * ALLOCATION_PARTS).alias("cuts"))
    part = F.size(F.filter("cuts", lambda cut: cut < F.col("end")))
    return ends.join(cuts, "debtor_number").withColumn("part", part).drop("cuts")


def receipt_allocation(lines: DataFrame) -> DataFrame:
    """Spread each debtor's unallocated receipts over its open invoice terms, oldest first.

    Receipts in order lie end to end on one line of money, and so do the terms.  Every end of a
    receipt or a term closes a piece of that line, which belongs to the next receipt and the next
    term to end.  So the work grows with the items, not with their pairs.
    """
    positive = F.col("amount_dc") > 0
    receipts = unallocated_receipts(lines).where(positive & F.col("debtor_number").isNotNull())
    receipts = with_running_total(
        receipts.select("debtor_number", "id", "value_date", F.col("amount_dc").alias("amount")), "value_date", "end"
    )
    terms = open_terms(lines).where(positive & F.col("debtor_number").isNotNull())
    terms = with_running_total(
        terms.select("debtor_number", "id", "invoice_date", "invoice_number", F.col("amount_dc").alias("amount")),
        "invoice_date",
        "end",
    )
    ends = receipts.select("debtor_number", "end", F.struct("end", "id").alias("receipt")).unionByName(
        terms.select("debtor_number", "end", F.struct("end", "id", "invoice_number").alias("term")),
        allowMissingColumns=True,
    )
    ends = in_parts(ends)

    by_part = Window.partitionBy("debtor_number")
    later = by_part.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_part.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        ends.groupBy("debtor_number", "part")
        .agg(F.min("receipt").alias("receipt"), F.min("term").alias("term"), F.max("end").alias("end"))
        .select(
            "debtor_number",
            "part",
            F.min("receipt").over(later).alias("later_receipt"),
            F.min("term").over(later).alias("later_term"),
            F.coalesce(F.max("end").over(earlier), F.lit(0)).alias("part_start"),
        )
    )
    is_term = F.col("term").isNotNull()
    in_part = Window.partitionBy("debtor_number", "part")
    forward = in_part.orderBy("end", is_term)
    onward = in_part.orderBy(F.desc("end"), is_term.desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = ends.join(parts, ["debtor_number", "part"]).select(
        "debtor_number",
        "end",
        F.coalesce(F.lag("end").over(forward), "part_start").alias("start"),
        F.coalesce(F.min("receipt").over(onward), "later_receipt").alias("receipt"),
        F.coalesce(F.min("term").over(onward), "later_term").alias("term"),
    )
    return pieces.where("end > start AND receipt IS NOT NULL AND term IS NOT NULL").select(
        F.col("receipt.id").alias("receipt_id"),
        F.col("term.id").alias("term_id"),
        "debtor_number",
        F.col("term.invoice_number").alias("invoice_number"),
        (F.col("end") - F.col("start")).cast(MONEY).alias("allocated"),
        (F.col("term.end") - F.col("end")).cast(MONEY).alias("still_open"),
    )


def customer_statements(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every unpaid invoice term and unallocated rest of a receipt, with the customer's running balance."""
    amount = F.coalesce("amount_dc", F.lit(0))
    unpaid = open_terms(lines).select(
        "debtor_number", "id", "type", "invoice_number", F.col("invoice_date").alias("item_date"),
        amount.cast(AMOUNT).alias("amount"),
    )
    totals = matched_totals(lines).withColumnRenamed("match_id", "settlement_id")
    receipts = live_settlements(lines).where(has_transaction_type(INVOICE_TYPES))
    rest = (amount - F.coalesce("matched_amount", F.lit(0))).cast(AMOUNT)
    rests = receipts.join(totals, F.col("id") == F.col("settlement_id"), "left").where(round_money(rest) != 0).select(
        "debtor_number", "id", "type", "invoice_number", F.col("value_date").alias("item_date"),
        (-rest).alias("amount"),
    )
    return with_running_total(of_customers(unpaid.union(rests), accounts), "item_date", "balance")


def receivables_rollforward(lines: DataFrame, accounts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Opening balance, invoiced, settled and closing balance per customer and month up to ``as_of``.

    A term is invoiced on its invoice day, and settled on the value date of the row it is matched
    to, or on the report day when that row is missing or undated.  Months without movement carry
    the balance on.

    Settlement dates are looked up among lines with an id.  Terms are read from the same lines, and from
    the few without an id apart, so that Spark shuffles the ledger once for both.
    """
    with_id, without_id = lines.where("id IS NOT NULL"), lines.where("id IS NULL")
    terms = posted_terms(with_id.union(without_id)).where(has_transaction_type(INVOICE_TYPES) & F.col("invoice_date").isNotNull())
    dated = with_settlement_date(of_customers(terms, accounts), lines, ReportParams(as_of=as_of))
    amount, none = F.coalesce("amount_dc", F.lit(0)).cast(AMOUNT), F.lit(0).cast(AMOUNT)
    settled_on = F.when(F.col("match_id").isNotNull(), F.to_date("active_date"))
    moves = F.inline(
        F.array(
            F.struct(F.to_date("invoice_date").alias("day"), amount.alias("invoiced"), none.alias("settled")),
            F.struct(settled_on.alias("day"), none.alias("invoiced"), amount.alias("settled")),
        )
    )
    monthly = (
        dated.select("debtor_number", moves)
        .where(F.col("day") <= F.lit(as_of.date()))
        .groupBy("debtor_number", F.trunc("day", "month").alias("first"))
        .agg(F.sum("invoiced").cast(AMOUNT).alias("invoiced"), F.sum("settled").cast(AMOUNT).alias("settled"))
    )
    by_month = Window.partitionBy("debtor_number").orderBy("first")
    change = F.col("invoiced") - F.col("settled")
    last = F.add_months(F.lead("first").over(by_month), -1)
    months = monthly.withColumn("closing", F.sum(change).over(by_month).cast(AMOUNT)).withColumn(
        "last", F.coalesce(last, F.lit(as_of.date().replace(day=1)))
    )
    months = months.withColumn("month", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))))
    moved = F.col("month") == F.col("first")
    return months.select(
        "debtor_number",
        "month",
        F.when(moved, F.col("closing") - change).otherwise(F.col("closing")).cast(AMOUNT).alias("opening"),
        F.when(moved, F.col("invoiced")).otherwise(none).alias("invoiced"),
        F.when(moved, F.col("settled")).otherwise(none).alias("settled"),
        "closing",
    )


def clearing_groups(lines: DataFrame) -> DataFrame:
    """Lines that belong together through matches or a shared invoice, and what each group lacks to balance.

    Lines of one invoice are linked to the first of them, so links grow with the lines.
    """
    columns = ("id", "type", "match_id", "debtor_number", "invoice_number", "amount_dc")
    lines = kept(posted_terms(lines).union(live_settlements(lines)).select(*columns), "clearing-lines")
    known = lines.select(F.col("id").alias("match_id"))
    matches = lines.where((F.col("type") == "W") & F.col("match_id").isNotNull()).join(known, "match_id", "left_semi")
    invoiced = lines.where(F.col("debtor_number").isNotNull() & non_blank("invoice_number"))
    invoice = ["debtor_number", "invoice_number"]
    firsts = invoiced.groupBy(*invoice).agg(F.min("id").alias("b"))
    links = matches.select(F.col("id").alias("a"), F.col("match_id").alias("b")).union(
        invoiced.join(firsts, invoice).select("id", "b")
    )
    amount = F.coalesce("amount_dc", F.lit(0))
    grouped = lines.join(components(links), F.col("id") == F.col("node"), "left").select(
        "id",
        "type",
        F.coalesce("root", "id").alias("group_id"),
        F.when(F.col("type") == "S", amount).otherwise(-amount).alias("amount"),
    )
    sums = grouped.groupBy("group_id").agg(
        F.count("*").alias("group_lines"), F.sum("amount").cast(AMOUNT).alias("difference")
    )
    return grouped.join(sums, "group_id").select("id", "type", "group_id", "group_lines", "difference")


def receivables_subtotals(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Open terms by country, city and customer, with subtotals and a grand total, in one pass.

    A customer stands at the place of its partner row with the least id.  ``level`` tells a subtotal
    from a place whose country or city is null.
    """
    place = F.min(F.struct("account_id", "country", "city"))
    places = eligible_customers(accounts).where("debtor_number IS NOT NULL").groupBy("debtor_number").agg(place.alias("at"))
    customers = (
        open_terms(lines)
        .groupBy("debtor_number")
        .agg(F.count("*").alias("open_terms"), F.sum(F.coalesce("amount_dc", F.lit(0))).alias("saldo"))
        .join(places, "debtor_number")
        .select("at.country", "at.city", "debtor_number", "open_terms", "saldo")
    )
    columns = [F.col(c) for c in ("country", "city", "debtor_number")]
    sums = customers.groupingSets([columns, columns[:2], columns[:1], []], *columns).agg(
        F.grouping_id().alias("left_out"),
        F.count("*").alias("customers"),
        F.sum("open_terms").alias("open_terms"),
        F.sum("saldo").cast(AMOUNT).alias("saldo"),
    )
    level = F.element_at(F.create_map(*[F.lit(x) for x in (0, "customer", 1, "city", 3, "country", 7, "total")]), F.col("left_out").cast("int"))
    return sums.select(level.alias("level"), "country", "city", "debtor_number", "customers", "open_terms", "saldo")
