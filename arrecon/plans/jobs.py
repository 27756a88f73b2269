"""Query entry points: each takes a session and a ledger folder and returns a DataFrame.

The folder holds the three extracts as ``bank_transactions.parquet``,
``accounts.parquet`` and ``ledger_accounts.parquet``.  Every function scans
them with their declared schemas, applies one operator of the library and
projects the columns that query promises.  Report dates default to the
report definition's own: report date 2021-05-12, cutoff 2021-05-05.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrecon.functions.rules import (
    classified_amounts,
    in_processing_window,
    is_matched_payment,
    processing_day,
    reciprocal_rate,
    round_money,
    truncate_text,
)
from arrecon.operators import balances, matching, open_items, partners, payments, quality, receipts, rollup
from arrecon.operators.lines import RESIDUAL, report_lines
from arrecon.operators.upsert import line_history
from arrecon.operators.fact import receivables_fact as build_fact, receivables_items
from arrecon.params import REPORT_AS_OF, REPORT_CUTOFF, ReportParams, at_cutoff
from arrecon.plans import reports, runs
from arrecon.session import job_dir, kept, run_dir
from arrecon.streaming.versioned import STORE_LAYOUT
from arrecon.streaming import ledger_streams as streams
from arrecon.sources import scan
from arrecon.sources.scan import Ledger, table_path
from arrecon.sources.schemas import MONEY

REPORT = ReportParams()
AT_CUTOFF = at_cutoff(REPORT_CUTOFF)


def _ledger(spark: SparkSession, base: str) -> Ledger:
    return Ledger.load(spark, base)


# ------------------------------------------------------------------ scans


def scan_transactions(spark: SparkSession, base: str) -> DataFrame:
    """The ledger exactly as stored, schema checked."""
    return scan.scan_transactions(spark, table_path(base, "bank_transactions"))


def scan_accounts(spark: SparkSession, base: str) -> DataFrame:
    """The partner master exactly as stored, schema checked."""
    return scan.scan_accounts(spark, table_path(base, "accounts"))


def scan_ledger_accounts(spark: SparkSession, base: str) -> DataFrame:
    """The chart of accounts exactly as stored, schema checked."""
    return scan.scan_ledger_accounts(spark, table_path(base, "ledger_accounts"))


# ------------------------------------------------------------------ ledger filters


def posted_terms(spark: SparkSession, base: str) -> DataFrame:
    """Terms that count as posted."""
    return matching.posted_terms(_ledger(spark, base).tx_of_type("W")).select("id", "status", "entry_number", "match_id", "amount_dc")


def live_settlements(spark: SparkSession, base: str) -> DataFrame:
    """Settlements that are not void."""
    return matching.live_settlements(_ledger(spark, base).tx_of_type("S")).select("id", "status", "debtor_number", "amount_dc")


def processing_window(spark: SparkSession, base: str) -> DataFrame:
    """Lines processed inside the report window, plus unprocessed settlements."""
    tx = _ledger(spark, base).tx
    return tx.where(in_processing_window(REPORT_CUTOFF)).select(
        "id",
        "type",
        "processing_date",
        ((F.col("type") == "S") & F.col("processing_date").isNull()).alias("unprocessed"),
    )


def matched_payment_exclusion(spark: SparkSession, base: str) -> DataFrame:
    """Posted terms left after dropping matched Y and Z payments."""
    tx = _ledger(spark, base).tx_of_type("W")
    return matching.posted_terms(tx).where(~is_matched_payment()).select("id", "transaction_type", "match_id")


def customer_terms_join(spark: SparkSession, base: str) -> DataFrame:
    """Posted terms paired with each eligible customer of their debtor number."""
    ledger = _ledger(spark, base)
    return matching.join_customer(matching.posted_terms(ledger.tx_of_type("W")), ledger.accounts).select(
        "id", "debtor_number", "account_id", "offset_name", "relation", "credit_line"
    )


def control_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Debtor and creditor control accounts, with how often each is listed."""
    la = _ledger(spark, base).ledger_accounts
    return la.where(F.col("account_class").isin("D", "C")).groupBy("ledger_account").agg(
        F.count(F.lit(1)).alias("listed")
    )


def control_account_settlements(spark: SparkSession, base: str) -> DataFrame:
    """Live settlements booked against a control account."""
    ledger = _ledger(spark, base)
    return matching.on_control_account(matching.live_settlements(ledger.tx_of_type("S")), ledger.ledger_accounts).select(
        "id", "offset_ledger_account", "debtor_number", "amount_dc"
    )


def eligible_customers(spark: SparkSession, base: str) -> DataFrame:
    """Partner rows the report treats as customers."""
    return matching.eligible_customers(_ledger(spark, base).accounts).select(
        "account_id", "debtor_number", "debtor_code", "account_name", "credit_line"
    )


# ------------------------------------------------------------------ row expressions


def reciprocal_rates(spark: SparkSession, base: str) -> DataFrame:
    """Inverted exchange rate of each ledger line."""
    tx = _ledger(spark, base).tx
    return tx.select("id", "exchange_rate", reciprocal_rate("exchange_rate").alias("reciprocal"))


def truncated_descriptions(spark: SparkSession, base: str) -> DataFrame:
    """Descriptions cut to the report width."""
    tx = _ledger(spark, base).tx
    return tx.select("id", truncate_text("description").alias("short_description"))


def money_rounding(spark: SparkSession, base: str) -> DataFrame:
    """Amounts rounded to cents, halves away from zero, and whether rounding changed them."""
    tx = _ledger(spark, base).tx
    cents = round_money("amount_dc").cast("decimal(19,2)")
    return tx.select("id", "amount_dc", cents.alias("amount_cents"), (cents != F.col("amount_dc")).alias("changed"))


def processing_days(spark: SparkSession, base: str) -> DataFrame:
    """Processing day of each line and whether it lies inside the window."""
    tx = _ledger(spark, base).tx
    day = processing_day()
    return tx.select(
        "id",
        "processing_date",
        day.alias("processing_day"),
        day.between(F.lit(REPORT.start), F.lit(REPORT_CUTOFF)).alias("within_cutoff"),
    )


# ------------------------------------------------------------------ matching


def matched_totals(spark: SparkSession, base: str) -> DataFrame:
    """Rounded total of the posted terms matched to each settlement id."""
    return matching.matched_totals(_ledger(spark, base).tx_of_type("W"))


def imbalanced_settlements(spark: SparkSession, base: str) -> DataFrame:
    """Invoice-type settlements on a control account whose size differs from their matched total."""
    ledger = _ledger(spark, base)
    return matching.imbalanced_settlements(ledger.tx, ledger.accounts, ledger.ledger_accounts, REPORT).select(
        "id", "invoice_number", "entry_number", "debtor_number", "tc_code", "invoice_date", "receipt_paid", "matched_amount"
    )


def classify_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Every posted term's amount routed to its report column, all transaction types."""
    tx = _ledger(spark, base).tx_of_type("W")
    routed = classified_amounts()
    return matching.posted_terms(tx).select(
        "id",
        "transaction_type",
        "statement_type",
        *[routed[c].alias(c) for c in ("invoice_amount", "receipt_paid", "other", "disc_surc", "kept_type")],
    )


def invoice_terms(spark: SparkSession, base: str) -> DataFrame:
    """Posted invoice terms of eligible customers, dated by their settlement."""
    ledger = _ledger(spark, base)
    return matching.invoice_terms(ledger.tx, ledger.accounts, REPORT).select(
        "id",
        "invoice_number",
        "entry_number",
        "debtor_number",
        "offset_name",
        "relation",
        "invoice_date",
        "active_date",
        "invoice_amount",
        "receipt_paid",
        "exchange_rate",
    )


def settlement_value_date(spark: SparkSession, base: str) -> DataFrame:
    """Every term with the value date its match points at, or the report date."""
    ledger = _ledger(spark, base)
    terms = ledger.tx_of_type("W").select("id", "match_id")
    return matching.with_settlement_date(terms, ledger.tx, REPORT).select("id", "match_id", "active_date", "found")


def settlement_residuals(spark: SparkSession, base: str) -> DataFrame:
    """Unallocated remainder of each partly matched settlement."""
    ledger = _ledger(spark, base)
    return matching.settlement_residuals(ledger.tx, ledger.accounts, REPORT).select(
        "id",
        "invoice_number",
        "entry_number",
        "tc_code",
        "residual",
        "first_value_date",
        "last_value_date",
        "debtor_number",
        "creditor_number",
        "amount_tc",
    )


def unallocated_receipts(spark: SparkSession, base: str) -> DataFrame:
    """Live settlements no posted term is matched to."""
    return matching.unallocated_receipts(_ledger(spark, base).tx).select(
        "id", "invoice_number", "debtor_number", "transaction_type", "value_date", "amount_dc"
    )


def partly_allocated_receipts(spark: SparkSession, base: str) -> DataFrame:
    """Live settlements whose matched terms do not add up to the receipt."""
    return matching.partly_allocated_receipts(_ledger(spark, base).tx).select(
        "id", "debtor_number", "amount_dc", "matched_amount", "unallocated"
    )


def _invoice_lines(spark: SparkSession, base: str) -> DataFrame:
    ledger = _ledger(spark, base)
    return report_lines(ledger.tx, ledger.accounts, ledger.ledger_accounts, REPORT).where(F.col("source") != RESIDUAL)


def union_lines(spark: SparkSession, base: str) -> DataFrame:
    """Imbalanced settlements and invoice terms as one set of report lines."""
    amounts = [F.col(c).cast(MONEY).alias(c) for c in ("invoice_amount", "receipt_paid")]
    return _invoice_lines(spark, base).select(
        "source", "id", "invoice_number", "entry_number", "debtor_number", "invoice_date", "active_date", *amounts
    )


def invoice_rollup(spark: SparkSession, base: str) -> DataFrame:
    """One item per invoice, entry, party, name, relation and currency."""
    return rollup.invoice_rollup(_invoice_lines(spark, base))


def union_items(spark: SparkSession, base: str) -> DataFrame:
    """Invoice items and settlement remainders, the remainders' debtor and creditor crossed by default."""
    ledger = _ledger(spark, base)
    return receivables_items(ledger.tx, ledger.accounts, ledger.ledger_accounts, REPORT)


# ------------------------------------------------------------------ fact table


def _fact(spark: SparkSession, base: str, params: ReportParams) -> DataFrame:
    ledger = _ledger(spark, base)
    return build_fact(ledger.tx, ledger.accounts, ledger.ledger_accounts, params)


def receivables_fact(spark: SparkSession, base: str) -> DataFrame:
    """The invoice fact table at the report date."""
    return _fact(spark, base, REPORT)


def receivables_fact_at_cutoff(spark: SparkSession, base: str) -> DataFrame:
    """The fact table over lines processed by the cutoff, dated to the cutoff."""
    return _fact(spark, base, AT_CUTOFF)


def receivables_fact_aligned_parties(spark: SparkSession, base: str) -> DataFrame:
    """The fact table with remainders' debtor and creditor numbers in their own columns."""
    return _fact(spark, base, REPORT.with_(align_parties=True))


def receivables_fact_net_receipts(spark: SparkSession, base: str) -> DataFrame:
    """The fact table counting a partly matched settlement once."""
    return _fact(spark, base, REPORT.with_(net_receipts=True))


def receivables_fact_all_types(spark: SparkSession, base: str) -> DataFrame:
    """The fact table over every transaction type."""
    return _fact(spark, base, REPORT.with_(transaction_types=None))


# ------------------------------------------------------------------ invoice groups


def _term_groups(spark: SparkSession, base: str) -> DataFrame:
    ledger = _ledger(spark, base)
    return balances.term_groups(ledger.tx, ledger.accounts, REPORT)


def open_balances(spark: SparkSession, base: str) -> DataFrame:
    """What is still owed per invoice group of posted invoice terms."""
    return balances.open_balances(_term_groups(spark, base))


def days_outstanding(spark: SparkSession, base: str) -> DataFrame:
    """Days from invoice to settlement or report date per invoice group."""
    return balances.days_outstanding(_term_groups(spark, base))


def paid_flag(spark: SparkSession, base: str) -> DataFrame:
    """Whether receipts cover the amount due per invoice group."""
    return balances.paid_flags(_term_groups(spark, base))


def overdue_balances(spark: SparkSession, base: str) -> DataFrame:
    """Open invoice groups past their due day at the report date."""
    return balances.overdue_balances(_term_groups(spark, base), REPORT_AS_OF)


def debtor_open_totals(spark: SparkSession, base: str) -> DataFrame:
    """Open balance and credit line per customer."""
    return balances.debtor_open_totals(_term_groups(spark, base))


def _collections_ledger(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Lines and customers as figures per customer need them: current rows, one row per customer."""
    ledger = _ledger(spark, base)
    return ledger.current_tx, matching.one_row_per_customer(ledger.accounts)


def _collections_groups(spark: SparkSession, base: str) -> DataFrame:
    return balances.term_groups(*_collections_ledger(spark, base), REPORT)


def ageing_buckets(spark: SparkSession, base: str) -> DataFrame:
    """Open balance per customer by days past due at the report date."""
    return balances.ageing_buckets(_collections_groups(spark, base), REPORT_AS_OF)


def dso_by_debtor(spark: SparkSession, base: str) -> DataFrame:
    """Days sales outstanding per customer: open balance over the last 90 days' invoicing."""
    return balances.dso_by_debtor(_collections_groups(spark, base), REPORT_AS_OF)


def credit_limit_breaches(spark: SparkSession, base: str) -> DataFrame:
    """First day each customer's running open balance exceeded its credit line."""
    tx, accounts = _collections_ledger(spark, base)
    return balances.credit_limit_breaches(matching.invoice_terms(tx, accounts, REPORT), accounts)


def payment_delays(spark: SparkSession, base: str) -> DataFrame:
    """Per customer: settled invoice terms, how many were paid late and by how many days."""
    return balances.payment_delays(*_collections_ledger(spark, base), REPORT)


def days_outstanding_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of days outstanding per customer."""
    return balances.days_outstanding_percentiles(balances.days_outstanding(_term_groups(spark, base)))


def term_pay_dates(spark: SparkSession, base: str) -> DataFrame:
    """Pay date of each invoice term settled after its invoice day."""
    ledger = _ledger(spark, base)
    return balances.term_pay_dates(matching.invoice_terms(ledger.tx, ledger.accounts, REPORT))


def currency_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Open posted terms per transaction currency."""
    return balances.currency_exposure(_ledger(spark, base).tx)


def payment_method_labels(spark: SparkSession, base: str) -> DataFrame:
    """Every payment code with its method name and row count."""
    return balances.payment_method_labels(_ledger(spark, base).tx)


def payment_method_receipts(spark: SparkSession, base: str) -> DataFrame:
    """Money received per payment method label."""
    return balances.payment_method_receipts(_ledger(spark, base).tx)


def letter_case_differences(spark: SparkSession, base: str) -> DataFrame:
    """Customers whose open balance changes when letter case is ignored in codes and keys."""
    exact, any_case = (Ledger.load(spark, base, ignore_case) for ignore_case in (False, True))
    return balances.letter_case_differences(
        *[
            balances.debtor_open_totals(balances.term_groups(ledger.tx, ledger.accounts, REPORT))
            for ledger in (exact, any_case)
        ]
    )


# ------------------------------------------------------------------ open items


def settlement_allocation_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """Open invoice terms that an unallocated receipt of the same debtor pays exactly."""
    return open_items.allocation_suggestions(_ledger(spark, base).current_tx)


def receipt_allocation(spark: SparkSession, base: str) -> DataFrame:
    """Unallocated receipts spread over the debtor's open invoice terms, oldest first."""
    return open_items.receipt_allocation(_ledger(spark, base).current_tx)


def customer_statements(spark: SparkSession, base: str) -> DataFrame:
    """Open items per customer with their running balance."""
    ledger = _ledger(spark, base)
    return open_items.customer_statements(ledger.current_tx, ledger.accounts)


def receivables_rollforward(spark: SparkSession, base: str) -> DataFrame:
    """Monthly opening balance, invoiced, settled and closing balance per customer."""
    ledger = _ledger(spark, base)
    return open_items.receivables_rollforward(ledger.current_tx, ledger.accounts, REPORT_AS_OF)


def clearing_groups(spark: SparkSession, base: str) -> DataFrame:
    """Invoices and receipts that belong together, and by how much each group fails to balance."""
    return open_items.clearing_groups(_ledger(spark, base).current_tx)


def receivables_subtotals(spark: SparkSession, base: str) -> DataFrame:
    """What customers still owe by country, city and customer, with subtotals and a grand total."""
    ledger = _ledger(spark, base)
    return open_items.receivables_subtotals(ledger.current_tx, ledger.accounts)


def receipt_reference_matches(spark: SparkSession, base: str) -> DataFrame:
    """Open invoice terms that the payment text of an unallocated receipt names."""
    return receipts.reference_matches(_ledger(spark, base).current_tx)


def combined_receipt_matches(spark: SparkSession, base: str) -> DataFrame:
    """Two or three open invoice terms of the same debtor that add up to an unallocated receipt."""
    return receipts.combined_matches(_ledger(spark, base).current_tx)


# ------------------------------------------------------------------ payment behaviour


def realised_exchange_differences(spark: SparkSession, base: str) -> DataFrame:
    """What each foreign-currency invoice won or lost between invoice and payment."""
    ledger = _ledger(spark, base)
    return payments.exchange_differences(ledger.current_tx, ledger.accounts)


def overdue_periods(spark: SparkSession, base: str) -> DataFrame:
    """When each customer was overdue without a break, and with how much at worst."""
    ledger = _ledger(spark, base)
    return payments.overdue_periods(ledger.current_tx, ledger.accounts, REPORT_AS_OF)


def _aged_terms(spark: SparkSession, base: str) -> DataFrame:
    ledger = _ledger(spark, base)
    return payments.aged_terms(ledger.current_tx, ledger.accounts, REPORT_AS_OF)


def payment_survival(spark: SparkSession, base: str) -> DataFrame:
    """The share of invoices still unpaid after any number of days."""
    return payments.payment_survival(_aged_terms(spark, base))


def cash_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Money expected from each customer in each of the 13 weeks after the report date."""
    aged = kept(_aged_terms(spark, base), "cash_forecast")
    return payments.cash_forecast(aged, payments.payment_survival(aged), REPORT_AS_OF)


def unusual_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Invoice terms whose amount is far from what the customer is usually invoiced."""
    ledger = _ledger(spark, base)
    return payments.unusual_amounts(ledger.current_tx, ledger.accounts)


def distinct_payers_by_period(spark: SparkSession, base: str) -> DataFrame:
    """How many different customers paid in any span of months, from saved monthly summaries."""
    return payments.payers_by_period(kept(payments.monthly_payers(_ledger(spark, base).current_tx), "monthly_payers"))


def similar_partner_names(spark: SparkSession, base: str) -> DataFrame:
    """Partner rows that are probably the same company, by equal or nearly equal names."""
    return partners.similar_names(_ledger(spark, base).raw_accounts)


# ------------------------------------------------------------------ checks


def dangling_matches(spark: SparkSession, base: str) -> DataFrame:
    """Terms matched to an id that does not exist."""
    return quality.dangling_matches(_ledger(spark, base).tx).select(
        "id", "match_id", "invoice_number", "debtor_number", "amount_dc"
    )


def duplicate_transaction_ids(spark: SparkSession, base: str) -> DataFrame:
    """Ids on more than one stored row, as copies or corrections."""
    return quality.duplicate_transaction_ids(_ledger(spark, base).raw_tx)


def duplicate_debtor_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Debtor numbers held by more than one partner row."""
    return quality.duplicate_debtor_accounts(_ledger(spark, base).accounts)


def orphan_debtor_lines(spark: SparkSession, base: str) -> DataFrame:
    """Ledger lines whose debtor number matches no partner."""
    ledger = _ledger(spark, base)
    return quality.orphan_debtor_lines(ledger.tx, ledger.accounts).select("id", "type", "debtor_number", "amount_dc")


def void_settlement_dating(spark: SparkSession, base: str) -> DataFrame:
    """Posted terms dated by a settlement that exists only as void rows."""
    return quality.void_settlement_dating(_ledger(spark, base).tx)


def late_processed_rows(spark: SparkSession, base: str) -> DataFrame:
    """Lines processed after the cutoff, with how late they were."""
    return quality.late_processed_rows(_ledger(spark, base).tx, REPORT_CUTOFF)


def invoice_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows and amounts by type, status and transaction type."""
    return quality.invoice_status_summary(_ledger(spark, base).tx)


def settlement_match_counts(spark: SparkSession, base: str) -> DataFrame:
    """Posted terms and invoices per matched settlement id."""
    return quality.settlement_match_counts(_ledger(spark, base).tx)


# ------------------------------------------------------------------ reports


def _active_debtors(ledger: Ledger) -> DataFrame:
    return reports.active_debtors(ledger.tx, ledger.accounts, ledger.ledger_accounts, AT_CUTOFF)


def _geography(ledger: Ledger) -> DataFrame:
    return reports.debtor_geography(_active_debtors(ledger), ledger.accounts)


def active_debtors(spark: SparkSession, base: str) -> DataFrame:
    """Debtors with any reconciliation item processed by the cutoff."""
    return _active_debtors(_ledger(spark, base))


def debtor_geography(spark: SparkSession, base: str) -> DataFrame:
    """Name and location of each active debtor."""
    return _geography(_ledger(spark, base))


def city_debtor_counts(spark: SparkSession, base: str) -> DataFrame:
    """Active debtors per city."""
    return reports.city_debtor_counts(_geography(_ledger(spark, base)))


def debtors_missing_at_cutoff(spark: SparkSession, base: str) -> DataFrame:
    """Debtors invoiced at the report date but absent from the cutoff list."""
    ledger = _ledger(spark, base)
    terms = matching.invoice_terms(ledger.tx, ledger.accounts, REPORT)
    return reports.debtors_missing_at_cutoff(terms, _active_debtors(ledger))


def pay_dates(spark: SparkSession, base: str) -> DataFrame:
    """Facts whose rebuilt payment date falls after the invoice date."""
    ledger = _ledger(spark, base)
    fact = build_fact(ledger.tx, ledger.accounts, ledger.ledger_accounts, REPORT)
    return reports.pay_dates(fact)


def _city_report(spark: SparkSession, base: str, report, match_on: str) -> DataFrame:
    ledger = _ledger(spark, base)
    fact = build_fact(ledger.tx, ledger.accounts, ledger.ledger_accounts, REPORT)
    return report(fact, _geography(ledger), match_on)


def pay_dates_by_city(spark: SparkSession, base: str) -> DataFrame:
    """The flagship report: distinct payment dates per debtor city."""
    return _city_report(spark, base, reports.pay_dates_by_city, "number")


def pay_date_range_by_city(spark: SparkSession, base: str) -> DataFrame:
    """First and last payment date per debtor city."""
    return _city_report(spark, base, reports.pay_date_range_by_city, "number")


def pay_dates_by_city_name_join(spark: SparkSession, base: str) -> DataFrame:
    """The report as literally written: debtor number joined to account name."""
    return _city_report(spark, base, reports.pay_dates_by_city, "name")


# ------------------------------------------------------------------ loads and merges


def ledger_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the three extracts as typed tables, in place of those an earlier load of the folder wrote."""
    return runs.replace_load(spark, base, job_dir(spark, "ledger_load", base, STORE_LAYOUT))


def ledger_latest_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge the ledger extract into the current ledger table: one row per id, the latest change winning."""
    work = job_dir(spark, "ledger_latest_upsert", base, STORE_LAYOUT)
    return runs.merge_ledger_batch(spark, _ledger(spark, base).raw_tx, work)


def ledger_as_known_at(spark: SparkSession, base: str) -> DataFrame:
    """Every state a ledger line has had and when it held, written as a table.

    ``arrecon.operators.upsert.known_at`` shows the ledger as that table knew it at any moment.
    """
    return kept(line_history(_ledger(spark, base).raw_tx), "ledger_as_known_at")


def receivables_report_run(spark: SparkSession, base: str) -> DataFrame:
    """The scheduled report run: typed tables, fact table, debtor list and city report, all written."""
    return runs.receivables_report_run(spark, base, run_dir(spark, "receivables_report_run", base), REPORT)


# ------------------------------------------------------------------ streams

def _ledger_files(spark: SparkSession, base: str) -> tuple[str, str]:
    """The folder and file pattern that a stream reads the ledger from, schema checked.

    An extract that is a folder of part files is streamed itself, so files added to it arrive; a
    single file is picked from the folder it lies in.
    """
    path = table_path(base, "bank_transactions")
    files = scan.scan_transactions(spark, path).inputFiles()
    name = posixpath.basename(path)
    return (base, name) if [posixpath.basename(f) for f in files] == [name] else (path, "*.parquet")


def matched_totals_stream(spark: SparkSession, base: str) -> DataFrame:
    """Matched totals kept current while the ledger arrives as a stream."""
    work = job_dir(spark, "matched_totals_stream", base, STORE_LAYOUT)
    return streams.matched_totals_stream(spark, *_ledger_files(spark, base), work)


def ledger_upsert_stream(spark: SparkSession, base: str) -> DataFrame:
    """One current row per transaction id, kept while the ledger arrives as a stream."""
    work = job_dir(spark, "ledger_upsert_stream", base, STORE_LAYOUT)
    return streams.ledger_upsert_stream(spark, *_ledger_files(spark, base), work)


def active_debtors_stream(spark: SparkSession, base: str) -> DataFrame:
    """The active-debtor list at the cutoff, kept while the ledger arrives as a stream."""
    ledger = _ledger(spark, base)
    work = job_dir(spark, "active_debtors_stream", base, STORE_LAYOUT)
    return streams.active_debtors_stream(
        spark, *_ledger_files(spark, base), ledger.accounts, ledger.ledger_accounts, work, REPORT_CUTOFF
    )


def receivables_fact_stream(spark: SparkSession, base: str) -> DataFrame:
    """The invoice fact table, kept while the ledger arrives as a stream."""
    ledger = _ledger(spark, base)
    # The state layout is part of the folder name: state kept in another layout is never resumed.
    work = job_dir(spark, "receivables_fact_stream", base, STORE_LAYOUT, streams.FACT_STATE_LAYOUT)
    return streams.receivables_fact_stream(
        spark, *_ledger_files(spark, base), ledger.accounts, ledger.ledger_accounts, work, REPORT
    )


__all__ = [name for name, value in list(globals().items()) if getattr(value, "__module__", "") == __name__ and name[0] != "_"]
