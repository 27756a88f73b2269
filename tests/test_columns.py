"""Names and types of the columns that other systems read from the reports."""

from __future__ import annotations

import pytest

from arrecon.plans import jobs

COLUMNS = {
    "posted_terms": "id bigint, status string, entry_number string, match_id bigint, amount_dc decimal(19,4)",
    "matched_totals": "match_id bigint, matched_amount decimal(38,2)",
    "imbalanced_settlements": (
        "id bigint, invoice_number string, entry_number string, debtor_number string, tc_code string, "
        "invoice_date timestamp_ntz, receipt_paid decimal(19,4), matched_amount decimal(38,2)"
    ),
    "invoice_terms": (
        "id bigint, invoice_number string, entry_number string, debtor_number string, offset_name string, "
        "relation string, invoice_date timestamp_ntz, active_date timestamp_ntz, invoice_amount decimal(19,4), "
        "receipt_paid decimal(19,4), exchange_rate double"
    ),
    "settlement_residuals": (
        "id bigint, invoice_number string, entry_number string, tc_code string, residual decimal(38,4), "
        "first_value_date timestamp_ntz, last_value_date timestamp_ntz, debtor_number string, "
        "creditor_number string, amount_tc decimal(38,4)"
    ),
    "classify_amounts": (
        "id bigint, transaction_type string, statement_type string, invoice_amount decimal(19,4), "
        "receipt_paid decimal(19,4), other decimal(19,4), disc_surc decimal(19,4), kept_type string"
    ),
    "days_outstanding": (
        "invoice_number string, entry_number string, debtor_number string, creditor_number string, "
        "offset_name string, relation string, tc_code string, start_date timestamp_ntz, "
        "end_date timestamp_ntz, active_days int"
    ),
    "paid_flag": (
        "invoice_number string, entry_number string, debtor_number string, creditor_number string, "
        "offset_name string, relation string, tc_code string, receipt_paid decimal(38,4), "
        "other_invoice decimal(38,4), paid int"
    ),
    "overdue_balances": (
        "invoice_number string, entry_number string, debtor_number string, creditor_number string, "
        "offset_name string, relation string, tc_code string, due_date timestamp_ntz, saldo decimal(38,4), "
        "days_overdue int"
    ),
    "debtor_open_totals": (
        "debtor_number string, invoices bigint, open_invoices bigint, saldo decimal(38,4), "
        "credit_line decimal(19,4), over_limit boolean"
    ),
    "currency_exposure": "tc_code string, terms bigint, amount_dc decimal(38,4), amount_tc decimal(38,4)",
    "unallocated_receipts": (
        "id bigint, invoice_number string, debtor_number string, transaction_type string, "
        "value_date timestamp_ntz, amount_dc decimal(19,4)"
    ),
    "partly_allocated_receipts": (
        "id bigint, debtor_number string, amount_dc decimal(19,4), matched_amount decimal(38,2), "
        "unallocated decimal(38,2)"
    ),
    "debtor_geography": "account_number string, account_name string, city string, country string",
    "customer_statements": (
        "debtor_number string, id bigint, type string, invoice_number string, item_date timestamp_ntz, "
        "amount decimal(38,4), balance decimal(38,4)"
    ),
    "receivables_rollforward": (
        "debtor_number string, month date, opening decimal(38,4), invoiced decimal(38,4), "
        "settled decimal(38,4), closing decimal(38,4)"
    ),
    "combined_receipt_matches": (
        "receipt_id bigint, debtor_number string, amount decimal(19,2), term_1 bigint, term_2 bigint, "
        "term_3 bigint"
    ),
    "overdue_periods": "debtor_number string, first_day date, last_day date, terms bigint, peak decimal(38,4)",
    "receivables_subtotals": (
        "level string, country string, city string, debtor_number string, customers bigint, open_terms bigint, "
        "saldo decimal(38,4)"
    ),
}


@pytest.mark.parametrize("query", COLUMNS)
def test_columns(spark, small_dir, query):
    found = getattr(jobs, query)(spark, small_dir).dtypes
    assert ", ".join(f"{name} {kind}" for name, kind in found) == COLUMNS[query]
