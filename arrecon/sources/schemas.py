"""Declared schemas of the three ledger extracts.

The report reads a bank and sales ledger, a business-partner master and a
chart of accounts.  Each extract is checked against these schemas before a
single row is read, so a renamed or retyped column fails loudly instead of
silently producing an empty or wrong report.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
TS = T.TimestampNTZType()

TRANSACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("match_id", T.LongType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("statement_type", T.StringType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("entry_number", T.StringType()),
        T.StructField("invoice_number", T.StringType()),
        T.StructField("supplier_invoice_number", T.StringType()),
        T.StructField("debtor_number", T.StringType()),
        T.StructField("creditor_number", T.StringType()),
        T.StructField("offset_ledger_account", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("invoice_date", TS),
        T.StructField("value_date", TS),
        T.StructField("due_date", TS),
        T.StructField("processing_date", TS),
        T.StructField("amount_dc", MONEY),
        T.StructField("amount_tc", MONEY),
        T.StructField("tc_code", T.StringType()),
        T.StructField("exchange_rate", T.DoubleType()),
        T.StructField("offset_reference", T.StringType()),
        T.StructField("order_number", T.StringType()),
        T.StructField("modified_at", TS, False),
    ]
)

ACCOUNTS_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType(), False),
        T.StructField("debtor_number", T.StringType()),
        T.StructField("debtor_code", T.StringType()),
        T.StructField("account_name", T.StringType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("credit_line", MONEY),
    ]
)

LEDGER_ACCOUNTS_SCHEMA = T.StructType(
    [
        T.StructField("ledger_account", T.StringType(), False),
        T.StructField("account_class", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("balance_side", T.StringType()),
    ]
)

# Extract name -> declared schema, in load order.
LEDGER_SCHEMAS = {
    "bank_transactions": TRANSACTIONS_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "ledger_accounts": LEDGER_ACCOUNTS_SCHEMA,
}
