"""Column expressions the reconciliation report is built from.

Everything here is a built-in Spark expression, so it compiles into
whole-stage code and never leaves the JVM.  The expressions expect the
trimmed view of the extracts (see ``arrecon.sources.scan.trimmed``), where a
blank string (empty or only spaces) has become ``''``.
"""

from __future__ import annotations

import datetime as dt
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Statuses of a posted (booked) term.
POSTED_STATUSES = ("C", "A", "P", "J")
# Ledger-account classes of the debtor and creditor control accounts.
CONTROL_CLASSES = ("D", "C")
# Transaction types the report keeps by default: sales invoices.
INVOICE_TYPES = ("K",)
# Payment types whose matched terms are payments rather than invoice terms.
MATCHED_PAYMENT_TYPES = ("Y", "Z")

# Earliest processing day the report accepts.
WINDOW_START = dt.date(1800, 1, 1)

# Payment codes and the payment-method names the report prints for them.
PAYMENT_METHOD_LABELS = {
    "A": "Automatic collection",
    "B": "On credit",
    "C": "Check",
    "D": "Post dated cheque",
    "E": "EFT",
    "F": "Factoring",
    "H": "Chipknip",
    "I": "Collection",
    "K": "Cash",
    "L": "Factoring: Letter of credit",
    "M": "Not accepted letter of credit",
    "N": "Promissory note",
    "O": "Debt collection",
    "P": "Payment on delivery",
    "Q": "Confirming: Cheque",
    "R": "Credit card",
    "S": "To be settled",
    "T": "Factoring: Collection",
    "U": "Confirming: On credit",
    "V": "ESR payments",
    "W": "Letter of credit",
    "X": "Payments in CHF",
    "Y": "Payments in FC",
    "Z": "Payments abroad",
}

# Width the report cuts descriptions to.
DESCRIPTION_WIDTH = 25

AMOUNT = T.DecimalType(38, 4)
CENTS_TOTAL = T.DecimalType(38, 2)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- predicates


def non_blank(c: str | Column) -> Column:
    """Neither NULL nor blank (the trimmed view turns blanks into '')."""
    c = col(c)
    return c.isNotNull() & (c != F.lit(""))


def is_posted_term(prefix: str = "") -> Column:
    """Type W, status C/A/P/J and a journal entry number."""
    return (
        (F.col(prefix + "type") == "W")
        & F.col(prefix + "status").isin(*POSTED_STATUSES)
        & non_blank(prefix + "entry_number")
    )


def is_live_settlement(prefix: str = "") -> Column:
    """Type S with a status that is neither NULL nor V."""
    status = F.col(prefix + "status")
    return (F.col(prefix + "type") == "S") & status.isNotNull() & (status != "V")


def is_eligible_customer() -> Column:
    """A partner the report treats as customer: type C with a relation code."""
    return (F.col("account_type") == "C") & non_blank("debtor_code")


def is_control_account() -> Column:
    """A debtor or creditor control account of the chart of accounts."""
    return F.col("account_class").isin(*CONTROL_CLASSES)


def processing_day(c: str | Column = "processing_date") -> Column:
    """Calendar day of a timestamp without time zone: its time of day dropped."""
    return F.to_date(col(c))


def in_processing_window(cutoff: dt.date, start: dt.date = WINDOW_START) -> Column:
    """Processed from ``start`` to ``cutoff`` inclusive, or an unprocessed settlement."""
    return processing_day().between(F.lit(start), F.lit(cutoff)) | (
        (F.col("type") == "S") & F.col("processing_date").isNull()
    )


def has_transaction_type(types: tuple[str, ...] | None) -> Column:
    """Restrict to ``types``; ``None`` keeps every row."""
    return F.lit(True) if types is None else F.col("transaction_type").isin(*types)


def is_matched_payment() -> Column:
    """A matched term of type Y or Z; a NULL type is never one."""
    return F.coalesce(F.col("transaction_type").isin(*MATCHED_PAYMENT_TYPES), F.lit(False)) & F.col(
        "match_id"
    ).isNotNull()


# ---------------------------------------------------------------- scalars


def round_money(c: str | Column) -> Column:
    """Round to cents, halves away from zero (decimal ``round``, not ``bround``)."""
    return F.round(col(c), 2)


def reciprocal_rate(c: str | Column = "exchange_rate") -> Column:
    """1 / rate; a rate of 0 stays 0 and NULL stays NULL (no division by zero)."""
    c = col(c)
    return F.when(c == 0, c).otherwise(F.lit(1.0) / c)


def truncate_text(c: str | Column = "description", width: int = DESCRIPTION_WIDTH) -> Column:
    """Cut text to ``width`` code points, dropping trailing spaces before and after."""
    return F.rtrim(F.substring(F.rtrim(col(c)), 1, width))


def add_days(ts: str | Column, days: str | Column) -> Column:
    """Add whole days to a timestamp, keeping its time of day."""
    return F.timestamp_add("DAY", col(days), col(ts))


def day_count(start: str | Column, end: str | Column) -> Column:
    """Calendar-day boundaries from ``start`` to ``end``; negative when end is earlier."""
    return F.datediff(col(end), col(start))


def payment_method_label(c: str | Column = "payment_type") -> Column:
    """Name of a payment code; any other value is its own label, NULL stays NULL."""
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(PAYMENT_METHOD_LABELS.items())])
    c = col(c)
    return F.coalesce(F.try_element_at(mapping, c), c)


# ---------------------------------------------------------------- amount routing


def classified_amounts() -> dict[str, Column]:
    """Route each term's ``amount_dc`` to invoice, receipt, other or discount.

    Returns the columns ``invoice_amount, receipt_paid, other, disc_surc`` and
    ``kept_type`` (the transaction type the report keeps, else NULL).  A NULL
    statement type counts as "not F"; a NULL transaction type routes nowhere.
    """
    a = F.col("amount_dc")
    t = F.col("transaction_type")
    stmt_f = F.coalesce(F.col("statement_type") == "F", F.lit(False))
    matched = F.col("match_id").isNotNull()
    invoice_like = t.isin("C", "K", "T", "Q", "W")
    discount_like = t.isin("F", "U")
    payment_like = t.isin(*MATCHED_PAYMENT_TYPES)
    return {
        "invoice_amount": F.when(
            (invoice_like & ~stmt_f) | (t.isin("C", "K", "T", "Q", "D") & stmt_f), a
        ),
        "receipt_paid": F.when(matched & ~payment_like, a),
        "other": F.when(
            (~t.isin("C", "K", "T", "Q", "W", "Y", "Z", "F", "U") & ~stmt_f)
            | (payment_like & ~matched)
            | (t == "N")
            | (discount_like & stmt_f),
            a,
        ),
        "disc_surc": F.when(discount_like & ~stmt_f, a),
        "kept_type": F.when(invoice_like | (discount_like & stmt_f), t),
    }


# ---------------------------------------------------------------- item measures


def net_invoice_amount() -> Column:
    """Invoice amount including discount or surcharge; NULL without an invoice amount."""
    return F.col("invoice_amount") + F.coalesce(F.col("disc_surc"), F.lit(0))


def open_balance() -> Column:
    """Invoice + other + discount - receipts, each NULL read as 0."""
    z = F.lit(0)
    return (
        F.coalesce(F.col("invoice_amount"), z)
        + F.coalesce(F.col("other"), z)
        + F.coalesce(F.col("disc_surc"), z)
        - F.coalesce(F.col("receipt_paid"), z)
    )


def active_days() -> Column:
    """Days from invoice to settlement; NULL when the net amount or the count is 0."""
    days = day_count("invoice_date", "active_date")
    return F.when(net_invoice_amount() == 0, F.lit(None)).when(days == 0, F.lit(None)).otherwise(days)


def paid_flag(receipt: str = "receipt_paid", due: str = "other_invoice") -> Column:
    """1 when receipts cover the amount due, else 0; the first matching rule decides.

    R is the receipt and O the amount due, NULL read as 0: 0 when R = 0 or O
    rounds to 0; 1 when |R| rounds above O and R does not round to 0; 1 when
    O equals |R| exactly; otherwise 0.
    """
    r = F.coalesce(F.col(receipt), F.lit(0))
    o = F.coalesce(F.col(due), F.lit(0))
    return (
        F.when((r == 0) | (round_money(o) == 0), 0)
        .when((round_money(F.abs(r)) > round_money(o)) & (round_money(r) != 0), 1)
        .when(o == F.abs(r), 1)
        .otherwise(0)
        .cast("int")
    )
