"""Report parameters.

The report definition hard-codes its dates; here they are arguments.  The
defaults are the report definition's own values.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from arrecon.functions.rules import INVOICE_TYPES, WINDOW_START

# Report date of the invoice fact table: fallback settlement date of open terms.
REPORT_AS_OF = dt.datetime(2021, 5, 12)
# Cutoff of the active-debtor list, which is also its fallback settlement date.
REPORT_CUTOFF = dt.date(2021, 5, 5)


@dataclass(frozen=True)
class ReportParams:
    """Options of one report run.

    as_of: date an open term is treated as settled on.
    cutoff: last processing day included; ``None`` applies no window.
    start: first processing day included when a cutoff is set.
    transaction_types: transaction types kept; ``None`` keeps all.
    align_parties: put the settlement remainders' debtor and creditor numbers
        back in their own columns (the report definition crosses them).
    net_receipts: count a partly matched settlement once, keeping an
        imbalanced settlement only when no posted term is matched to it.
    """

    as_of: dt.datetime = REPORT_AS_OF
    cutoff: dt.date | None = None
    start: dt.date = WINDOW_START
    transaction_types: tuple[str, ...] | None = INVOICE_TYPES
    align_parties: bool = False
    net_receipts: bool = False

    def with_(self, **changes) -> "ReportParams":
        return replace(self, **changes)

    def as_of_literal(self) -> Column:
        """``as_of`` as a timestamp without time zone (no session-zone shift)."""
        return F.lit(self.as_of.isoformat(sep=" ")).cast("timestamp_ntz")


def at_cutoff(cutoff: dt.date = REPORT_CUTOFF, **changes) -> ReportParams:
    """Parameters of the active-debtor step: window to ``cutoff``, which is also the fallback date."""
    return ReportParams(as_of=dt.datetime.combine(cutoff, dt.time()), cutoff=cutoff, **changes)
