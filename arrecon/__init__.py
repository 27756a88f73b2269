"""Accounts-receivable reconciliation on Spark.

Matches invoice terms to settlements, finds unallocated and partly
allocated receipts, derives each invoice's open balance, paid flag and days
outstanding, and reports payment dates by customer city.  Every operator is
a function from DataFrames to a DataFrame built from Spark's own
expressions, so the same code runs on a laptop and on a cluster.
"""

from arrecon.params import REPORT_AS_OF, REPORT_CUTOFF, ReportParams, at_cutoff
from arrecon.sources.scan import Ledger

__all__ = ["Ledger", "REPORT_AS_OF", "REPORT_CUTOFF", "ReportParams", "at_cutoff"]
