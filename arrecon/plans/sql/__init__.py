"""DuckDB statements stating what each query returns, one ``NAME.sql`` per query.

Each statement reads the extracts as views named ``bank_transactions``,
``accounts`` and ``ledger_accounts`` and is written from the query's rules
alone, so comparing it with the Spark query checks the Spark plan.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every ``.sql`` file of this package."""
    out = {}
    for item in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return out
