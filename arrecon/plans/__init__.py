"""Reports built on the fact table and the query entry points over a ledger folder."""
