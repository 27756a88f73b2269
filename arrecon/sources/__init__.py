"""Schema-checked scans of the ledger extracts and the typed ledger load."""
