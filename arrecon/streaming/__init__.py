"""Streaming jobs that keep ledger tables current as ledger lines arrive."""
