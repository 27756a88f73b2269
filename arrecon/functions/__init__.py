"""Column expressions: ledger predicates, money rounding, amount routing and item measures."""
