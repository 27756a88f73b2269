"""DataFrame operators: matching, rollup, the fact table, ledger checks and latest-row merges."""
