"""Schema-checked scans of the ledger extracts.

``scan_*`` return rows exactly as stored.  ``trimmed`` gives the view the
report compares on: every string with its trailing spaces removed, as the
source database compares strings, while case, leading spaces and Unicode form
still count.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrecon.operators.upsert import latest_rows
from arrecon.sources.schemas import (
    ACCOUNTS_SCHEMA,
    LEDGER_ACCOUNTS_SCHEMA,
    LEDGER_SCHEMAS,
    TRANSACTIONS_SCHEMA,
)


class SchemaMismatch(ValueError):
    """An extract lacks a declared column or stores it with another type."""


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless every declared column exists with its type.

    Extra columns are allowed; nullability is not compared, because Parquet
    writers mark every column nullable.
    """
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def table_path(base: str, name: str) -> str:
    """Location of extract ``name`` below ``base`` (a ``name.parquet`` file or folder)."""
    return os.path.join(base, f"{name}.parquet")


def scan_source(spark: SparkSession, source: str, declared: T.StructType, name: str) -> DataFrame:
    """Read a Parquet source after checking its footer schema against ``declared``.

    Only the Parquet footers are read for the check; the returned frame reads
    the declared columns, so later projections still prune the scan.
    """
    found = spark.read.parquet(source)
    check_schema(found.schema, declared, name)
    return found.select(*[f.name for f in declared.fields])


def scan_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Read the bank and sales ledger with its declared schema."""
    return scan_source(spark, source, TRANSACTIONS_SCHEMA, "bank_transactions")


def scan_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Read the business-partner master with its declared schema."""
    return scan_source(spark, source, ACCOUNTS_SCHEMA, "accounts")


def scan_ledger_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Read the chart of accounts with its declared schema."""
    return scan_source(spark, source, LEDGER_ACCOUNTS_SCHEMA, "ledger_accounts")


def rtrim_spaces(c: Column) -> Column:
    """Remove trailing space characters only (not tabs or other whitespace)."""
    return F.rtrim(c)


def trimmed(df: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Strip trailing spaces from every string column, keeping names and order.

    ``ignore_case`` also turns codes and keys (every string but the account name) to upper case.
    """

    def view(field: T.StructField) -> Column:
        if not isinstance(field.dataType, T.StringType):
            return F.col(field.name)
        text = rtrim_spaces(F.col(field.name))
        return (F.upper(text) if ignore_case and field.name != "account_name" else text).alias(field.name)

    return df.select(*[view(f) for f in df.schema.fields])


class Ledger:
    """The three extracts of one ledger, each opened when it is first used.

    ``tx``, ``accounts`` and ``ledger_accounts`` are the trimmed views the
    report compares on; ``raw_*`` keep values exactly as stored.  With
    ``ignore_case`` the views hold codes and keys in upper case.
    """

    def __init__(
        self, tx: DataFrame, accounts: DataFrame, ledger_accounts: DataFrame, ignore_case: bool = False
    ):
        self._open = (lambda: tx, lambda: accounts, lambda: ledger_accounts)
        self.ignore_case = ignore_case

    @classmethod
    def load(cls, spark: SparkSession, base: str, ignore_case: bool = False) -> "Ledger":
        ledger = cls.__new__(cls)
        ledger.ignore_case = ignore_case
        ledger._open = (
            lambda: scan_transactions(spark, table_path(base, "bank_transactions")),
            lambda: scan_accounts(spark, table_path(base, "accounts")),
            lambda: scan_ledger_accounts(spark, table_path(base, "ledger_accounts")),
        )
        return ledger

    @classmethod
    def from_tables(cls, spark: SparkSession, database: str, ignore_case: bool = False) -> "Ledger":
        """The ledger tables that ``database`` holds under their names, all checked at once."""
        frames = []
        for name, declared in LEDGER_SCHEMAS.items():
            found = spark.table(f"{database}.{name}")
            check_schema(found.schema, declared, name)
            frames.append(found.select(*declared.names))
        return cls(*frames, ignore_case=ignore_case)

    @cached_property
    def raw_tx(self) -> DataFrame:
        return self._open[0]()

    @cached_property
    def raw_accounts(self) -> DataFrame:
        return self._open[1]()

    @cached_property
    def raw_ledger_accounts(self) -> DataFrame:
        return self._open[2]()

    @cached_property
    def tx(self) -> DataFrame:
        return trimmed(self.raw_tx, self.ignore_case)

    def tx_of_type(self, code: str) -> DataFrame:
        """The rows of ``tx`` with this type.

        The stored type is compared first, which the Parquet reader does itself; removing its trailing
        spaces is beyond the reader.
        """
        stored = F.col("type").startswith(code)
        if self.ignore_case:
            stored |= F.col("type").startswith(code.lower())
        return trimmed(self.raw_tx.where(stored), self.ignore_case).where(F.col("type") == code)

    @cached_property
    def current_tx(self) -> DataFrame:
        """The latest row of each id as it is stored, then trimmed."""
        return trimmed(latest_rows(self.raw_tx), self.ignore_case)

    @cached_property
    def accounts(self) -> DataFrame:
        return trimmed(self.raw_accounts, self.ignore_case)

    @cached_property
    def ledger_accounts(self) -> DataFrame:
        return trimmed(self.raw_ledger_accounts, self.ignore_case)


__all__ = [
    "LEDGER_SCHEMAS",
    "Ledger",
    "SchemaMismatch",
    "check_schema",
    "scan_accounts",
    "scan_ledger_accounts",
    "scan_source",
    "scan_transactions",
    "table_path",
    "trimmed",
]
