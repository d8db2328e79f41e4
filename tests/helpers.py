"""Comparison helpers shared by the tests."""

from __future__ import annotations

from collections import Counter

import duckdb
from pyspark.sql import DataFrame

PAYROLL_TABLES = ("payslips", "pay_codes", "disbursements")


def duck(base_dir: str, tables=PAYROLL_TABLES) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``base_dir`` as a view of its name."""
    con = duckdb.connect()
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def rows_of(df: DataFrame) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def assert_same_rows(actual: Counter, expected: Counter) -> None:
    """Multiset equality with a short diff on failure."""
    if actual == expected:
        return
    missing = list((expected - actual).elements())[:5]
    extra = list((actual - expected).elements())[:5]
    raise AssertionError(
        f"{sum(actual.values())} rows vs {sum(expected.values())} expected; "
        f"missing {missing}; unexpected {extra}"
    )
