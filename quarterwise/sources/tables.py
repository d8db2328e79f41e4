"""Payroll input tables: names, required columns and loading.

The three inputs of a reconciliation are

* ``payslips`` - one row per payslip line: ``employee_code``, ``code``,
  ``amount``, ``end`` (last day of the pay period, ``Y-M-D`` text) and
  optionally ``payslip_id``;
* ``pay_codes`` - one row per pay-code mapping: ``pay_code`` and its
  treatment column, spelled ``ote_treament`` by the payroll export;
* ``disbursements`` - one row per contribution payment: ``employee_code``,
  ``payment_made`` (``YYYY-MM-DDTHH:MM:SS`` text) and ``sgc_amount``.

Required columns are checked by name before any value is read, so a
wrongly shaped input fails at once instead of deep inside a job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TREATMENT_COLUMN = "ote_treament"

REQUIRED_COLUMNS = {
    "payslips": ("employee_code", "code", "amount", "end"),
    "pay_codes": ("pay_code", TREATMENT_COLUMN),
    "disbursements": ("employee_code", "payment_made", "sgc_amount"),
}


class MissingColumnsError(ValueError):
    """An input lacks columns the reconciliation needs."""


def require_columns(df: DataFrame, table: str, required: tuple[str, ...] | None = None) -> DataFrame:
    """Return ``df`` unchanged after checking it has the required columns by name."""
    names = required if required is not None else REQUIRED_COLUMNS[table]
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns {missing}; has {df.columns}")
    return df


def with_money_types(df: DataFrame, table: str) -> DataFrame:
    """Cast the money column of a payroll table to ``decimal(18,4)`` if it is not already."""
    money = {"payslips": "amount", "disbursements": "sgc_amount"}.get(table)
    if money is None or dict(df.dtypes).get(money) == "decimal(18,4)":
        return df
    return df.withColumn(money, F.col(money).cast("decimal(18,4)"))


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one payroll table stored as Parquet and check its columns."""
    return with_money_types(require_columns(spark.read.parquet(path), table), table)


@dataclass(frozen=True)
class PayrollTables:
    """The three inputs of a reconciliation."""

    payslips: DataFrame
    pay_codes: DataFrame
    disbursements: DataFrame


def load_payroll(spark: SparkSession, base_dir: str) -> PayrollTables:
    """Load ``payslips``, ``pay_codes`` and ``disbursements`` from ``<base_dir>/<name>.parquet``."""
    base = base_dir.rstrip("/")
    return PayrollTables(
        payslips=read_table(spark, f"{base}/payslips.parquet", "payslips"),
        pay_codes=read_table(spark, f"{base}/pay_codes.parquet", "pay_codes"),
        disbursements=read_table(spark, f"{base}/disbursements.parquet", "disbursements"),
    )
