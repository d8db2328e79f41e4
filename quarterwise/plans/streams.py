"""Streaming jobs over a folder of payroll tables.

Each runs its stream over the files present (``availableNow``), waits
for it to finish and returns the maintained table.  Run them with
``available_now=False`` through ``quarterwise.streaming.totals`` to keep
them running as files arrive.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quarterwise.operators import reconcile as rc
from quarterwise.sinks import storage
from quarterwise.sources.tables import read_table
from quarterwise.streaming import alerts, totals, uploads


def stream_location(spark: SparkSession, base_dir: str, name: str) -> str:
    """Where to stream table ``name`` from: its folder, or a glob naming its single file.

    A file stream reads folders or globs; for a table stored as one file a
    one-letter choice in its name makes a glob that matches that file alone.
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    return path if storage.is_dir(spark, path) else f"{path[:-1]}[{path[-1]}]"


def _where(spark: SparkSession, name: str, table: str | None, checkpoint: str | None):
    table = table or f"quarterwise_{name}_{uuid.uuid4().hex[:12]}"
    checkpoint = checkpoint or storage.session_location(spark, f"{name}-checkpoint")
    return table, checkpoint


def streaming_disbursed_totals(
    spark: SparkSession, base_dir: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Contribution paid per employee and payment quarter, kept by a stream of payments."""
    table, checkpoint = _where(spark, "disbursed", table, checkpoint)
    totals.maintain_disbursed_totals(
        spark, stream_location(spark, base_dir, "disbursements"), table, checkpoint
    ).awaitTermination()
    return spark.table(table).select(*rc.KEY, "total_disbursed")


def streaming_payable_totals(
    spark: SparkSession, base_dir: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """OTE and contribution owed per employee and quarter, kept by a stream of payslip lines."""
    table, checkpoint = _where(spark, "payable", table, checkpoint)
    base = base_dir.rstrip("/")
    pay_codes = read_table(spark, f"{base}/pay_codes.parquet", "pay_codes")
    totals.maintain_payable_totals(
        spark, stream_location(spark, base, "payslips"), pay_codes, table, checkpoint
    ).awaitTermination()
    return spark.table(table).select(*rc.KEY, "total_ote", "total_super_payable")


def streaming_reconciliation(
    spark: SparkSession, base_dir: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """The reconciliation report kept by streams of payslip lines and payments."""
    table, checkpoint = _where(spark, "report", table, checkpoint)
    base = base_dir.rstrip("/")
    pay_codes = read_table(spark, f"{base}/pay_codes.parquet", "pay_codes")
    totals.maintain_report(
        spark, stream_location(spark, base, "payslips"), pay_codes, stream_location(spark, base, "disbursements"), table,
        checkpoint,
    ).awaitTermination()
    return spark.table(table).select(*rc.REPORT_COLUMNS)


def workbook_uploads_stream(
    spark: SparkSession, base_dir: str, table: str | None = None, quarantine: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """The report of every uploaded workbook, each reconciled once as it arrives; bad ones are set aside.

    The ``quarantine`` table (by default the report's name and ``_set_aside``)
    lists the workbooks that could not be reconciled, with the reason.
    """
    table, checkpoint = _where(spark, "uploads", table, checkpoint)
    uploads.reconcile_uploads(
        spark, stream_location(spark, base_dir, "workbooks"), table, quarantine or f"{table}_set_aside", checkpoint
    ).awaitTermination()
    return spark.table(table).select("path", *rc.REPORT_COLUMNS)


def unpaid_quarter_alerts(
    spark: SparkSession, base_dir: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Quarters with contribution owed, nothing paid and a closed payment window, raised while both streams arrive."""
    table, checkpoint = _where(spark, "alerts", table, checkpoint)
    base = base_dir.rstrip("/")
    alerts.alert_unpaid_quarters(
        spark, stream_location(spark, base, "payslips"), read_table(spark, f"{base}/pay_codes.parquet", "pay_codes"),
        stream_location(spark, base, "disbursements"), table, checkpoint,
    ).awaitTermination()
    return spark.table(table).select(*rc.KEY, "closed_on", "total_super_payable")
