"""Quarterly totals and the report kept current while rows arrive as streams.

Payslip lines and payments are read as file streams; pay-code mappings
are a static table joined to the stream.  A streaming aggregation keeps
the exact running sums per employee and quarter in Spark's state store,
and each micro-batch emits the keys it changed (update mode).
``foreachBatch`` writes those rows into a catalog table partitioned by
year and part of the employees, replacing the changed keys only.

There is no watermark: back pay and late payments may arrive for any
past period and must still count, so state holds one row per employee
and quarter - the size of the report itself, not of the input.  Spark's
checkpoint records which input files each batch read and the state after
it, so a restarted query resumes where it stopped; a batch replayed after
a failure writes the same full totals again, so nothing counts twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarterwise.functions import money, periods
from quarterwise.operators import reconcile as rc
from quarterwise.sinks import tables as table_sink
from quarterwise.sources.tables import TREATMENT_COLUMN

PAYSLIP_SCHEMA = "employee_code bigint, code string, amount decimal(18,4), `end` string, payslip_id bigint"
DISBURSEMENT_SCHEMA = (
    "employee_code bigint, payment_made string, sgc_amount decimal(18,4), payment_ref string"
)

PAYABLE_COLUMNS = ["employee_code", "quarter", "total_ote", "total_super_payable", "year"]
DISBURSED_COLUMNS = ["employee_code", "quarter", "total_disbursed", "year"]


# Files one micro-batch takes at most.  Each batch rewrites the stored
# partitions it touches, so batches should be few and large, not one per file.
FILES_PER_BATCH = 1000


def read_stream(
    spark: SparkSession, location: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """A Parquet file stream over ``location`` (a folder or a glob), oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(location)
    )


def payable_rows(
    payslips: DataFrame, pay_codes: DataFrame, rate: Decimal | str | float = money.DEFAULT_RATE
) -> DataFrame:
    """Earned amounts per line of a payslip stream: key, ``ote`` and ``payable``.

    A line counts once per OTE mapping of its exact code; a line whose
    period end does not parse fails the query.
    """
    lines = rc.earned_lines(payslips, pay_codes, rate, TREATMENT_COLUMN)
    return lines.select(
        *rc.KEY,
        F.col("amount").cast(money.TOTAL_TYPE).alias("ote"),
        F.col("super_payable").cast(money.PRICED_TYPE).alias("payable"),
    )


def disbursed_rows(disbursements: DataFrame) -> DataFrame:
    """Payments of a stream with their payment-window key."""
    tagged = rc.tag_payment_period(disbursements.select("employee_code", "payment_made", "sgc_amount"))
    return tagged.select(
        *rc.KEY, F.col("sgc_amount").cast(money.TOTAL_TYPE).alias("paid")
    )


def _sum(c: str, t: str):
    return money.sum_or_zero(c).cast(t)


def payable_totals(rows: DataFrame) -> DataFrame:
    return rc.sum_of_employees(rows, rc.KEY, {
        "total_ote": _sum("ote", money.TOTAL_TYPE),
        "total_super_payable": _sum("payable", money.PRICED_TYPE),
    })


def disbursed_totals(rows: DataFrame) -> DataFrame:
    return rc.sum_of_employees(rows, rc.KEY, {"total_disbursed": _sum("paid", money.TOTAL_TYPE)})


def ledger_totals(payable: DataFrame, paid: DataFrame) -> DataFrame:
    """Both streams as one aggregation: owed and paid running sums per key.

    Each side carries zeros for the other's columns, so one state row per
    key holds all three totals and a key seen on one side shows 0 for the other.
    """
    zero4 = F.lit(0).cast(money.TOTAL_TYPE)
    zero8 = F.lit(0).cast(money.PRICED_TYPE)
    owed = payable.select(*rc.KEY, "ote", "payable", zero4.alias("paid"))
    made = paid.select(*rc.KEY, zero4.alias("ote"), zero8.alias("payable"), "paid")
    return rc.sum_of_employees(owed.unionByName(made), rc.KEY, {
        "total_ote": _sum("ote", money.TOTAL_TYPE),
        "total_super_payable": _sum("payable", money.PRICED_TYPE),
        "total_disbursed": _sum("paid", money.TOTAL_TYPE),
    })


def _report_rows(totals: DataFrame) -> DataFrame:
    return rc.round_report(rc.variance_column(totals))


def run_into_table(
    totals: DataFrame,
    table: str,
    columns: list[str],
    checkpoint: str,
    shape=None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the aggregation, writing changed keys into ``table`` each micro-batch.

    ``available_now`` processes what has arrived and stops; otherwise the
    query keeps running.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Read several times while merging, computed once.
        rows = (shape(batch) if shape is not None else batch).persist()
        try:
            table_sink.replace_keys(rows, table, columns)
        finally:
            rows.unpersist()

    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def maintain_payable_totals(
    spark: SparkSession, payslips_location: str, pay_codes: DataFrame, table: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    stream = read_stream(spark, payslips_location, PAYSLIP_SCHEMA)
    totals = payable_totals(payable_rows(stream, pay_codes))
    return run_into_table(totals, table, PAYABLE_COLUMNS, checkpoint, available_now=available_now)


def maintain_disbursed_totals(
    spark: SparkSession, disbursements_location: str, table: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    stream = read_stream(spark, disbursements_location, DISBURSEMENT_SCHEMA)
    totals = disbursed_totals(disbursed_rows(stream))
    return run_into_table(totals, table, DISBURSED_COLUMNS, checkpoint, available_now=available_now)


def maintain_report(
    spark: SparkSession,
    payslips_location: str,
    pay_codes: DataFrame,
    disbursements_location: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the rounded reconciliation report in ``table`` as both streams arrive."""
    owed = payable_rows(read_stream(spark, payslips_location, PAYSLIP_SCHEMA), pay_codes)
    paid = disbursed_rows(read_stream(spark, disbursements_location, DISBURSEMENT_SCHEMA))
    return run_into_table(
        ledger_totals(owed, paid), table, table_sink.REPORT_TABLE_COLUMNS, checkpoint,
        shape=_report_rows, available_now=available_now,
    )
