"""Alerts for quarters whose payment window closed with contribution owed and nothing paid.

Payslip lines and payments arrive as streams.  Spark's state store keeps what each
employee's quarter owes and was paid, and the latest day of payment seen.  Each
micro-batch writes the quarters it changed into a ledger table; a window has closed
once any later payment has arrived, so the ledger's latest day says which quarters
are due for an alert.  The alerts of every year that changed, or that lacks one now
due, are written anew: a late payment withdraws its alert, and a batch repeated
after a stop writes the same alerts again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarterwise.functions import money, periods
from quarterwise.operators import reconcile as rc
from quarterwise.operators.followup import window_closes
from quarterwise.sinks import tables as table_sink
from quarterwise.streaming import totals

LEDGER_COLUMNS = ["employee_code", "quarter", "owed", "paid", "latest", "year"]
ALERT_COLUMNS = ["employee_code", "quarter", "closed_on", "total_super_payable", "year"]


def ledger_table(table: str) -> str:
    return f"{table}_ledger"


def _running_totals(payslips: DataFrame, pay_codes: DataFrame, disbursements: DataFrame) -> DataFrame:
    """Owed, paid and the latest day of payment per key; payments without an employee count for the day alone."""
    none = F.lit(0).cast(money.PRICED_TYPE)
    owed = totals.payable_rows(payslips, pay_codes).select(
        *rc.KEY, F.col("payable").alias("owed"), none.alias("paid"), F.lit(None).cast("date").alias("latest")
    )
    paid = rc.tag_payment_period(disbursements.select("employee_code", "payment_made", "sgc_amount")).select(
        *rc.KEY, none.alias("owed"), F.col("sgc_amount").cast(money.PRICED_TYPE).alias("paid"), periods.payment_day("payment_made").alias("latest")
    )
    return owed.unionByName(paid).groupBy(*rc.KEY).agg(
        *(money.sum_or_zero(c).cast(money.PRICED_TYPE).alias(c) for c in ("owed", "paid")), F.max("latest").alias("latest")
    )


def unpaid_quarters(ledger: DataFrame, latest: date | None) -> DataFrame:
    """The alerts due for the rows of ``ledger`` when the latest payment seen was made on ``latest``."""
    closed_on = window_closes(F.col("year"), F.col("quarter"))
    due = ledger.where("employee_code is not null and owed > 0 and paid <= 0").withColumn("closed_on", closed_on)
    return due.where(F.col("closed_on") < F.lit(latest).cast("date")).withColumn("total_super_payable", money.round_money("owed"))


def _raise_alerts(changed: DataFrame, table: str) -> None:
    """Write ``changed`` into the ledger, then anew the alerts of every year it touches or that lacks one now due."""
    spark, ledger = changed.sparkSession, ledger_table(table)
    table_sink.replace_keys(changed, ledger, LEDGER_COLUMNS)
    stored = spark.table(ledger)
    due = unpaid_quarters(stored, stored.agg(F.max("latest")).first()[0])
    told = table_sink.years_of(spark.table(table)) if spark.catalog.tableExists(table) else set()
    missing = due.join(spark.table(table).select(*rc.KEY), rc.KEY, "left_anti") if told else due
    years = table_sink.years_of(changed) | table_sink.years_of(missing)
    alerts = due.where(F.col("year").isin(sorted(years)))
    table_sink.overwrite_partitions(alerts, table, ALERT_COLUMNS)
    for year in sorted((years & told) - table_sink.years_of(alerts)):
        table_sink.clear_partition(spark, table, year=year)


def alert_unpaid_quarters(
    spark: SparkSession, payslips_location: str, pay_codes: DataFrame, disbursements_location: str, table: str, checkpoint: str,
    available_now: bool = True, files_per_batch: int = totals.FILES_PER_BATCH,
) -> StreamingQuery:
    """Keep the alerts in ``table`` while both streams arrive; resumes from ``checkpoint`` after a stop."""
    lines = totals.read_stream(spark, payslips_location, totals.PAYSLIP_SCHEMA, files_per_batch)
    paid = totals.read_stream(spark, disbursements_location, totals.DISBURSEMENT_SCHEMA, files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist()
        try:
            _raise_alerts(changed, table)
        finally:
            changed.unpersist()

    writer = _running_totals(lines, pay_codes, paid).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
