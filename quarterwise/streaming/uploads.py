"""Workbooks reconciled one by one as they are uploaded.

Each micro-batch decodes the workbooks that arrived, sets aside those that
can't be reconciled and stores the report of the others.  Report and
quarantine are tables partitioned by micro-batch: a batch that runs again
after a stop replaces its own rows, so no workbook counts twice and, as the
checkpoint records which files were read, none is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarterwise.functions import periods
from quarterwise.operators import reconcile as rc
from quarterwise.sinks.tables import overwrite_partitions
from quarterwise.sources import workbooks as wb

UPLOAD_SCHEMA = "path string, length bigint, content binary"
CELL_AMOUNT = "decimal(20,8)"
TYPES = {"employee_code": "bigint", "amount": CELL_AMOUNT, "sgc_amount": CELL_AMOUNT}
FILES_PER_BATCH = 1000


def _typed(rows: DataFrame, sheet: str) -> DataFrame:
    """The payroll columns of ``sheet``, and in ``problem`` the first cell that doesn't fit its type."""
    names = wb.SHEET_COLUMNS[sheet]
    texts = rows.where(F.col("sheet") == sheet).select("path", *(wb.cell(n).alias(n) for n in names))
    unfit = [
        F.when(F.col(n).isNotNull() & F.col(n).try_cast(TYPES[n]).isNull(), _reason(f"{n} is not a number", n))
        for n in names if n in TYPES
    ]
    problem = F.coalesce(*unfit, F.lit(None).cast("string")).alias("problem")
    return texts.select("path", *(F.col(n).try_cast(TYPES.get(n, "string")).alias(n) for n in names), problem)


def _reason(text: str, column: str) -> Column:
    return F.concat(F.lit(f"{text}: "), F.coalesce(F.col(column).cast("string"), F.lit("(missing)")))


def split_uploads(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The report of the sound workbooks among ``rows``, and ``path`` and ``reason`` of the others.

    ``rows`` are those of :func:`workbooks.payroll_rows_or_failure`.  A workbook is set aside whole if it can't be read, lacks a required sheet or
    column, has text where a number belongs, or has an OTE line's ``end`` or any
    ``payment_made`` that doesn't parse.
    """
    lines, codes, paid = (_typed(rows, sheet) for sheet in wb.REQUIRED_SHEETS)
    undated = lines.where(~periods.period_end_is_valid("end"))
    ote = rc.ote_multiplicity(codes, scope=("path",)).withColumnRenamed("path", "of")
    blocking = undated.join(ote, (F.col("path") == F.col("of")) & F.col("code").eqNullSafe(F.col("pay_code")))
    reasons = [
        rows.select("path", F.col("failure").alias("reason")),
        lines.select("path", "problem"),
        paid.select("path", "problem"),
        blocking.select("path", _reason("the end of an OTE line does not parse", "end")),
        paid.where(~periods.payment_time_is_valid("payment_made")).select(
            "path", _reason("payment_made does not parse", "payment_made")
        ),
    ]
    every = reasons[0]
    for more in reasons[1:]:
        every = every.union(more)
    aside = every.where("reason is not null").groupBy("path").agg(F.min("reason").alias("reason"))
    sound = [table.drop("problem").join(aside, "path", "left_anti") for table in (lines, codes, paid)]
    return rc.reconcile(*sound, sort=False, scope=("path",)), aside


def reconcile_uploads(
    spark: SparkSession, location: str, report_table: str, quarantine_table: str, checkpoint: str,
    available_now: bool = True, files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start reconciling the workbooks stored at ``location`` (a folder or glob of Parquet files) as they arrive.

    The tables belong to the ``checkpoint``: use new ones with a new one.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = wb.payroll_rows_or_failure(batch).persist()
        report, aside = split_uploads(rows)
        number = F.lit(batch_id).cast("bigint").alias("batch")
        try:
            overwrite_partitions(aside.select("*", number), quarantine_table, ["path", "reason", "batch"], ("batch",))
            columns = ["path", *rc.REPORT_COLUMNS, "batch"]
            overwrite_partitions(report.select("*", number), report_table, columns, ("batch",))
        finally:
            rows.unpersist()

    stream = spark.readStream.schema(UPLOAD_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(location)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
