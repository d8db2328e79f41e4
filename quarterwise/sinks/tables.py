"""The report as a catalog table partitioned by year, kept current by upserts.

Two tables are kept side by side: the rounded report and its exact
ledger (unrounded totals per batch, employee and quarter).  An upsert stores
the batch's exact totals in the ledger, sums the years it touches over all
batches, rounds the result and replaces just those years of the report with
Spark's dynamic partition overwrite.  Exact sums add up to exactly the sums
over all rows, so each touched period equals a recomputation from all its
rows, and keys stay unique because the merge groups by key.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterwise.functions import money
from quarterwise.operators import reconcile as rc
from quarterwise.sinks import storage

LEDGER_COLUMNS = ["employee_code", "quarter", "total_ote", "total_super_payable", "total_disbursed", "batch", "year"]
REPORT_TABLE_COLUMNS = [
    "employee_code", "quarter", "total_ote", "total_super_payable", "total_disbursed", "variance", "year"
]
#: Partitions of each year in tables that streams keep current, so that a small batch rewrites little.
EMPLOYEE_PARTS = 16


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context at the session's ``spark.checkpoint.dir`` if it has no folder yet.

    Where the session names none, a folder under the warehouse is used.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None) or storage.default_checkpoint_dir(spark)
        sc.setCheckpointDir(folder)


def overwrite_partitions(df: DataFrame, table: str, columns: list[str], parts: tuple[str, ...] = ("year",)) -> None:
    """Store ``df`` in ``table``, replacing the partitions it has rows for.

    Rows are gathered by partition before writing, and large partitions split
    again, so each gets few files whatever the number of tasks before.
    """
    spark = df.sparkSession
    ordered = df.select(*columns).hint("rebalance", *(F.col(c) for c in parts))
    if not spark.catalog.tableExists(table):
        ordered.write.format("parquet").partitionBy(*parts).saveAsTable(table)
        return
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        ordered.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, before)


def clear_partition(spark: SparkSession, table: str, **parts: str | int) -> None:
    """Leave ``table`` without rows in the partition that ``parts`` names, by overwriting it with none."""
    def literal(value: str | int) -> str:
        return str(value) if isinstance(value, int) else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

    spec = ", ".join(f"{name} = {literal(value)}" for name, value in parts.items())
    nothing = ", ".join(f"CAST(NULL AS {kind})" for name, kind in spark.table(table).dtypes if name not in parts)
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT {nothing} WHERE false")


def years_of(rows: DataFrame) -> set[int]:
    """The years ``rows`` has; there is one value per year of payroll."""
    return {row["year"] for row in rows.select("year").distinct().collect()}


def write_sorted_report(report: DataFrame, table: str) -> None:
    """Store the report as ``table``, its files in key order."""
    report.orderBy(*rc.KEY).write.format("parquet").saveAsTable(table)


def write_report_by_year(report: DataFrame, table: str) -> None:
    """Create ``table`` from the report, or replace the years present in ``report``."""
    overwrite_partitions(report, table, REPORT_TABLE_COLUMNS)


def read_report_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*rc.REPORT_COLUMNS)


def ledger_table(table: str) -> str:
    return f"{table}_ledger"


def _rounded(ledger: DataFrame) -> DataFrame:
    return rc.round_report(rc.variance_column(ledger))


def upsert(
    spark: SparkSession,
    table: str,
    batch: str,
    payslips: DataFrame,
    pay_codes: DataFrame,
    disbursements: DataFrame,
) -> None:
    """Merge a batch of payslip lines and payments into the stored report ``table``.

    ``batch`` names the batch.  The ledger keeps every batch's exact totals as
    partitions of that name, and the report's touched years are summed from it
    anew.  So a batch stopped half-way, or given again, replaces its own totals
    and never counts twice, also where a correction moved them to other years.
    """
    totals = rc.zero_fill(
        rc.ledger_full_join(rc.quarterly_payable(payslips, pay_codes), rc.quarterly_disbursed(disbursements))
    )
    ensure_checkpoint_dir(spark)
    totals = totals.withColumn("batch", F.lit(batch)).checkpoint()
    ledger, own = ledger_table(table), F.col("batch") == batch
    before = years_of(spark.table(ledger).where(own)) if spark.catalog.tableExists(ledger) else set()
    left = before - years_of(totals)
    overwrite_partitions(totals, ledger, LEDGER_COLUMNS, ("batch", "year"))
    touched = F.col("year").isin(sorted(before | years_of(totals)))
    stored = spark.table(ledger).where(touched & ~(own & F.col("year").isin(sorted(left))))
    merged = stored.groupBy(*rc.KEY).agg(
        F.sum("total_ote").cast(money.TOTAL_TYPE).alias("total_ote"),
        F.sum("total_super_payable").cast(money.PRICED_TYPE).alias("total_super_payable"),
        F.sum("total_disbursed").cast(money.TOTAL_TYPE).alias("total_disbursed"),
    )
    overwrite_partitions(_rounded(merged), table, REPORT_TABLE_COLUMNS)
    # The batch's old totals go last: if the job stops before, the next run still finds the years they touch.
    for year in sorted(left - years_of(stored)):
        clear_partition(spark, table, year=year)
    for year in sorted(left):
        clear_partition(spark, ledger, batch=batch, year=year)


def replace_keys(updates: DataFrame, table: str, columns: list[str]) -> None:
    """Store ``updates`` in ``table``, replacing the rows of the keys they carry.

    The first call makes the table.  ``columns`` end with the year.  Each year is stored in ``EMPLOYEE_PARTS``
    partitions by employee, and only those with an updated key are rewritten.
    They are checkpointed before the overwrite, since the table is read to
    build them.
    """
    spark, parts = updates.sparkSession, ("year", "employee_part")
    part = F.pmod(F.xxhash64("employee_code"), F.lit(EMPLOYEE_PARTS)).cast("int")
    updates, columns = updates.withColumn("employee_part", part), [*columns, "employee_part"]
    if not spark.catalog.tableExists(table):
        overwrite_partitions(updates, table, columns, parts)
        return
    touched = updates.groupBy("year").agg(F.collect_set("employee_part").alias("parts")).collect()
    if not touched:
        return
    rewritten = reduce(or_, ((F.col("year") == r["year"]) & F.col("employee_part").isin(r["parts"]) for r in touched))
    stored, keys = spark.table(table).where(rewritten), updates.select(*rc.KEY)
    kept = stored.join(keys, reduce(and_, (stored[c].eqNullSafe(keys[c]) for c in rc.KEY)), "left_anti")
    merged = kept.select(*columns).unionByName(updates.select(*columns))
    ensure_checkpoint_dir(spark)
    overwrite_partitions(merged.checkpoint(eager=True), table, columns, parts)
