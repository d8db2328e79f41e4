"""Reports over the reconciliation: shortfalls, excesses, totals and trends.

Each function takes the unrounded ledger (``quarterly_variance``) or the
rounded report (``finish_report``) and derives one view of it.  Windows
are partitioned by employee, and an employee has at most four rows a year,
so no window partition grows with the data; the global views (top-k,
quantiles, positions) use Spark's distributed top-k, sketches and row
counts per range partition instead of a single-partition sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterwise.functions import money
from quarterwise.operators.reconcile import KEY, REPORT_COLUMNS
from quarterwise.sinks.tables import ensure_checkpoint_dir

# Probabilities of the shortfall distribution report.
QUANTILE_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def _quarter_ordinal(year: str = "year", quarter: str = "quarter"):
    """Consecutive integer per quarter: Q4 of a year is followed by Q1 of the next."""
    return F.col(year) * 4 + F.substring(F.col(quarter), 2, 1).cast("int") - 1


def underpaid_quarters(report: DataFrame) -> DataFrame:
    """Report rows whose rounded variance is above zero."""
    return report.where(F.col("variance") > 0)


def overpaid_quarters(report: DataFrame) -> DataFrame:
    """Report rows whose rounded variance is below zero, payments without earnings included."""
    return report.where(F.col("variance") < 0)


def employee_variance_totals(ledger: DataFrame) -> DataFrame:
    """Per employee: periods, underpaid periods and exact totals rounded at the end."""
    return ledger.groupBy("employee_code").agg(
        F.count(F.lit(1)).alias("periods"),
        F.count(F.when(F.col("variance") > 0, 1)).alias("underpaid_periods"),
        money.round_money(F.sum("total_super_payable")).alias("total_super_payable"),
        money.round_money(F.sum("total_disbursed")).alias("total_disbursed"),
        money.round_money(F.sum("variance")).alias("net_variance"),
    )


def quarter_summary(ledger: DataFrame) -> DataFrame:
    """Per year and quarter across employees: counts, totals and the sum of shortfalls."""
    positive = F.when(F.col("variance") > 0, F.col("variance")).otherwise(F.lit(0))
    return ledger.groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("employees"),
        F.count(F.when(F.col("variance") > 0, 1)).alias("underpaid"),
        money.round_money(F.sum("total_ote")).alias("total_ote"),
        money.round_money(F.sum("total_super_payable")).alias("total_super_payable"),
        money.round_money(F.sum("total_disbursed")).alias("total_disbursed"),
        money.round_money(F.sum(positive)).alias("shortfall"),
    )


def top_shortfalls(report: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` report rows with the largest variance, ranked 1..n.

    Ties are broken by the key ascending, so the ranking is total.  Spark
    keeps the best ``n`` per task and merges them, never sorting the report.
    """
    order = [F.col("variance").desc(), *(F.col(c).asc() for c in KEY)]
    top = report.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        *REPORT_COLUMNS,
    )


def running_variance(ledger: DataFrame) -> DataFrame:
    """Each employee's exact running sum of variance over their reported quarters."""
    w = (
        Window.partitionBy("employee_code")
        .orderBy("year", "quarter")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return ledger.select(
        *KEY,
        money.round_money("variance").alias("variance"),
        money.round_money(F.sum("variance").over(w)).alias("cumulative_variance"),
    )


def late_payment_suspects(report: DataFrame) -> DataFrame:
    """Shortfalls followed by an excess in the same employee's very next quarter."""
    w = Window.partitionBy("employee_code").orderBy("year", "quarter")
    ordinal = _quarter_ordinal()
    tagged = report.select(
        *KEY,
        "variance",
        F.lead(ordinal).over(w).alias("next_ordinal"),
        F.lead("variance").over(w).alias("next_variance"),
        ordinal.alias("ordinal"),
    )
    return tagged.where(
        (F.col("variance") > 0)
        & (F.col("next_ordinal") == F.col("ordinal") + 1)
        & (F.col("next_variance") < 0)
    ).select(*KEY, "variance", "next_variance")


def employees_never_paid(payable: DataFrame, disbursements: DataFrame) -> DataFrame:
    """Employees owed a contribution who have no payment row at all.

    The paying employees are made distinct before the anti join, so an
    employee with millions of payments sends one row per task to it.
    """
    payers = disbursements.where(F.col("employee_code").isNotNull()).select(
        "employee_code"
    ).distinct()
    owed = payable.where(F.col("employee_code").isNotNull()).groupBy("employee_code").agg(
        F.sum("total_ote").alias("total_ote"),
        F.sum("total_super_payable").alias("total_super_payable"),
    )
    return owed.join(payers, "employee_code", "left_anti").select(
        "employee_code",
        money.round_money("total_ote").alias("total_ote"),
        money.round_money("total_super_payable").alias("total_super_payable"),
    )


def payable_by_pay_code(earned: DataFrame) -> DataFrame:
    """OTE per pay code and calendar quarter from earned lines carrying ``pay_code``."""
    return earned.groupBy("pay_code", "year", "quarter").agg(
        F.sum("ote_mappings").cast("bigint").alias("lines"),
        money.round_money(money.sum_or_zero("amount")).alias("total_ote"),
        money.round_money(money.sum_or_zero("super_payable")).alias("total_super_payable"),
    )


def variance_quantiles(report: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the rounded variance at ``QUANTILE_PROBABILITIES``.

    A mergeable sketch per task; its rank error is about ``1 / accuracy``
    of the row count, well inside one percent.
    """
    probs = list(QUANTILE_PROBABILITIES)
    q = report.agg(
        F.percentile_approx("variance", F.array(*(F.lit(p) for p in probs)), accuracy).alias("q")
    )
    return q.select(
        F.posexplode("q").alias("i", "variance")
    ).select(
        F.element_at(F.array(*(F.lit(p) for p in probs)), F.col("i") + 1).alias("p"),
        F.col("variance").cast(money.REPORT_TYPE).alias("variance"),
    )


def distinct_employees_approx(earned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct employees with OTE per year and quarter (HyperLogLog++)."""
    return earned.groupBy("year", "quarter").agg(
        F.approx_count_distinct("employee_code", rsd).cast("double").alias("employees")
    )


def numbered(rows: DataFrame, name: str, order: list[str], within: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with their 1-based place in ``order``, counted anew for each value of ``within``.

    The rows are range-partitioned once and stored; each place is the number of
    rows in the partitions before plus the place in its own.  No task sees more
    than a partition, whatever the values of the key.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    dealt = rows.repartitionByRange(*within, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = dealt.groupBy(*within, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*within).orderBy("_part")) - F.col("_n")
    inside = Window.partitionBy(*within, "_part").orderBy(*order)
    return (
        dealt.join(counts.select(*within, "_part", before.alias("_before")), [*within, "_part"])
        .withColumn(name, (F.col("_before") + F.row_number().over(inside)).cast("bigint"))
        .drop("_part", "_before")
    )


def report_positions(report: DataFrame) -> DataFrame:
    """Each report row with its 1-based ``position`` in key order, without gaps."""
    return numbered(report, "position", KEY).select("position", *REPORT_COLUMNS)
