"""Employees over spans of quarters: unbroken runs of pay, heads in any span, and totals at every level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterwise.functions import money
from quarterwise.operators import reconcile as rc

#: Each sketch has 2 to this power one-byte registers: a standard error of 0.3%, in 128 KB.
SKETCH_SIZE = 17
LEVELS = {"employee": ["employee_code"], "quarter": ["year", "quarter"], "year": ["year"], "overall": []}


def _number(year: Column | str = "year", quarter: Column | str = "quarter") -> Column:
    """Quarters counted through, so that neighbours differ by one."""
    return F.col(year) * 4 + F.substring(quarter, 2, 1).cast("bigint") - 1


def _year(number: Column) -> Column:
    return F.floor(number / 4).cast("bigint")


def _quarter(number: Column) -> Column:
    return F.concat(F.lit("Q"), (F.pmod(number, F.lit(4)) + 1).cast("string"))


def _named(first: str, last: str) -> list[Column]:
    return [
        named(F.col(number)).alias(f"{side}_{unit}")
        for side, number in (("from", first), ("to", last)) for unit, named in (("year", _year), ("quarter", _quarter))
    ]


def pay_breaks(payable: DataFrame) -> DataFrame:
    """Each employee's unbroken runs of quarters in ``payable`` and the gap after each.

    An employee has one row per quarter, so a window over one employee stays small.
    """
    by_time = Window.partitionBy("employee_code").orderBy("number")
    numbered = payable.select("employee_code", _number().alias("number"))
    runs = numbered.withColumn("run", F.col("number") - F.row_number().over(by_time)).groupBy("employee_code", "run").agg(
        F.min("number").alias("first"), F.max("number").alias("last")
    )
    next_run = F.lead("first").over(Window.partitionBy("employee_code").orderBy("first"))
    return runs.select(
        "employee_code", *_named("first", "last"), (F.col("last") - F.col("first") + 1).alias("quarters"),
        (next_run - F.col("last") - 1).alias("gap_quarters"),
    )


def employee_sketches(lines: DataFrame) -> DataFrame:
    """One mergeable sketch of the employees with ordinary time earnings per ``year`` and ``quarter``."""
    return lines.where("employee_code is not null").groupBy("year", "quarter").agg(
        F.hll_sketch_agg("employee_code", SKETCH_SIZE).alias("employees")
    )


def employees_by_span(sketches: DataFrame) -> DataFrame:
    """The estimated number of different employees in every span of quarters, from the stored ``sketches`` alone.

    There is one sketch per quarter of payroll, however many lines it had.
    """
    one = sketches.select(_number().alias("number"), "employees")
    bounds = one.select(F.col("number").alias("first")).join(one.select(F.col("number").alias("last")), F.expr("first <= last"))
    inside = bounds.join(one, F.col("number").between(F.col("first"), F.col("last")))
    merged = inside.groupBy("first", "last").agg(F.hll_sketch_estimate(F.hll_union_agg("employees")).alias("employees"))
    return merged.select(*_named("first", "last"), F.col("employees").cast("double").alias("employees"))


def report_totals(ledger: DataFrame) -> DataFrame:
    """Totals of the exact ``ledger`` by employee, by quarter, by year and overall, in one pass over it."""
    columns = [F.col(c) for c in rc.KEY]
    totals = ledger.groupingSets([[F.col(c) for c in used] for used in LEVELS.values()], *columns).agg(
        F.grouping_id(*columns).alias("unused"), F.count(F.lit(1)).alias("periods"),
        *(money.round_money(money.sum_or_zero(c)).alias(c) for c in rc.REPORT_COLUMNS[3:]),
    )
    level = F.lit(None).cast("string")
    for name, used in LEVELS.items():
        unused = sum(1 << place for place, c in enumerate(reversed(rc.KEY)) if c not in used)
        level = F.when(F.col("unused") == unused, name).otherwise(level)
    return totals.select(level.alias("level"), *rc.KEY, "periods", *rc.REPORT_COLUMNS[3:])
