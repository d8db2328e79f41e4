"""What a reconciliation is followed up with: the lines behind a row, late payments, miscoded pay, settlement dates."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterwise.functions import money, periods
from quarterwise.operators import reconcile as rc
from quarterwise.sources.tables import TREATMENT_COLUMN

DETAIL_COLUMNS = [
    *rc.KEY, "source", "payslip_id", "code", "end", "amount", "super_payable", "payment_made", "payment_ref", "sgc_amount",
]
MONEY_COLUMNS = rc.REPORT_COLUMNS[3:]


def _first_day(year: Column, quarter: Column) -> Column:
    return F.make_date(year.cast("int"), F.substring(quarter, 2, 1).cast("int") * 3 - 2, F.lit(1))


def window_closes(year: Column, quarter: Column, grace_days: int = periods.GRACE_DAYS) -> Column:
    """Last day of the payment window of a quarter."""
    return F.date_add(F.add_months(_first_day(year, quarter), 3), grace_days - 1)


def with_employee() -> Column:
    """True for rows with an employee; reads the period too, so that no row's date goes unchecked."""
    return F.when(F.col("employee_code").isNull(), F.col("year") < 0).otherwise(F.col("year") >= 0)


def payment_days_late(disbursements: DataFrame, grace_days: int = periods.GRACE_DAYS) -> DataFrame:
    """Payments made in the grace days after the quarter they count towards, with ``days_late`` since its last day."""
    tagged = rc.tag_payment_period(disbursements, grace_days)
    start = F.add_months(_first_day(F.col("year"), F.col("quarter")), 3)
    late = F.date_diff(periods.payment_day("payment_made"), start) + 1
    return tagged.withColumn("days_late", late.cast("bigint")).where("days_late >= 1").select(
        "employee_code", "year", "quarter", "payment_made", "sgc_amount", "payment_ref", "days_late"
    )


def employee_quarter_lines(payslips: DataFrame, pay_codes: DataFrame, disbursements: DataFrame) -> DataFrame:
    """Every payslip line and payment a report row sums, tagged with the row's key; values as they are."""
    lines = rc.payable_lines(payslips, pay_codes).where(with_employee()).withColumn("source", F.lit("payslips"))
    paid = rc.tag_payment_period(disbursements).where(with_employee()).withColumn("source", F.lit("disbursements"))
    both = lines.select(*(c for c in DETAIL_COLUMNS if c in lines.columns)).unionByName(
        paid.select(*(c for c in DETAIL_COLUMNS if c in paid.columns)), allowMissingColumns=True
    )
    return both.select(*DETAIL_COLUMNS)


def _loosely(text: Column) -> Column:
    """``text`` without blanks around it and with A-Z in lower case."""
    return F.translate(F.trim(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def miscoded_earnings(
    payslips: DataFrame, pay_codes: DataFrame, rate: Decimal | str | float = money.DEFAULT_RATE
) -> DataFrame:
    """Earnings per employee and quarter that count only if case and blanks of codes and treatments are ignored."""
    exact = rc.ote_filter(pay_codes).select("pay_code").distinct()
    loose = pay_codes.where(_loosely(F.col(TREATMENT_COLUMN)) == "ote").select(_loosely(F.col("pay_code")).alias("loose"))
    lines = payslips.select("employee_code", "code", "amount", "end").where("employee_code is not null and code is not null")
    missed = lines.join(exact, lines["code"] == exact["pay_code"], "left_anti").join(
        loose.distinct(), _loosely(F.col("code")) == F.col("loose"), "left_semi"
    )
    owed = F.col("amount") * money.rate_literal(rate)
    return rc.tag_earning_period(missed).groupBy(*rc.KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        money.round_money(money.sum_or_zero("amount")).alias("missed_ote"),
        money.round_money(money.sum_or_zero(owed)).alias("missed_super"),
    )


def reconcile_by_schedule(
    payslips: DataFrame, pay_codes: DataFrame, disbursements: DataFrame, rates: DataFrame
) -> DataFrame:
    """The report with the ``rate`` in force on the first day of each quarter.

    ``rates`` (effective_from, rate) has a handful of rows, each in force until
    the next; before the first the default rate holds.
    """
    until = F.lead("effective_from").over(Window.orderBy("effective_from"))
    schedule = rates.select("effective_from", "rate", until.alias("until"))
    ledger = rc.zero_fill(
        rc.ledger_full_join(rc.quarterly_payable(payslips, pay_codes), rc.quarterly_disbursed(disbursements))
    ).withColumn("_day", _first_day(F.col("year"), F.col("quarter")))
    in_force = (F.col("_day") >= F.col("effective_from")) & (F.col("until").isNull() | (F.col("_day") < F.col("until")))
    rated = ledger.join(schedule, in_force, "left").withColumn("rate", F.coalesce("rate", money.rate_literal()))
    owed = (F.col("total_ote").cast("decimal(26,4)") * F.col("rate")).cast(money.PRICED_TYPE)
    priced = rc.variance_column(rated.withColumn("total_super_payable", owed))
    return priced.select(*rc.KEY, "rate", *(money.round_money(c).alias(c) for c in MONEY_COLUMNS))


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that two reports don't share: added, removed, or with another total."""
    old = before.select(*rc.KEY, *(F.col(c).alias(f"{c}_before") for c in MONEY_COLUMNS), F.lit(True).alias("_old"))
    new = after.select(*rc.KEY, *(F.col(c).alias(f"{c}_after") for c in MONEY_COLUMNS), F.lit(True).alias("_new"))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    same = F.col("_old") & F.col("_new")
    for c in MONEY_COLUMNS:
        same = same & F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
    pairs = [f"{c}_{side}" for c in MONEY_COLUMNS for side in ("before", "after")]
    return old.join(new, rc.KEY, "full").where(~F.coalesce(same, F.lit(False))).select(*rc.KEY, change.alias("change"), *pairs)


def quarter_settlement(payslips: DataFrame, pay_codes: DataFrame, disbursements: DataFrame) -> DataFrame:
    """When each quarter's contribution was paid in full if payments settle the oldest amount first.

    Per employee, amounts owed to date and amounts paid to date (one per day of
    payment) are put in one order of size; a quarter is settled on the earliest
    day among the paid amounts that are at least what was owed.
    """
    owed = rc.quarterly_payable(payslips, pay_codes)
    to_date = F.sum("total_super_payable").over(Window.partitionBy("employee_code").orderBy("year", "quarter"))
    # Both sides keep every place: a union of two decimal types would cut the longer fraction.
    owed = owed.select(*rc.KEY, to_date.cast(money.PRICED_TYPE).alias("level")).where("level > 0")
    tagged = rc.tag_payment_period(disbursements).withColumn("day", periods.payment_day("payment_made"))
    daily = rc.sum_of_employees(tagged, ["employee_code", "day"], {"paid": money.sum_or_zero("sgc_amount")})
    paid_to_date = F.sum("paid").over(Window.partitionBy("employee_code").orderBy("day")).cast(money.PRICED_TYPE)
    paid = daily.select("employee_code", "day", paid_to_date.alias("level"))
    both = owed.unionByName(paid, allowMissingColumns=True)
    reached = Window.partitionBy("employee_code").orderBy(F.desc("level"), F.col("year").asc_nulls_first(), "quarter")
    settled = both.withColumn("settled_on", F.min("day").over(reached.rowsBetween(Window.unboundedPreceding, 0)))
    due = window_closes(F.col("year"), F.col("quarter"))
    return settled.where("year is not null").select(
        *rc.KEY,
        money.round_money("level").alias("owed_to_date"),
        "settled_on",
        F.when(F.col("settled_on").isNotNull(), F.greatest(F.date_diff("settled_on", due), F.lit(0))).cast("bigint").alias("days_overdue"),
    )
