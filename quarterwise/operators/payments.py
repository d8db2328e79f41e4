"""Payments one by one: which quarter each of them settled, what came late, and which were probably made twice.

An employee may have any share of all payments, so nothing here orders one
employee's payments in one task.  Running totals are taken within ranges of
them and then carried from range to range; repeated payments are looked for
week by week.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterwise.functions import money, periods
from quarterwise.operators import reconcile as rc
from quarterwise.operators.followup import window_closes, with_employee
from quarterwise.sinks.tables import ensure_checkpoint_dir

DOUBLE_PAYMENT_DAYS = 7
#: Simple interest a year on contributions that come late.
INTEREST_RATE = Decimal("0.10")
DAYS_A_YEAR = 365
ALLOCATION_COLUMNS = ["employee_code", "year", "quarter", "payment_made", "sgc_amount", "payment_ref", "allocated"]
_BEFORE = (Window.unboundedPreceding, -1)
_SO_FAR = (Window.unboundedPreceding, 0)


def _paid_rises(payments: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Payments with ``low`` and ``high``, the part of the running total each adds, and the ranges they lie in.

    ``amount`` adds to the employee's running total, but only what lifts it above
    0 and above all earlier totals counts.  A range (``employee_code``, ``part``)
    has the total (``start``) and the highest total (``peak``) before it, and the
    employee's highest total of all (``paid``).
    """
    ensure_checkpoint_dir(payments.sparkSession)
    dealt = payments.repartitionByRange("employee_code", *order).withColumn("part", F.spark_partition_id())
    range_key = Window.partitionBy("employee_code", "part").orderBy(*order).rowsBetween(*_SO_FAR)
    summed = dealt.withColumn("total", F.sum("amount").over(range_key).cast(money.PRICED_TYPE))
    inside = summed.withColumn("top", F.max("total").over(range_key)).checkpoint()
    ranges = inside.groupBy("employee_code", "part").agg(
        F.sum("amount").cast(money.PRICED_TYPE).alias("sum"), F.max("total").alias("top")
    )
    by_part = Window.partitionBy("employee_code").orderBy("part")
    start = F.coalesce(F.sum("sum").over(by_part.rowsBetween(*_BEFORE)), F.lit(0)).cast(money.PRICED_TYPE)
    reached = ranges.withColumn("start", start).withColumn("reached", money.exact_sum("start", "top"))
    peak, zero = F.max("reached").over(by_part.rowsBetween(*_BEFORE)), F.lit(0).cast(money.PRICED_TYPE)
    ranges = reached.select(
        "employee_code", "part", "start", F.greatest(peak, zero).alias("peak"),
        F.greatest(F.max("reached").over(Window.partitionBy("employee_code")), zero).alias("paid"),
    )
    return inside, ranges


def payment_allocation(payslips: DataFrame, pay_codes: DataFrame, disbursements: DataFrame) -> DataFrame:
    """How much of each payment settled which quarter, if payments settle the oldest amount owed first.

    The amounts owed to an employee, laid end to end, and the payments, laid end
    to end in order of day, meet where they overlap.  Later amounts first make up
    for refunds and reversals.  What a payment leaves over has no quarter; what
    stays owed has no payment.  An employee has one amount owed per quarter, so
    these go to each range of the payments as an array.
    """
    ensure_checkpoint_dir(disbursements.sparkSession)
    by_quarter = Window.partitionBy("employee_code").orderBy("year", "quarter")
    zero = F.lit(0).cast(money.PRICED_TYPE)
    owed = rc.quarterly_payable(payslips, pay_codes).withColumn(
        "total", F.sum("total_super_payable").over(by_quarter).cast(money.PRICED_TYPE)
    )
    owed = owed.withColumn("high", F.greatest(F.max("total").over(by_quarter), zero))
    owed = owed.withColumn("low", F.coalesce(F.lag("high").over(by_quarter), zero)).where("high > low")
    debts = owed.groupBy("employee_code").agg(
        F.sort_array(F.collect_list(F.struct("low", "high", "year", "quarter"))).alias("debts"), F.max("high").alias("owed")
    ).checkpoint()

    order = ["day", "sgc_amount", "payment_made", "payment_ref"]
    tagged = rc.tag_payment_period(disbursements).where(with_employee()).select(
        "employee_code", "payment_made", "sgc_amount", "payment_ref", periods.payment_day("payment_made").alias("day"),
        F.coalesce("sgc_amount", F.lit(0)).cast(money.PRICED_TYPE).alias("amount"),
    )
    inside, ranges = _paid_rises(tagged, order)
    known = ranges.join(debts, "employee_code", "left")
    # Among payments equal in every column, the one with the lower total came first.
    in_range = Window.partitionBy("employee_code", "part").orderBy(*order, "top")
    high = F.greatest("peak", money.exact_sum("start", "top"))
    rises = inside.join(known, ["employee_code", "part"]).withColumn("high", high)
    rises = rises.withColumn("low", F.coalesce(F.lag("high").over(in_range), "peak")).where("high > low")

    def share(low: Column, high: Column) -> Column:
        return money.exact_difference(F.least(F.col("high"), high), F.greatest(F.col("low"), low))

    met = F.filter(F.coalesce("debts", F.array()), lambda d: (d["low"] < F.col("high")) & (d["high"] > F.col("low")))
    settled = F.transform(met, lambda d: F.struct(d["year"].alias("year"), d["quarter"].alias("quarter"), share(d["low"], d["high"]).alias("allocated")))
    over = money.exact_difference("high", F.greatest("low", F.coalesce("owed", zero)))
    spare = F.struct(F.lit(None).cast("bigint").alias("year"), F.lit(None).cast("string").alias("quarter"), over.alias("allocated"))
    parts = F.explode(F.concat(settled, F.when(over > 0, F.array(spare)).otherwise(F.slice(F.array(spare), 1, 0)))).alias("share")
    allocated = rises.select("employee_code", "payment_made", "sgc_amount", "payment_ref", parts).select("*", "share.*")

    paid = ranges.groupBy("employee_code").agg(F.first("paid").alias("paid"))
    open_parts = debts.join(paid, "employee_code", "left").select(
        "employee_code", F.coalesce("paid", zero).alias("paid"), F.explode("debts").alias("debt")
    ).select("employee_code", "debt.year", "debt.quarter", money.exact_difference("debt.high", F.greatest("debt.low", "paid")).alias("allocated"))
    return allocated.select(*ALLOCATION_COLUMNS).unionByName(open_parts.where("allocated > 0"), allowMissingColumns=True)


def late_payment_interest(
    payslips: DataFrame, pay_codes: DataFrame, disbursements: DataFrame, rate: Decimal | str | float = INTEREST_RATE
) -> DataFrame:
    """Simple interest per employee and quarter on every part paid after its window closed or still owed.

    What is still owed bears interest up to the latest day of any payment, so
    without payments there is none.  Amount times days is summed exactly; only
    the sum is multiplied by the rate, divided and rounded.
    """
    parts = payment_allocation(payslips, pay_codes, disbursements).where("year is not null")
    latest = disbursements.agg(F.max(periods.payment_day("payment_made"))).scalar()
    settled = F.coalesce(periods.payment_day("payment_made"), latest)
    late = parts.withColumn("days", F.date_diff(settled, window_closes(F.col("year"), F.col("quarter")))).where("days > 0")
    owed = F.when(F.col("payment_made").isNull(), F.col("allocated"))
    operand = f"decimal({money.DIFF_WHOLE_DIGITS + 8},8)"
    sums = late.groupBy(*rc.KEY).agg(
        F.sum("allocated").alias("late_amount"),
        money.sum_or_zero(owed).alias("still_owed"),
        F.sum(F.col("allocated").cast(operand) * F.col("days").cast("decimal(7,0)")).alias("amount_days"),
    )
    # Twelve places before the division leave sixteen after it: enough to tell any sum from half a cent.
    yearly = (F.col("amount_days").cast(operand) * money.rate_literal(rate)).cast(f"decimal({money.DIFF_WHOLE_DIGITS + 12},12)")
    interest = yearly / F.lit(DAYS_A_YEAR).cast("decimal(3,0)")
    return sums.select(
        *rc.KEY, money.round_money("late_amount").alias("late_amount"), money.round_money("still_owed").alias("still_owed"),
        money.round_money(interest).alias("interest"),
    )


def probable_double_payments(disbursements: DataFrame, days: int = DOUBLE_PAYMENT_DAYS) -> DataFrame:
    """Payments with an earlier one of the same employee and amount at most ``days`` days before, under another reference.

    Rows equal in every column are one payment, and a missing reference differs
    from every other.  Each payment is looked at in its own span of ``days`` days
    and stands by in the next, so a group holds two spans, not all payments of an
    employee.  Every window frame only grows, so its cost is that of sorting, and
    windows in the same direction share one sort.  Payments with no other near
    them leave after the first.
    """
    made = rc.tag_payment_period(disbursements).where(with_employee()).where("sgc_amount > 0").select(
        "employee_code", "payment_made", "sgc_amount", "payment_ref",
        F.unix_date(periods.payment_day("payment_made")).alias("day"),
    )
    own = F.floor(F.col("day") / days).cast("int")
    spans = made.withColumn("own", own).withColumn("span", F.explode(F.array("own", F.col("own") + 1)))
    group = ["employee_code", "sgc_amount", "span"]
    ref, order = F.col("payment_ref"), [F.col("day"), F.col("payment_made"), F.col("payment_ref").asc_nulls_first()]
    in_group, in_ref = Window.partitionBy(*group), Window.partitionBy(*group, "payment_ref")
    too_old = F.count(F.lit(1))

    # Equal rows stand side by side.
    last_made, last_ref = (F.lag(c).over(in_group.orderBy(*order)) for c in ("payment_made", "payment_ref"))
    spans = spans.withColumns({"last_made": last_made, "last_ref": last_ref}).where(
        "not (payment_made <=> last_made and payment_ref <=> last_ref)"
    ).drop("last_made", "last_ref")
    spans = spans.withColumns({
        "place": F.row_number().over(in_group.orderBy(*order)),
        "next": F.lead(F.struct("payment_made", "payment_ref", "day")).over(in_group.orderBy(*order)),
    }).withColumn("too_old", too_old.over(in_group.orderBy("day").rangeBetween(Window.unboundedPreceding, -days - 1)))
    spans = spans.withColumn("earlier", F.col("place") - 1 - F.col("too_old")).where(
        (F.col("earlier") > 0) | (F.col("next.day") - F.col("day") <= days)
    )

    # The next payment under another reference, found from the last payment back.
    changes = F.when(~F.coalesce(F.col("next.payment_ref") == ref, F.lit(False)), F.col("next.payment_made"))
    back = in_group.orderBy(F.desc("day"), F.desc("payment_made"), ref.desc_nulls_last())
    spans = spans.withColumn("changes", changes).withColumn(
        "other_made", F.last("changes", ignorenulls=True).over(back.rowsBetween(*_SO_FAR))
    )
    # From the newest day back to the oldest that still counts: the smallest is the first of them.
    recent = in_group.orderBy(F.desc("day")).rangeBetween(Window.unboundedPreceding, days)
    spans = spans.withColumn("first", F.min(F.struct("payment_made", "payment_ref", "other_made")).over(recent))

    # Those under the same reference don't count.
    spans = spans.withColumn("place", F.row_number().over(in_ref.orderBy("day", "payment_made"))).withColumn(
        "too_old", too_old.over(in_ref.orderBy("day").rangeBetween(Window.unboundedPreceding, -days - 1))
    )
    same_ref = F.when(ref.isNull(), 0).otherwise(F.col("place") - 1 - F.col("too_old"))
    found = spans.where("own = span").withColumn("earlier_payments", (F.col("earlier") - same_ref).cast("bigint")).where(
        "earlier_payments > 0"
    )
    first_made = F.when(F.col("first.payment_ref") == ref, F.col("first.other_made")).otherwise(F.col("first.payment_made"))
    return found.select(
        "employee_code", "payment_made", "sgc_amount", "payment_ref", "earlier_payments", first_made.alias("first_made")
    )
