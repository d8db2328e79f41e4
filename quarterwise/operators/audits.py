"""Audits of what the reconciliation leaves out, counts twice or cannot read.

The reconciliation follows its rules silently: a line with an unknown pay
code drops out, a code mapped twice counts its lines twice, a missing
employee code loses the money, and a re-exported payslip counts again.
These reports make each of those effects visible so a payroll team can fix
the source data.  All of them are plain aggregations that Spark combines
map-side before it shuffles, so a hot employee or pay code costs one
partial row per task, not one task's worth of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterwise.functions import money, periods
from quarterwise.operators.reconcile import OTE, earned_lines, ote_multiplicity
from quarterwise.sinks.tables import ensure_checkpoint_dir
from quarterwise.sources.tables import TREATMENT_COLUMN, require_columns

#: How many times the usual amount of its code makes a line unusual.
UNUSUAL_TIMES = 10
#: Usual amounts of up to this many bytes are sent to every task; more are joined by a shuffle.
BROADCAST_BYTES = 32 << 20


def unknown_pay_code_lines(payslips: DataFrame, pay_codes: DataFrame) -> DataFrame:
    """Per code, the payslip lines whose code matches no mapping at all.

    Matching is exact (case, blanks and Unicode count) and a null code
    matches a null ``pay_code`` when one exists.  Gives ``lines``,
    ``total_amount`` (exact, nulls skipped, 0 when all null) and the number
    of distinct non-null ``employees``.
    """
    require_columns(payslips, "payslips", ("employee_code", "code", "amount"))
    known = pay_codes.select("pay_code").distinct()
    lines = payslips.select("employee_code", "code", "amount")
    unmatched = lines.join(known, lines["code"].eqNullSafe(known["pay_code"]), "left_anti")
    return unmatched.groupBy("code").agg(
        F.count(F.lit(1)).alias("lines"),
        money.sum_or_zero("amount").cast(money.TOTAL_TYPE).alias("total_amount"),
        F.count_distinct("employee_code").alias("employees"),
    )


def duplicate_pay_codes(pay_codes: DataFrame, treatment: str = TREATMENT_COLUMN) -> DataFrame:
    """Pay codes with more than one mapping row, and how many of those say ``'OTE'``.

    ``treatments`` counts distinct treatment texts with null as one value.
    A line with such a code counts ``ote_rows`` times towards OTE.
    """
    require_columns(pay_codes, "pay_codes", ("pay_code", treatment))
    t = F.col(treatment)
    return (
        pay_codes.groupBy("pay_code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(t == F.lit(OTE), 1)).alias("ote_rows"),
            (F.count_distinct(t) + F.max(F.when(t.isNull(), 1).otherwise(0))).alias("treatments"),
        )
        .where(F.col("rows") > 1)
    )


def dropped_null_employee(
    payslips: DataFrame, pay_codes: DataFrame, disbursements: DataFrame
) -> DataFrame:
    """Rows and money left out of the report because ``employee_code`` is null.

    Two rows: ``payslips`` (OTE pairs, a line paired twice counting twice)
    and ``disbursements``.  Periods play no part, so a line whose date text
    does not parse is still measured.
    """
    earned = earned_lines(
        payslips.where(F.col("employee_code").isNull()), pay_codes, money.DEFAULT_RATE,
        TREATMENT_COLUMN,
    )
    owed = earned.agg(
        F.coalesce(F.sum("ote_mappings"), F.lit(0)).cast("bigint").alias("rows"),
        money.sum_or_zero("amount").cast(money.TOTAL_TYPE).alias("amount"),
    ).select(F.lit("payslips").alias("source"), "rows", "amount")
    paid = (
        disbursements.where(F.col("employee_code").isNull())
        .agg(
            F.count(F.lit(1)).alias("rows"),
            money.sum_or_zero("sgc_amount").cast(money.TOTAL_TYPE).alias("amount"),
        )
        .select(F.lit("disbursements").alias("source"), "rows", "amount")
    )
    return owed.unionByName(paid)


def repeated_rows(df: DataFrame) -> DataFrame:
    """Each combination of all columns that occurs more than once, with ``copies``.

    Nulls group with nulls and text is compared exactly, so these are the
    rows a re-export or a resend duplicated.
    """
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def treatment_breakdown(
    payslips: DataFrame, pay_codes: DataFrame, treatment: str = TREATMENT_COLUMN
) -> DataFrame:
    """Pay paired with each stored treatment text, variants included.

    Lines are first totalled per code, so the join with the mappings sees
    one row per distinct code instead of one per line; a code mapped ``k``
    times then contributes its totals ``k`` times, exactly as pairing every
    line would.
    """
    require_columns(payslips, "payslips", ("code", "amount"))
    require_columns(pay_codes, "pay_codes", ("pay_code", treatment))
    per_code = payslips.groupBy("code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").alias("amount"),
    )
    mappings = pay_codes.select("pay_code", treatment)
    paired = per_code.join(
        mappings, per_code["code"].eqNullSafe(mappings["pay_code"]), "inner"
    )
    return paired.groupBy(treatment).agg(
        F.sum("lines").alias("lines"),
        money.sum_or_zero("amount").cast(money.TOTAL_TYPE).alias("total_amount"),
        F.coalesce(F.col(treatment) == F.lit(OTE), F.lit(False)).alias("counts_as_ote"),
    ).select(treatment, "lines", "total_amount", "counts_as_ote")


def usual_amounts(payslips: DataFrame) -> DataFrame:
    """The exact median of the absolute amounts per ``code``, without null and 0 amounts.

    Equal amounts are counted first and the counts dealt out in order of code and
    amount, so a code may have any share of all lines.  Sums of the counts before
    each range then tell which amounts are in the middle.
    """
    ensure_checkpoint_dir(payslips.sparkSession)
    sizes = payslips.where("code is not null and amount <> 0").groupBy("code", F.abs("amount").alias("size"))
    counts = sizes.agg(F.count(F.lit(1)).alias("lines")).repartitionByRange("code", "size")
    dealt = counts.withColumn("part", F.spark_partition_id()).checkpoint()
    of_code = Window.partitionBy("code")
    parts = dealt.groupBy("code", "part").agg(F.sum("lines").alias("held")).select(
        "code", "part", F.sum("held").over(of_code).alias("total"),
        (F.sum("held").over(of_code.orderBy("part")) - F.col("held")).alias("before"), "held",
    )
    # The middle places are the same one twice if the number of lines is odd.
    low, high = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")
    middle = parts.where((F.col("before") < high) & (F.col("before") + F.col("held") >= low))
    inside = Window.partitionBy("code", "part").orderBy("size")
    placed = dealt.join(middle, ["code", "part"]).withColumn("last", F.col("before") + F.sum("lines").over(inside))
    found = placed.where((F.col("last") >= low) & (F.col("last") - F.col("lines") < high))
    half = (F.min("size") + F.max("size")) * F.lit("0.5").cast("decimal(1,1)")
    return found.groupBy("code").agg(half.cast("decimal(38,5)").alias("usual_amount"))


def unusual_amounts(
    payslips: DataFrame, pay_codes: DataFrame, times: int = UNUSUAL_TIMES, treatment: str = TREATMENT_COLUMN
) -> DataFrame:
    """Payslip lines of more than ``times`` the usual amount of their code, and whether they count as OTE.

    Amounts are compared without their sign.  Usual amounts are stored and
    measured first, so that lines are shuffled only if there are very many codes.
    """
    require_columns(payslips, "payslips", ("code", "amount"))
    ote = ote_multiplicity(pay_codes, treatment).select(F.col("pay_code").alias("code"), F.lit(True).alias("ote"))
    usual = usual_amounts(payslips).join(ote, "code", "left").checkpoint()
    held = usual.agg(F.sum(F.octet_length("code") + 64)).first()[0] or 0
    usual = F.broadcast(usual) if held <= BROADCAST_BYTES else usual
    far = F.abs("amount") > F.col("usual_amount") * times
    lines = payslips.join(usual, "code").where(far)
    return lines.select(*(payslips[c] for c in payslips.columns), "usual_amount", F.coalesce("ote", F.lit(False)).alias("ote"))


def invalid_dates(
    payslips: DataFrame, pay_codes: DataFrame, disbursements: DataFrame,
    treatment: str = TREATMENT_COLUMN,
) -> DataFrame:
    """Every row whose date text would not parse, with whether it blocks a reconciliation.

    A payslip line blocks when it counts as OTE (some mapping of its exact
    code says ``'OTE'``); every unreadable payment blocks.  Repeated rows
    give repeated output rows.
    """
    require_columns(payslips, "payslips")
    require_columns(pay_codes, "pay_codes", ("pay_code", treatment))
    require_columns(disbursements, "disbursements")
    ote_codes = ote_multiplicity(pay_codes, treatment).select("pay_code", F.lit(True).alias("is_ote"))
    bad_lines = payslips.where(~periods.period_end_is_valid("end")).select(
        "employee_code", "code", F.col("end").alias("value")
    )
    flagged = bad_lines.join(
        ote_codes, bad_lines["code"].eqNullSafe(ote_codes["pay_code"]), "left"
    ).select(
        F.lit("payslips").alias("source"),
        "employee_code",
        "value",
        F.coalesce(F.col("is_ote"), F.lit(False)).alias("blocking"),
    )
    bad_payments = disbursements.where(~periods.payment_time_is_valid("payment_made")).select(
        F.lit("disbursements").alias("source"),
        "employee_code",
        F.col("payment_made").alias("value"),
        F.lit(True).alias("blocking"),
    )
    return flagged.unionByName(bad_payments)


class BlockingInputError(ValueError):
    """An OTE line or a payment has date text that does not parse."""


def assert_no_blocking(invalid: DataFrame) -> None:
    """Raise when any listed row blocks the reconciliation; one cheap action."""
    blocking = invalid.where(F.col("blocking")).limit(5).collect()
    if blocking:
        shown = ", ".join(f"{r['source']}: {r['value']!r}" for r in blocking)
        raise BlockingInputError(f"date text that does not parse, for example {shown}")
