"""The reconciliation: contribution owed on ordinary time earnings against contribution paid.

Plan, per employee and quarter::

    payslips --join pay codes (exact, null = null)--keep 'OTE'--price x rate--calendar quarter--sum--+
                                                                                                   +--full join--0 fill--variance--round--sort
    disbursements --payment-window quarter (calendar quarter shifted by 28 days)--------------sum---+

Every step is a DataFrame transformation, so Catalyst plans the whole
report as one job: the pay-code side is broadcast when its measured size is
small, both sides aggregate partially before their shuffle on the reporting
key, and the full join reuses that partitioning without another shuffle.

Rules kept on purpose:

* the treatment must be exactly ``'OTE'``: ``'ote'``, ``'OTE '`` and null do not count;
* a line whose code matches no mapping is left out; a code mapped twice
  counts its lines twice; a null code matches a null ``pay_code``;
* rows with a null ``employee_code`` are left out of the totals;
* null amounts are skipped and a group of only nulls sums to 0;
* nothing is rounded until the report, and each column is rounded alone;
* an OTE line or payment whose date text does not parse fails the query.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterwise.functions import money, periods
from quarterwise.sources.tables import TREATMENT_COLUMN, require_columns

KEY = ["employee_code", "year", "quarter"]
OTE = "OTE"
REPORT_COLUMNS = [
    *KEY,
    "total_ote",
    "total_super_payable",
    "total_disbursed",
    "variance",
]


def _fail_unless(value: Column, message: str, shown: Column) -> Column:
    """``value``, or a run-time error naming ``shown`` when ``value`` is null."""
    return F.when(
        value.isNull(),
        F.raise_error(F.concat(F.lit(message), F.coalesce(shown.cast("string"), F.lit("NULL")))),
    ).otherwise(value)


# Column holding a parsed date for one projection, so the parse (a regex
# test, a pattern parse and the failure check) runs once per row: Catalyst
# does not inline an expensive expression into a projection that uses it
# twice.
_PARSED = "__parsed_day"


def _parse_once(df: DataFrame, parsed: Column, failure: tuple[str, str] | None, why: str | None = None) -> DataFrame:
    """``df`` with ``parsed`` as a column, checked in a projection of its own.

    ``failure`` is the message and the name of the column shown in the
    run-time error raised where the parse gives null; ``None`` keeps nulls.
    ``why`` names a column of the pay-code side to show as well.  That ties
    the check to the join: a later filter on the period can't be moved below
    it, where it would also read the dates of lines that don't count.
    """
    df = df.withColumn(_PARSED, parsed)
    if failure is not None:
        message, shown = failure
        value = F.coalesce(F.col(shown).cast("string"), F.lit("NULL"))
        if why is not None:
            value = F.concat(value, F.lit(f" ({why}: "), F.col(why).cast("string"), F.lit(")"))
        df = df.withColumn(_PARSED, _fail_unless(F.col(_PARSED), message, value))
    return df


_OTE_END_FAILURE = ("pay period end of an OTE line does not parse as Y-M-D: ", "end")


def _once(
    df: DataFrame, parsed: Column, derive, failure: tuple[str, str] | None = None, why: str | None = None
) -> DataFrame:
    """``df`` with the columns ``derive(day)`` computes from ``parsed``, parsing once per row."""
    return _parse_once(df, parsed, failure, why).withColumns(derive(F.col(_PARSED))).drop(_PARSED)


# ---------------------------------------------------------------------------
# Filters, projections and tags
# ---------------------------------------------------------------------------


def ote_filter(pay_codes: DataFrame, treatment: str = TREATMENT_COLUMN) -> DataFrame:
    """Pay-code mappings whose treatment is exactly ``'OTE'``; columns unchanged."""
    require_columns(pay_codes, "pay_codes", ("pay_code", treatment))
    return pay_codes.where(F.col(treatment) == F.lit(OTE))


def super_payable(payslips: DataFrame, rate: Decimal | str | float = money.DEFAULT_RATE) -> DataFrame:
    """Every payslip line with ``super_payable = amount x rate``, exact and unrounded."""
    return payslips.withColumn(
        "super_payable", money.priced("amount", rate).cast(money.PRICED_TYPE)
    )


def tag_earning_period(payslips: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``year`` and ``quarter`` of the calendar quarter of ``end``.

    Unparseable ``end`` text gives null periods, or a run-time error with
    ``strict=True``.  Existing ``year`` / ``quarter`` columns are replaced.
    """
    failure = ("pay period end does not parse as Y-M-D: ", "end") if strict else None
    return _once(payslips, periods.parse_period_end("end"), lambda day: {
        "year": periods.calendar_year(day), "quarter": periods.calendar_quarter(day)
    }, failure)


def tag_payment_period(
    disbursements: DataFrame, grace_days: int = periods.GRACE_DAYS, strict: bool = True
) -> DataFrame:
    """Add ``year`` and ``quarter`` of the payment window each payment falls in.

    Only the calendar day of ``payment_made`` matters.  With ``strict`` (the
    default) text that is not ``YYYY-MM-DDTHH:MM:SS`` fails the query;
    otherwise it gives null periods.
    """
    failure = (
        ("payment_made is not YYYY-MM-DDTHH:MM:SS: ", "payment_made") if strict else None
    )
    return _once(disbursements, periods.payment_day("payment_made"), lambda d: {
        "year": periods.payment_year(d, grace_days),
        "quarter": periods.payment_quarter(d, grace_days),
    }, failure)


# ---------------------------------------------------------------------------
# Joins
# ---------------------------------------------------------------------------


def paycode_join(payslips: DataFrame, pay_codes: DataFrame) -> DataFrame:
    """Pair every payslip line with every pay-code mapping of exactly the same code.

    Null ``code`` pairs with null ``pay_code``.  Unmatched lines drop out and
    a code mapped ``k`` times gives ``k`` rows per line.  Spark broadcasts the
    mappings when their measured size is small.
    """
    require_columns(payslips, "payslips", ("code",))
    require_columns(pay_codes, "pay_codes", ("pay_code",))
    return payslips.join(pay_codes, payslips["code"].eqNullSafe(pay_codes["pay_code"]), "inner")


def payable_lines(
    payslips: DataFrame,
    pay_codes: DataFrame,
    rate: Decimal | str | float = money.DEFAULT_RATE,
    treatment: str = TREATMENT_COLUMN,
) -> DataFrame:
    """Payslip lines paired with OTE mappings, priced and tagged with their calendar quarter.

    An output row whose ``end`` does not parse fails the query.
    """
    joined = paycode_join(payslips, ote_filter(pay_codes, treatment))
    return _once(joined, periods.parse_period_end("end"), lambda day: {
        "super_payable": money.priced("amount", rate).cast(money.PRICED_TYPE),
        "quarter": periods.calendar_quarter(day),
        "year": periods.calendar_year(day),
    }, _OTE_END_FAILURE, treatment)


def ote_multiplicity(
    pay_codes: DataFrame, treatment: str = TREATMENT_COLUMN, scope: tuple[str, ...] = ()
) -> DataFrame:
    """One row per code with OTE mappings, with how many OTE mappings it has.

    A line paired with ``k`` OTE mappings counts ``k`` times; joining with
    this table and scaling by ``k`` gives the same exact sums as the paired
    rows while keeping the join output one row per line.  ``scope`` names
    columns (such as a workbook path) within which codes are matched.
    """
    return (
        ote_filter(pay_codes, treatment)
        .groupBy(*scope, "pay_code")
        .agg(F.count(F.lit(1)).cast("smallint").alias("ote_mappings"))
    )


def _code_match(lines: DataFrame, codes: DataFrame, scope: tuple[str, ...]) -> Column:
    """Exact code equality, null matching null, within equal ``scope`` columns."""
    cond = lines["code"].eqNullSafe(codes["pay_code"])
    for c in scope:
        cond = cond & (lines[c] == codes[c])
    return cond


# ---------------------------------------------------------------------------
# Aggregations
# ---------------------------------------------------------------------------


def earned_lines(
    payslips: DataFrame,
    pay_codes: DataFrame,
    rate: Decimal | str | float,
    treatment: str,
    scope: tuple[str, ...] = (),
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """OTE lines scaled by their mapping count, with period and priced amount.

    ``extra`` names further columns carried through (for example ``pay_code``).
    """
    require_columns(payslips, "payslips")
    codes = ote_multiplicity(pay_codes, treatment, scope)
    lines = payslips.select(*scope, "employee_code", "code", "amount", "end")
    joined = lines.join(codes, _code_match(lines, codes, scope), "inner")
    for c in scope:
        joined = joined.drop(codes[c])
    amount = F.col("amount") * F.col("ote_mappings")
    return _parse_once(joined, periods.parse_period_end("end"), _OTE_END_FAILURE, "ote_mappings").select(
        *scope,
        *extra,
        "ote_mappings",
        "employee_code",
        periods.calendar_year(_PARSED).alias("year"),
        periods.calendar_quarter(_PARSED).alias("quarter"),
        amount.alias("amount"),
        (amount * money.rate_literal(rate)).alias("super_payable"),
    )


def sum_of_employees(rows: DataFrame, key: list[str], sums: dict[str, Column]) -> DataFrame:
    """``sums`` per ``key`` without the groups that have no employee.

    Those rows are summed and only then left out, by a condition on their
    count: Spark can't move it below the sum, so their dates are checked too.
    """
    found = rows.groupBy(*key).agg(*(c.alias(n) for n, c in sums.items()), F.count(F.lit(1)).alias("_rows"))
    return found.where(
        F.when(F.col("employee_code").isNull(), -F.col("_rows")).otherwise(F.col("_rows")) > 0
    ).drop("_rows")


def sum_payable(
    payslips: DataFrame,
    pay_codes: DataFrame,
    rate: Decimal | str | float = money.DEFAULT_RATE,
    treatment: str = TREATMENT_COLUMN,
    scope: tuple[str, ...] = (),
) -> DataFrame:
    """Exact sums of OTE ``amount`` and ``super_payable`` per employee, year and quarter.

    Lines without an employee are left out, but their dates are checked.
    """
    places = money.places(payslips, "amount")
    lines = earned_lines(payslips, pay_codes, rate, treatment, scope)
    return sum_of_employees(lines, [*scope, *KEY], {
        "amount": money.sum_or_zero("amount").cast(f"decimal(38,{places})"),
        "super_payable": money.sum_or_zero("super_payable").cast(f"decimal(38,{places + 4})"),
    })


def sum_disbursed(
    disbursements: DataFrame,
    grace_days: int = periods.GRACE_DAYS,
    scope: tuple[str, ...] = (),
) -> DataFrame:
    """Exact sum of ``sgc_amount`` per employee and payment-window year and quarter.

    Payments without an employee are left out, but their times are checked.
    """
    require_columns(disbursements, "disbursements")
    tagged = tag_payment_period(
        disbursements.select(*scope, "employee_code", "payment_made", "sgc_amount"), grace_days
    )
    total = f"decimal(38,{money.places(disbursements, 'sgc_amount')})"
    return sum_of_employees(tagged, [*scope, *KEY], {"sgc_amount": money.sum_or_zero("sgc_amount").cast(total)})


def rename_payable_totals(summed: DataFrame) -> DataFrame:
    """Name the payable sums ``total_ote`` and ``total_super_payable``."""
    return summed.withColumnsRenamed(
        {"amount": "total_ote", "super_payable": "total_super_payable"}
    )


def rename_disbursed_totals(summed: DataFrame) -> DataFrame:
    """Name the disbursed sum ``total_disbursed``."""
    return summed.withColumnRenamed("sgc_amount", "total_disbursed")


def quarterly_payable(
    payslips: DataFrame,
    pay_codes: DataFrame,
    rate: Decimal | str | float = money.DEFAULT_RATE,
    treatment: str = TREATMENT_COLUMN,
    scope: tuple[str, ...] = (),
) -> DataFrame:
    """OTE and contribution owed per employee and calendar quarter, unrounded."""
    return rename_payable_totals(
        sum_payable(payslips, pay_codes, rate, treatment, scope)
    )


def quarterly_disbursed(
    disbursements: DataFrame,
    grace_days: int = periods.GRACE_DAYS,
    scope: tuple[str, ...] = (),
) -> DataFrame:
    """Contribution paid per employee and payment-window quarter, unrounded."""
    return rename_disbursed_totals(
        sum_disbursed(disbursements, grace_days, scope)
    )


# ---------------------------------------------------------------------------
# Reconciliation
# ---------------------------------------------------------------------------


def ledger_full_join(
    payable: DataFrame, disbursed: DataFrame, scope: tuple[str, ...] = ()
) -> DataFrame:
    """Full outer join of owed and paid totals on the reporting key, keys merged.

    Both sides are already hash-partitioned on the key by their
    aggregation, so the sort-merge join adds no shuffle.  Totals of a
    missing side stay null.
    """
    key = [*scope, *KEY]
    return payable.join(disbursed, key, "full").select(
        *key, "total_ote", "total_super_payable", "total_disbursed"
    )


def zero_fill(ledger: DataFrame) -> DataFrame:
    """Replace null totals with 0, keeping their decimal types."""
    return ledger.withColumns(
        {
            c: F.coalesce(F.col(c), F.lit(0)).cast(ledger.schema[c].dataType)
            for c in ("total_ote", "total_super_payable", "total_disbursed")
        }
    )


def variance_column(filled: DataFrame) -> DataFrame:
    """Add ``variance = total_super_payable - total_disbursed``; positive means underpaid."""
    return filled.withColumn(
        "variance",
        money.exact_difference("total_super_payable", "total_disbursed", money.places(filled, "total_super_payable", 8)),
    )


def quarterly_variance(
    payable: DataFrame, disbursed: DataFrame, scope: tuple[str, ...] = ()
) -> DataFrame:
    """Owed against paid per employee and quarter, keeping one-sided periods, unrounded.

    The totals come without rows that have no employee.
    """
    return variance_column(zero_fill(ledger_full_join(payable, disbursed, scope)))


def reconciliation_ledger(
    payslips: DataFrame,
    pay_codes: DataFrame,
    disbursements: DataFrame,
    rate: Decimal | str | float = money.DEFAULT_RATE,
    grace_days: int = periods.GRACE_DAYS,
    treatment: str = TREATMENT_COLUMN,
    scope: tuple[str, ...] = (),
) -> DataFrame:
    """Unrounded owed-against-paid rows per employee and quarter, straight from the inputs.

    Fails at run time if an OTE line's ``end`` or any ``payment_made`` does
    not parse, whatever its employee code.
    """
    payable = quarterly_payable(payslips, pay_codes, rate, treatment, scope=scope)
    disbursed = quarterly_disbursed(disbursements, grace_days, scope=scope)
    return quarterly_variance(payable, disbursed, scope)


def report_columns(df: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """The seven report columns, in report order."""
    return df.select(*scope, *REPORT_COLUMNS)


def round_report(
    df: DataFrame, scale: int = money.REPORT_SCALE, scope: tuple[str, ...] = ()
) -> DataFrame:
    """Round each money column on its own, half to even, from its exact value."""
    return df.select(
        *scope, *KEY, *(money.round_money(c, scale).alias(c) for c in REPORT_COLUMNS[3:])
    )


def report_sort(df: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Sort ascending by employee, year and quarter; the key is unique, so the order is total."""
    return df.orderBy(*scope, *KEY)


def finish_report(
    variance: DataFrame,
    scale: int = money.REPORT_SCALE,
    sort: bool = True,
    scope: tuple[str, ...] = (),
) -> DataFrame:
    """Select, round and sort the reconciliation into the final report."""
    rounded = round_report(report_columns(variance, scope), scale, scope)
    return report_sort(rounded, scope) if sort else rounded


def reconcile(
    payslips: DataFrame,
    pay_codes: DataFrame,
    disbursements: DataFrame,
    rate: Decimal | str | float = money.DEFAULT_RATE,
    grace_days: int = periods.GRACE_DAYS,
    treatment: str = TREATMENT_COLUMN,
    sort: bool = True,
    scope: tuple[str, ...] = (),
) -> DataFrame:
    """The reconciliation report: per employee and quarter, OTE, owed, paid and variance.

    Lazy: nothing runs until an action.  Pass ``sort=False`` when the
    caller writes partitioned output and sorts within partitions itself.
    ``scope`` names columns, such as a workbook path, that split the
    reconciliation into independent ones reported side by side.
    """
    ledger = reconciliation_ledger(
        payslips, pay_codes, disbursements, rate, grace_days, treatment, scope
    )
    return finish_report(ledger, sort=sort, scope=scope)
