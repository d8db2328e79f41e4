"""Named reports over a folder of payroll tables.

Each function takes a ``SparkSession`` and the folder holding
``payslips.parquet``, ``pay_codes.parquet`` and ``disbursements.parquet``
and returns a lazy DataFrame; nothing runs until the caller acts on it,
except where a docstring says a report is checkpointed.
They are thin compositions of the operators, so the whole report is one
Catalyst plan: pay-code mappings are broadcast behind a size check, both
fact tables aggregate map-side before their shuffle on the reporting key,
and the full join reuses that partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterwise.functions import money, periods
from quarterwise.operators import analytics, audits, codes, followup, payments, spans
from quarterwise.operators import reconcile as rc
from quarterwise.sources.tables import TREATMENT_COLUMN, load_payroll


def _tables(spark: SparkSession, base_dir: str):
    return load_payroll(spark, base_dir)


# ---------------------------------------------------------------------------
# The report and its stages
# ---------------------------------------------------------------------------


def reconciliation_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reconciliation report: per employee and quarter, OTE, owed at 9.5%, paid, shortfall."""
    t = _tables(spark, base_dir)
    return rc.reconcile(t.payslips, t.pay_codes, t.disbursements)


def _unsorted_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return rc.reconcile(t.payslips, t.pay_codes, t.disbursements, sort=False)


def reconciliation_at_rate(
    spark: SparkSession, base_dir: str, rate: Decimal | str | float = money.DEFAULT_RATE
) -> DataFrame:
    """The reconciliation report with the contribution rate as a parameter."""
    t = _tables(spark, base_dir)
    return rc.reconcile(t.payslips, t.pay_codes, t.disbursements, rate=rate)


def quarterly_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owed against paid per employee and quarter, unrounded, one-sided periods kept."""
    t = _tables(spark, base_dir)
    return rc.reconciliation_ledger(t.payslips, t.pay_codes, t.disbursements)


def finish_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger selected, rounded half to even and sorted into the seven-column report."""
    return rc.finish_report(quarterly_variance(spark, base_dir))


def report_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger's seven report columns in order, unrounded."""
    return rc.report_columns(quarterly_variance(spark, base_dir))


def report_sort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every report row with its 1-based position in key order.

    This runs the report at call time and stores it once in the session's
    shared checkpoint folder.
    """
    return analytics.report_positions(rc.finish_report(quarterly_variance(spark, base_dir), sort=False))


def quarterly_payable(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total OTE and contribution owed per employee and calendar quarter."""
    t = _tables(spark, base_dir)
    return rc.quarterly_payable(t.payslips, t.pay_codes)


def quarterly_disbursed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total contribution paid per employee and payment-window quarter."""
    t = _tables(spark, base_dir)
    return rc.quarterly_disbursed(t.disbursements)


def sum_payable(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact sums of OTE amount and contribution owed per reporting key."""
    t = _tables(spark, base_dir)
    return rc.sum_payable(t.payslips, t.pay_codes)


def sum_disbursed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact sum of payments per reporting key."""
    t = _tables(spark, base_dir)
    return rc.sum_disbursed(t.disbursements)


def _owed_and_paid(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return rc.ledger_full_join(
        rc.quarterly_payable(t.payslips, t.pay_codes), rc.quarterly_disbursed(t.disbursements)
    )


def rename_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owed and paid totals side by side per key, named ``total_*``; missing sides null."""
    return _owed_and_paid(spark, base_dir)


def ledger_full_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full outer join of owed and paid quarterly totals with merged keys."""
    return _owed_and_paid(spark, base_dir)


def zero_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The owed-paid join with missing totals replaced by zero."""
    return rc.zero_fill(_owed_and_paid(spark, base_dir))


def variance_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owed minus paid per key, exact; positive means underpaid."""
    return rc.variance_column(rc.zero_fill(_owed_and_paid(spark, base_dir))).select(
        *rc.KEY, "variance"
    )


# ---------------------------------------------------------------------------
# Line-level steps
# ---------------------------------------------------------------------------


def ote_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pay-code mappings whose treatment is exactly 'OTE'."""
    return rc.ote_filter(_tables(spark, base_dir).pay_codes)


def super_payable(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payslip line priced at 9.5%, unrounded."""
    return rc.super_payable(_tables(spark, base_dir).payslips)


def tag_earning_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payslip line with the calendar year and quarter of its period end."""
    return rc.tag_earning_period(_tables(spark, base_dir).payslips)


def tag_payment_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payment with the year and quarter of the payment window it falls in."""
    return rc.tag_payment_period(_tables(spark, base_dir).disbursements)


def paycode_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each payslip line paired with every mapping of exactly its code."""
    t = _tables(spark, base_dir)
    return rc.paycode_join(t.payslips, t.pay_codes)


def payable_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """OTE payslip lines with contribution owed and earning period per line."""
    t = _tables(spark, base_dir)
    return rc.payable_lines(t.payslips, t.pay_codes)


def round_money(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's contribution owed, exact and rounded half to even to the cent."""
    p = _tables(spark, base_dir).payslips.where(F.col("amount").isNotNull())
    owed = money.priced("amount").cast(money.PRICED_TYPE)
    return p.select(
        "employee_code", "amount", owed.alias("super_payable"),
        money.round_money(owed).alias("rounded"),
    )


# ---------------------------------------------------------------------------
# Period functions over the distinct date texts
# ---------------------------------------------------------------------------


def _period_ends(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tables(spark, base_dir).payslips.select("end").distinct()


def _valid_period_ends(spark: SparkSession, base_dir: str) -> DataFrame:
    return _period_ends(spark, base_dir).where(periods.period_end_is_valid("end"))


def _payment_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tables(spark, base_dir).disbursements.select("payment_made").distinct()


def _valid_payment_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return _payment_times(spark, base_dir).where(periods.payment_time_is_valid("payment_made"))


def parse_period_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct period end text with its date and whether it is a real Y-M-D date."""
    return _period_ends(spark, base_dir).select(
        "end",
        periods.parse_period_end("end").alias("end_date"),
        periods.period_end_is_valid("end").alias("valid"),
    )


def parse_payment_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct payment text with its wall-clock time and whether it is valid."""
    return _payment_times(spark, base_dir).select(
        "payment_made",
        periods.parse_payment_time("payment_made").alias("paid_at"),
        periods.payment_time_is_valid("payment_made").alias("valid"),
    )


def calendar_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid period end text with its calendar quarter label."""
    return _valid_period_ends(spark, base_dir).select(
        "end", periods.calendar_quarter(periods.parse_period_end("end")).alias("quarter")
    )


def calendar_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid period end text with its calendar year."""
    return _valid_period_ends(spark, base_dir).select(
        "end", periods.calendar_year(periods.parse_period_end("end")).alias("year")
    )


def payment_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid payment text with its calendar day as written."""
    return _valid_payment_times(spark, base_dir).select(
        "payment_made", periods.payment_day("payment_made").alias("payment_day")
    )


def payment_window_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid payment text with the first and last day of its payment window."""
    day = periods.payment_day("payment_made")
    return _valid_payment_times(spark, base_dir).select(
        "payment_made",
        periods.payment_window_start(day).alias("window_start"),
        periods.payment_window_end(day).alias("window_end"),
    )


def payment_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid payment text with the quarter its payment window counts towards."""
    return _valid_payment_times(spark, base_dir).select(
        "payment_made", periods.payment_quarter(periods.payment_day("payment_made")).alias("quarter")
    )


def payment_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid payment text with the year its payment window opens in."""
    return _valid_payment_times(spark, base_dir).select(
        "payment_made", periods.payment_year(periods.payment_day("payment_made")).alias("year")
    )


def in_payment_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid payment text tested against the four quarters' payment windows."""
    day = periods.payment_day("payment_made")
    tests = F.array(
        *(
            F.struct(F.lit(f"Q{q}").alias("quarter"), periods.in_payment_window(day, q).alias("in_window"))
            for q in (1, 2, 3, 4)
        )
    )
    return _valid_payment_times(spark, base_dir).select(
        "payment_made", F.inline(tests)
    )


def grace_period_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments made in the first 28 days of a quarter, which count towards the quarter before.

    Payment times that do not parse are not listed here; ``input_validation`` lists them.
    """
    d = _tables(spark, base_dir).disbursements
    day = periods.payment_day("payment_made")
    tagged = rc.tag_payment_period(d, strict=False).withColumns(
        {
            "calendar_year": periods.calendar_year(day),
            "calendar_quarter": periods.calendar_quarter(day),
        }
    )
    return tagged.where(F.col("calendar_quarter") != F.col("quarter")).select(
        "employee_code", "payment_made", "sgc_amount", "payment_ref",
        "calendar_year", "calendar_quarter", "year", "quarter",
    )


# ---------------------------------------------------------------------------
# Audits
# ---------------------------------------------------------------------------


def unknown_pay_code_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per code, the payslip lines left out because no mapping has their exact code."""
    t = _tables(spark, base_dir)
    return audits.unknown_pay_code_lines(t.payslips, t.pay_codes)


def duplicate_pay_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pay codes mapped more than once."""
    return audits.duplicate_pay_codes(_tables(spark, base_dir).pay_codes)


def dropped_null_employee(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and money left out because the employee code is missing."""
    t = _tables(spark, base_dir)
    return audits.dropped_null_employee(t.payslips, t.pay_codes, t.disbursements)


def repeated_payslip_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payslip lines present more than once with every column equal."""
    return audits.repeated_rows(_tables(spark, base_dir).payslips)


def repeated_disbursements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments present more than once with every column equal."""
    return audits.repeated_rows(_tables(spark, base_dir).disbursements)


def treatment_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pay per stored treatment text, variants that do not count as OTE included."""
    t = _tables(spark, base_dir)
    return audits.treatment_breakdown(t.payslips, t.pay_codes)


def unusual_amounts(spark: SparkSession, base_dir: str, times: int = audits.UNUSUAL_TIMES) -> DataFrame:
    """Payslip lines far above the usual amount of their code; usual amounts are checkpointed."""
    t = _tables(spark, base_dir)
    return audits.unusual_amounts(t.payslips, t.pay_codes, times)


def input_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payslip line or payment whose date text would not parse, and whether it blocks."""
    t = _tables(spark, base_dir)
    return audits.invalid_dates(t.payslips, t.pay_codes, t.disbursements)


# ---------------------------------------------------------------------------
# Views of the report
# ---------------------------------------------------------------------------


def underpaid_quarters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report rows where contribution paid fell short of contribution owed."""
    return analytics.underpaid_quarters(_unsorted_report(spark, base_dir))


def overpaid_quarters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report rows where more was paid than owed."""
    return analytics.overpaid_quarters(_unsorted_report(spark, base_dir))


def employee_variance_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per employee over all periods: owed, paid, net difference and underpaid quarters."""
    return analytics.employee_variance_totals(quarterly_variance(spark, base_dir))


def quarter_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year and quarter across employees: totals, shortfall and underpaid employees."""
    return analytics.quarter_summary(quarterly_variance(spark, base_dir))


def top_shortfalls(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` employee quarters with the largest shortfall."""
    t = _tables(spark, base_dir)
    report = rc.reconcile(t.payslips, t.pay_codes, t.disbursements, sort=False)
    return analytics.top_shortfalls(report, n)


def running_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per employee, the running total of shortfall over reported quarters."""
    return analytics.running_variance(quarterly_variance(spark, base_dir))


def late_payment_suspects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shortfalls followed by an excess in the employee's next quarter."""
    t = _tables(spark, base_dir)
    report = rc.reconcile(t.payslips, t.pay_codes, t.disbursements, sort=False)
    return analytics.late_payment_suspects(report)


def employees_never_paid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees with contribution owed and no payment row at all."""
    t = _tables(spark, base_dir)
    return analytics.employees_never_paid(
        rc.quarterly_payable(t.payslips, t.pay_codes), t.disbursements
    )


def payable_by_pay_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """OTE and contribution owed per pay code and calendar quarter."""
    t = _tables(spark, base_dir)
    earned = rc.earned_lines(
        t.payslips, t.pay_codes, money.DEFAULT_RATE, TREATMENT_COLUMN, extra=("pay_code",)
    )
    return analytics.payable_by_pay_code(earned)


def variance_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of the reported variance."""
    t = _tables(spark, base_dir)
    report = rc.reconcile(t.payslips, t.pay_codes, t.disbursements, sort=False)
    return analytics.variance_quantiles(report)


def distinct_employees_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct employees with OTE per year and quarter."""
    t = _tables(spark, base_dir)
    earned = rc.earned_lines(t.payslips, t.pay_codes, money.DEFAULT_RATE, TREATMENT_COLUMN)
    return analytics.distinct_employees_approx(earned)


def payment_days_late(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many days after the end of its quarter each payment made in the grace days came."""
    return followup.payment_days_late(_tables(spark, base_dir).disbursements)


def miscoded_earnings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earnings the report misses only for the case or blanks of a pay code or treatment."""
    t = _tables(spark, base_dir)
    return followup.miscoded_earnings(t.payslips, t.pay_codes)


def contribution_rate_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report with the contribution rate that was in force in each quarter."""
    t = _tables(spark, base_dir)
    rates = spark.read.parquet(f"{base_dir.rstrip('/')}/contribution_rates.parquet")
    return followup.reconcile_by_schedule(t.payslips, t.pay_codes, t.disbursements, rates)


def quarter_settlement(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each quarter's contribution was finally paid in full, and how many days overdue."""
    t = _tables(spark, base_dir)
    return followup.quarter_settlement(t.payslips, t.pay_codes, t.disbursements)


def payment_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each payment settled which quarter's contribution, and what is left over on either side."""
    t = _tables(spark, base_dir)
    return payments.payment_allocation(t.payslips, t.pay_codes, t.disbursements)


def late_payment_interest(
    spark: SparkSession, base_dir: str, rate: Decimal | str | float = payments.INTEREST_RATE
) -> DataFrame:
    """What contributions paid late or still owed cost in interest, per employee and quarter."""
    t = _tables(spark, base_dir)
    return payments.late_payment_interest(t.payslips, t.pay_codes, t.disbursements, rate)


def probable_double_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments of the same employee and amount as one in the week before, under another reference."""
    return payments.probable_double_payments(_tables(spark, base_dir).disbursements)


def pay_code_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pay codes that a payslip code without a mapping was probably meant to be."""
    t = _tables(spark, base_dir)
    return codes.pay_code_suggestions(t.payslips, t.pay_codes)


def pay_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each employee's unbroken runs of paid quarters and the gaps between them."""
    return spans.pay_breaks(quarterly_payable(spark, base_dir))


def reconciliation_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report's totals by employee, by quarter, by year and overall."""
    return spans.report_totals(quarterly_variance(spark, base_dir))
