"""Every query that SQL can state, compared row for row with its DuckDB statement."""

from __future__ import annotations

from collections import Counter

import pytest

from quarterwise.plans import reference_sql as sql
from quarterwise.plans import reports
from tests.helpers import assert_same_rows, duck, rows_of

CASES = {
    "reconciliation": (reports.reconciliation_from_tables, sql.RECONCILIATION_SQL),
    "reconciliation_at_default_rate": (reports.reconciliation_at_rate, sql.RECONCILIATION_SQL),
    "sum_payable": (reports.sum_payable, sql.SUM_PAYABLE_SQL),
    "sum_disbursed": (reports.sum_disbursed, sql.SUM_DISBURSED_SQL),
    "quarterly_payable": (reports.quarterly_payable, sql.QUARTERLY_PAYABLE_SQL),
    "quarterly_disbursed": (reports.quarterly_disbursed, sql.QUARTERLY_DISBURSED_SQL),
    "owed_and_paid": (reports.ledger_full_join, sql.OWED_AND_PAID_SQL),
    "renamed_totals": (reports.rename_totals, sql.OWED_AND_PAID_SQL),
    "zero_fill": (reports.zero_fill, sql.ZERO_FILLED_SQL),
    "variance_column": (reports.variance_column, sql.VARIANCE_COLUMN_SQL),
    "quarterly_variance": (reports.quarterly_variance, sql.QUARTERLY_VARIANCE_SQL),
    "report_columns": (reports.report_columns, sql.QUARTERLY_VARIANCE_SQL),
    "finish_report": (reports.finish_report, sql.RECONCILIATION_SQL),
    "report_positions": (reports.report_sort, sql.REPORT_POSITIONS_SQL),
    "underpaid": (reports.underpaid_quarters, sql.UNDERPAID_QUARTERS_SQL),
    "overpaid": (reports.overpaid_quarters, sql.OVERPAID_QUARTERS_SQL),
    "employee_totals": (reports.employee_variance_totals, sql.EMPLOYEE_VARIANCE_TOTALS_SQL),
    "quarter_summary": (reports.quarter_summary, sql.QUARTER_SUMMARY_SQL),
    "top_shortfalls": (reports.top_shortfalls, sql.TOP_SHORTFALLS_SQL),
    "running_variance": (reports.running_variance, sql.RUNNING_VARIANCE_SQL),
    "late_payment_suspects": (reports.late_payment_suspects, sql.LATE_PAYMENT_SUSPECTS_SQL),
    "employees_never_paid": (reports.employees_never_paid, sql.EMPLOYEES_NEVER_PAID_SQL),
    "payable_by_pay_code": (reports.payable_by_pay_code, sql.PAYABLE_BY_PAY_CODE_SQL),
    "ote_filter": (reports.ote_filter, sql.OTE_FILTER_SQL),
    "super_payable": (reports.super_payable, sql.SUPER_PAYABLE_SQL),
    "tag_earning_period": (reports.tag_earning_period, sql.TAG_EARNING_PERIOD_SQL),
    "tag_payment_period": (reports.tag_payment_period, sql.TAG_PAYMENT_PERIOD_SQL),
    "paycode_join": (reports.paycode_join, sql.PAYCODE_JOIN_SQL),
    "payable_lines": (reports.payable_lines, sql.PAYABLE_LINES_SQL),
    "round_money": (reports.round_money, sql.ROUND_MONEY_SQL),
    "parse_period_end": (reports.parse_period_end, sql.PARSE_PERIOD_END_SQL),
    "calendar_quarter": (reports.calendar_quarter, sql.CALENDAR_QUARTER_SQL),
    "calendar_year": (reports.calendar_year, sql.CALENDAR_YEAR_SQL),
    "parse_payment_time": (reports.parse_payment_time, sql.PARSE_PAYMENT_TIME_SQL),
    "payment_day": (reports.payment_day, sql.PAYMENT_DAY_SQL),
    "payment_quarter": (reports.payment_quarter, sql.PAYMENT_QUARTER_SQL),
    "payment_year": (reports.payment_year, sql.PAYMENT_YEAR_SQL),
    "payment_window_bounds": (reports.payment_window_bounds, sql.PAYMENT_WINDOW_BOUNDS_SQL),
    "in_payment_window": (reports.in_payment_window, sql.IN_PAYMENT_WINDOW_SQL),
    "grace_period_payments": (reports.grace_period_payments, sql.GRACE_PERIOD_PAYMENTS_SQL),
    "unknown_pay_codes": (reports.unknown_pay_code_lines, sql.UNKNOWN_PAY_CODE_LINES_SQL),
    "duplicate_pay_codes": (reports.duplicate_pay_codes, sql.DUPLICATE_PAY_CODES_SQL),
    "dropped_null_employee": (reports.dropped_null_employee, sql.DROPPED_NULL_EMPLOYEE_SQL),
    "repeated_payslip_lines": (reports.repeated_payslip_lines, sql.REPEATED_PAYSLIP_LINES_SQL),
    "repeated_disbursements": (reports.repeated_disbursements, sql.REPEATED_DISBURSEMENTS_SQL),
    "treatment_breakdown": (reports.treatment_breakdown, sql.TREATMENT_BREAKDOWN_SQL),
    "input_validation": (reports.input_validation, sql.INPUT_VALIDATION_SQL),
    "payment_allocation": (reports.payment_allocation, sql.PAYMENT_ALLOCATION_SQL),
    "late_interest": (reports.late_payment_interest, sql.LATE_PAYMENT_INTEREST_SQL),
    "unusual_amounts": (reports.unusual_amounts, sql.UNUSUAL_AMOUNTS_SQL),
    "double_payments": (reports.probable_double_payments, sql.PROBABLE_DOUBLE_PAYMENTS_SQL),
    "pay_breaks": (reports.pay_breaks, sql.PAY_BREAKS_SQL),
    "report_totals": (reports.reconciliation_totals, sql.REPORT_TOTALS_SQL),
}


# Queries that read no period of an OTE line or a payment, or read them leniently;
# all others must fail when an OTE line's end or a payment time does not parse.
LENIENT = {
    "ote_filter", "super_payable", "tag_earning_period", "paycode_join", "round_money",
    "parse_period_end", "calendar_quarter", "calendar_year", "parse_payment_time",
    "payment_day", "payment_quarter", "payment_year", "payment_window_bounds",
    "in_payment_window", "grace_period_payments", "unknown_pay_codes", "duplicate_pay_codes",
    "repeated_payslip_lines", "repeated_disbursements", "treatment_breakdown",
    "input_validation", "dropped_null_employee", "unusual_amounts",
}


PAYSLIPS_ONLY = {
    "sum_payable", "quarterly_payable", "payable_lines", "payable_by_pay_code",
    "employees_never_paid", "dropped_null_employee", "pay_breaks",
}
PAYMENTS_ONLY = {"sum_disbursed", "quarterly_disbursed", "tag_payment_period", "double_payments"}


def _blocked(con, name: str) -> bool:
    sources = {"payslips", "disbursements"}
    if name in PAYSLIPS_ONLY:
        sources = {"payslips"}
    elif name in PAYMENTS_ONLY:
        sources = {"disbursements"}
    if name == "dropped_null_employee":
        # Only lines without an employee are read.
        extra = "AND employee_code IS NULL"
    else:
        extra = ""
    found = con.execute(
        f"SELECT DISTINCT source FROM ({sql.INPUT_VALIDATION_SQL}) WHERE blocking {extra}"
    ).fetchall()
    return any(r[0] in sources for r in found)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_dir, name, folder):
    base = f"{data_dir}/{folder}"
    query, statement = CASES[name]
    con = duck(base)
    if name not in LENIENT and _blocked(con, name):
        with pytest.raises(Exception, match="does not parse|is not YYYY"):
            query(spark, base).collect()
        return
    expected = Counter(tuple(r) for r in con.sql(statement).fetchall())
    assert_same_rows(rows_of(query(spark, base)), expected)


def test_report_is_sorted_by_key(spark, small_dir):
    rows = reports.reconciliation_from_tables(spark, small_dir).collect()
    keys = [(r.employee_code, r.year, r.quarter) for r in rows]
    assert keys == sorted(keys)
    assert len(set(keys)) == len(keys)
