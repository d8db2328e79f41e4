"""The report against a plain-Python reconciliation, on small tables built here with awkward rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarterwise.operators import reconcile as rc
from tests import brute
from tests.helpers import assert_same_rows, rows_of

PAYSLIPS = "employee_code bigint, code string, amount decimal(18,4), `end` string, payslip_id bigint"
PAY_CODES = "pay_code string, ote_treament string, description string"
DISBURSEMENTS = "employee_code bigint, payment_made string, sgc_amount decimal(18,4), payment_ref string"

D = Decimal

# Made-up payroll rows, each chosen to exercise one rule.
LINES = [
    (1, "ORD", D("1000.00"), "2024-03-31"),     # last day of Q1
    (1, "ORD", D("1000.00"), "2024-03-31"),     # repeated line counts again
    (1, "ORD", D("500.00"), "2024-4-1"),        # one-digit month and day
    (1, "ord", D("999.00"), "2024-03-31"),      # case differs: no mapping
    (1, "ORD ", D("999.00"), "2024-03-31"),     # trailing blank: its mapping is not exactly 'OTE'
    (1, "DUP", D("100.00"), "2024-02-29"),      # leap day; code mapped twice counts twice
    (1, None, D("50.00"), "2024-01-15"),        # null code matches the null pay code
    (2, "ORD", None, "2023-12-31"),             # null amount: a row of zeros
    (None, "ORD", D("700.00"), "2024-01-01"),   # no employee: left out
    (2, "ALLOW", D("300.00"), "not a date"),    # not OTE, so its date is never read
    (2, "ORD", D("333.3350"), "2024-05-05"),    # half-cent tie, rounded half to even
    (4, "NEG", D("-80.0000"), "2024-08-01"),    # negative amounts net off
    (4, "NEG", D("80.0000"), "2024-08-02"),
]
CODES = [
    ("ORD", "OTE"), ("DUP", "OTE"), ("DUP", "OTE"), (None, "OTE"), ("ALLOW", "NON-OTE"),
    ("ord", "ote"), ("ORD ", "OTE "), ("NEG", "OTE"), ("UNUSED", "OTE"),
]
PAYMENTS = [
    (1, "2024-01-28T23:59:59", D("10.00")),     # last second of Q4 2023's window
    (1, "2024-01-29T00:00:00", D("20.00")),     # first second of Q1 2024's window
    (1, "2024-01-29T00:00:00", D("20.00")),     # repeated payment counts again
    (1, "2024-04-28T12:00:00", D("5.00")),      # still Q1 2024
    (3, "2024-07-29T00:00:00", D("7.00")),      # paid with no earnings: negative variance
    (None, "2024-02-01T00:00:00", D("99.00")),  # no employee: left out
    (2, "2024-02-29T10:00:00", None),           # null amount counts 0
    (5, "2023-12-31T23:59:59", D("1.00")),      # New Year's Eve is in Q4's window
]


def _frames(spark, lines, codes, payments):
    return (
        spark.createDataFrame([(*r, i) for i, r in enumerate(lines)], PAYSLIPS),
        spark.createDataFrame([(*r, None) for r in codes], PAY_CODES),
        spark.createDataFrame([(*r, None) for r in payments], DISBURSEMENTS),
    )


def test_report_follows_every_rule(spark):
    report = rc.reconcile(*_frames(spark, LINES, CODES, PAYMENTS))
    assert_same_rows(rows_of(report), Counter(brute.reconcile(LINES, CODES, PAYMENTS)))


def test_report_spot_values(spark):
    rows = {tuple(r[:3]): tuple(r[3:]) for r in rc.reconcile(*_frames(spark, LINES, CODES, PAYMENTS)).collect()}
    # Q1 2024: 2 x 1000 + 2 x 100 (DUP mapped twice) + 50 (null code) = 2250 OTE, 213.75 owed;
    # paid 20 + 20 + 5.
    assert rows[(1, 2024, "Q1")] == (D("2250.00"), D("213.75"), D("45.00"), D("168.75"))
    assert rows[(1, 2023, "Q4")] == (D("0.00"), D("0.00"), D("10.00"), D("-10.00"))
    # 333.3350 rounds to 333.34 (half to even); 0.095 x 333.335 = 31.666825 rounds to 31.67.
    assert rows[(2, 2024, "Q2")] == (D("333.34"), D("31.67"), D("0.00"), D("31.67"))
    assert rows[(2, 2023, "Q4")] == (D("0.00"), D("0.00"), D("0.00"), D("0.00"))
    assert rows[(4, 2024, "Q3")] == (D("0.00"), D("0.00"), D("0.00"), D("0.00"))
    assert rows[(5, 2023, "Q4")] == (D("0.00"), D("0.00"), D("1.00"), D("-1.00"))
    assert all(k[0] is not None for k in rows)


def test_report_schema(spark):
    report = rc.reconcile(*_frames(spark, LINES, CODES, PAYMENTS))
    assert report.dtypes == [
        ("employee_code", "bigint"), ("year", "bigint"), ("quarter", "string"),
        ("total_ote", "decimal(38,2)"), ("total_super_payable", "decimal(38,2)"),
        ("total_disbursed", "decimal(38,2)"), ("variance", "decimal(38,2)"),
    ]


@pytest.mark.parametrize(
    "bad_end", ["2024-02-30", "31/03/2024", "2024-03-31 00:00:00", "", " 2024-03-31", None]
)
def test_unparseable_end_of_an_ote_line_fails(spark, bad_end):
    lines = [*LINES, (9, "ORD", D("1.00"), bad_end)]
    with pytest.raises(Exception, match="does not parse"):
        rc.reconcile(*_frames(spark, lines, CODES, PAYMENTS)).collect()


@pytest.mark.parametrize(
    "bad_time", ["2024-01-01 10:00:00", "2024-01-01T24:00:00", "2024-02-30T00:00:00",
                 "2024-01-01T10:00:00.5", "2024-01-01T10:00:00Z", None]
)
def test_unparseable_payment_time_fails(spark, bad_time):
    payments = [*PAYMENTS, (9, bad_time, D("1.00"))]
    with pytest.raises(Exception, match="is not YYYY"):
        rc.reconcile(*_frames(spark, LINES, CODES, payments)).collect()


def test_rate_is_a_parameter(spark):
    report = rc.reconcile(*_frames(spark, LINES, CODES, PAYMENTS), rate="0.12")
    row = [r for r in report.collect() if (r.employee_code, r.year, r.quarter) == (1, 2024, "Q1")][0]
    assert row.total_super_payable == D("270.00")


# Random small tables, compared with the plain-Python version.
_days = st.dates(min_value=dt.date(2022, 12, 1), max_value=dt.date(2025, 2, 28))
_money = st.one_of(
    st.none(),
    st.decimals(min_value=-1000, max_value=100000, places=4, allow_nan=False, allow_infinity=False),
)
_employee = st.sampled_from([1, 2, 3, None])
_code = st.sampled_from(["A", "B", "a", "C", None])
_line = st.tuples(
    _employee, _code, _money, _days.map(lambda d: f"{d.year}-{d.month}-{d.day}")
)
_payment = st.tuples(
    _employee,
    st.tuples(_days, st.times()).map(lambda t: f"{t[0].isoformat()}T{t[1].strftime('%H:%M:%S')}"),
    _money,
)
_mapping = st.tuples(_code, st.sampled_from(["OTE", "NON-OTE", "ote", None]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    lines=st.lists(_line, max_size=25),
    codes=st.lists(_mapping, max_size=6),
    payments=st.lists(_payment, max_size=15),
)
def test_random_tables_match_plain_python(spark, lines, codes, payments):
    report = rc.reconcile(*_frames(spark, lines, codes, payments))
    assert_same_rows(rows_of(report), Counter(brute.reconcile(lines, codes, payments)))
