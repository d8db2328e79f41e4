"""Worked examples: a payroll of edge cases, end to end, and the boundaries of quarters."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarterwise.functions import periods
from quarterwise.operators import analytics
from quarterwise.operators import reconcile as rc

D = Decimal

@pytest.mark.parametrize(
    "quarter, ends, payments",
    [
        ("Q1", ["02-11", "03-31"], ["01-29", "03-02", "04-28"]),
        ("Q2", ["04-01", "06-30"], ["04-29", "06-14", "07-28"]),
        ("Q3", ["07-01", "09-30"], ["07-29", "09-05", "10-28"]),
        ("Q4", ["10-01", "12-31"], ["10-29", "12-24", "01-21", "01-28"]),
    ],
)
def test_quarter_boundaries(spark, quarter, ends, payments):
    df = spark.createDataFrame(
        [(f"2023-{e}", f"2023-{p}T00:00:00") for e in ends for p in payments], "end string, paid string"
    )
    day = periods.payment_day("paid")
    got = df.select(
        periods.calendar_quarter(periods.parse_period_end("end")).alias("earned"),
        periods.payment_quarter(day).alias("paid_q"),
        periods.payment_year(day).alias("paid_y"),
        F.col("paid"),
    ).collect()
    assert {r.earned for r in got} == {quarter}
    assert {r.paid_q for r in got} == {quarter}
    for r in got:
        assert r.paid_y == (2022 if r.paid.startswith("2023-01-2") and quarter == "Q4" else 2023)


# Made-up edge cases: the comment on each row says which rule it exercises.
EDGE_LINES = [
    (1, "C1", D(400), "2023-10-01"),     # two lines in one group
    (1, "C1", D(600), "2023-12-31"),
    (2, "C1", D(1000), "2023-12-31"),    # paid one second late
    (3, "DUP", D(100), "2023-03-31"),    # code mapped twice
    (4, "ZZ", D(100), "2023-03-31"),     # unknown code
    (4, "LOW", D(100), "2023-03-31"),    # treatment in the wrong case
    (4, "C2", D(100), "bad"),            # not OTE, so its date is not read
    (5, None, D(100), "2023-03-31"),     # null code matches the null pay code
    (None, "C1", D(100), "2023-03-31"),  # no employee
    (6, "C1", None, "2023-03-31"),       # null amount sums to 0
    (7, "C1", D(-200), "2024-2-29"),     # negative; unpadded leap day
    (8, "C1", D(3), "2023-03-31"),       # 0.285 rounds to even
    (10, "C1", D(1), "2023-03-31"),      # rounded last; sorts after 8
]
EDGE_CODES = [("C1", "OTE"), ("C2", "Not OTE"), ("LOW", "ote"), ("DUP", "OTE"), ("DUP", "OTE"), (None, "OTE")]
EDGE_PAYMENTS = [
    (1, "2023-10-29T00:00:00", D(45)),   # first second of the Q4 window
    (1, "2024-01-28T23:59:59", D(50)),   # its last second, in the next year
    (2, "2024-01-29T00:00:00", D(95)),   # one second late
    (10, "2023-04-28T12:00:00", D("0.01")),  # variance 0.085 before rounding
    (None, "2023-04-28T12:00:00", D(5)),     # no employee
]


def _tables(spark, lines, payments, employee="bigint"):
    return (
        spark.createDataFrame(lines, f"employee_code {employee}, code string, amount decimal(18,4), `end` string"),
        spark.createDataFrame(EDGE_CODES, "pay_code string, ote_treament string"),
        spark.createDataFrame(payments, f"employee_code {employee}, payment_made string, sgc_amount decimal(18,4)"),
    )


def test_edge_cases_report_in_order(spark):
    report = rc.reconcile(*_tables(spark, EDGE_LINES, EDGE_PAYMENTS))
    assert [tuple(r) for r in report.collect()] == [
        (1, 2023, "Q4", D("1000.00"), D("95.00"), D("95.00"), D("0.00")),
        (2, 2023, "Q4", D("1000.00"), D("95.00"), D("0.00"), D("95.00")),
        (2, 2024, "Q1", D("0.00"), D("0.00"), D("95.00"), D("-95.00")),
        (3, 2023, "Q1", D("200.00"), D("19.00"), D("0.00"), D("19.00")),
        (5, 2023, "Q1", D("100.00"), D("9.50"), D("0.00"), D("9.50")),
        (6, 2023, "Q1", D("0.00"), D("0.00"), D("0.00"), D("0.00")),
        (7, 2024, "Q1", D("-200.00"), D("-19.00"), D("0.00"), D("-19.00")),
        (8, 2023, "Q1", D("3.00"), D("0.28"), D("0.00"), D("0.28")),
        (10, 2023, "Q1", D("1.00"), D("0.10"), D("0.01"), D("0.08")),
    ]


def test_text_employee_codes(spark):
    """Codes of letters and digits pass through every step, and the report is numbered in their order as text."""
    def renamed(rows):
        return [(e if e is None else f"E{e}", *rest) for e, *rest in rows]

    report = rc.reconcile(*_tables(spark, renamed(EDGE_LINES), renamed(EDGE_PAYMENTS), "string"), sort=False)
    placed = sorted(tuple(r)[:4] for r in analytics.report_positions(report).collect())
    assert [(place, code) for place, code, _, _ in placed] == list(
        enumerate(["E1", "E10", "E2", "E2", "E3", "E5", "E6", "E7", "E8"], 1)
    )
