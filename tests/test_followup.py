"""Follow-up queries: each against the report it follows up, and on small built rows."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from quarterwise.functions import money
from quarterwise.operators import followup
from quarterwise.operators import reconcile as rc
from quarterwise.plans import jobs, reports
from quarterwise.sources.tables import load_payroll
from tests.helpers import assert_same_rows, rows_of

D = Decimal


def _tables(spark, lines, codes, paid):
    return (
        spark.createDataFrame(lines, "employee_code long, code string, amount decimal(18,4), end string"),
        spark.createDataFrame(codes, "pay_code string, ote_treament string"),
        spark.createDataFrame(paid, "employee_code long, payment_made string, sgc_amount decimal(18,4), payment_ref string"),
    )


def test_lines_add_up_to_the_report(spark, small_dir):
    lines = jobs.employee_quarter_lines(spark, small_dir)
    sums = lines.groupBy(*rc.KEY).agg(
        *(money.round_money(money.sum_or_zero(c)).alias(c) for c in ("amount", "super_payable", "sgc_amount"))
    )
    assert_same_rows(rows_of(sums), rows_of(reports.reconciliation_from_tables(spark, small_dir).drop("variance")))


def test_schedule_of_one_rate_gives_the_report(spark, small_dir):
    t = load_payroll(spark, small_dir)
    rates = spark.createDataFrame([(date(2020, 2, 1), D("0.095"))], "effective_from date, rate decimal(5,4)")
    found = followup.reconcile_by_schedule(t.payslips, t.pay_codes, t.disbursements, rates)
    assert_same_rows(rows_of(found.drop("rate")), rows_of(reports.reconciliation_from_tables(spark, small_dir)))
    higher = rates.withColumn("rate", F.lit(D("0.1000")))
    changed = followup.reconcile_by_schedule(t.payslips, t.pay_codes, t.disbursements, higher)
    used = {(r["year"], r["quarter"]): r["rate"] for r in changed.collect()}
    assert all(rate == (D("0.1") if key >= (2020, "Q2") else D("0.095")) for key, rate in used.items())


def test_payment_days_late(spark):
    paid = [(1, "2024-01-28T23:59:59", D(1), "a"), (1, "2024-01-29T00:00:00", D(1), "b"), (None, "2024-04-01T00:00:00", None, None)]
    found = followup.payment_days_late(_tables(spark, [], [], paid)[2]).collect()
    assert [(r["year"], r["quarter"], r["days_late"]) for r in found] == [(2023, "Q4", 28), (2024, "Q1", 1)]


def test_miscoded_earnings(spark):
    lines = [(1, code, D(10), "2024-01-31") for code in ("ORD", "ord", " Ord ", "X", "LOW", None)] + [(1, "ord", D(5), "soon")]
    lines, codes, _ = _tables(spark, lines, [("ORD", "OTE"), ("X", "Not OTE"), ("LOW", " ote"), (None, "OTE")], [])
    found = followup.miscoded_earnings(lines, codes)
    assert {tuple(r) for r in found.collect()} == {
        (1, 2024, "Q1", 3, D("30.00"), D("2.85")), (1, None, None, 1, D("5.00"), D("0.48")),
    }


def test_report_changes(spark, small_dir):
    report = reports.reconciliation_from_tables(spark, small_dir)
    assert followup.report_changes(report, report).count() == 0
    first = report.first()
    one = (F.col("employee_code") == first["employee_code"]) & (F.col("year") == first["year"]) & (F.col("quarter") == first["quarter"])
    assert [r["change"] for r in followup.report_changes(report, report.where(~one)).collect()] == ["removed"]
    assert [r["change"] for r in followup.report_changes(report.where(~one), report).collect()] == ["added"]
    moved = report.withColumn("variance", F.when(one, F.col("variance") + 1).otherwise(F.col("variance")).cast("decimal(38,2)"))
    row = followup.report_changes(report, moved).collect()
    assert [(r["change"], r["variance_after"] - r["variance_before"]) for r in row] == [("changed", 1)]


def test_quarters_settle_oldest_first(spark):
    lines = [(1, "A", D(1000), "2024-01-31"), (1, "A", D(1000), "2024-05-31"), (2, "A", D(100), "2024-05-31")]
    paid = [(1, "2024-02-01T00:00:00", D(90), ""), (1, "2024-05-08T10:00:00", D(100), ""), (1, "2024-05-09T10:00:00", D(-50), "")]
    found = followup.quarter_settlement(*_tables(spark, lines, [("A", "OTE")], paid))
    assert {tuple(r) for r in found.collect()} == {
        (1, 2024, "Q1", D("95.00"), date(2024, 5, 8), 10),
        (1, 2024, "Q2", D("190.00"), date(2024, 5, 8), 0),
        (2, 2024, "Q2", D("9.50"), None, None),
    }


def test_a_quarter_is_settled_only_when_paid_to_the_last_place(spark):
    lines, codes = [(1, "A", D("10.0001"), "2024-01-31")], [("A", "OTE")]  # 0.9500095 owed
    short = followup.quarter_settlement(*_tables(spark, lines, codes, [(1, "2024-02-01T00:00:00", D("0.9500"), "a")]))
    assert [r["settled_on"] for r in short.collect()] == [None]
    full = followup.quarter_settlement(*_tables(spark, lines, codes, [(1, "2024-02-01T00:00:00", D("0.9501"), "a")]))
    assert [r["settled_on"] for r in full.collect()] == [date(2024, 2, 1)]
