"""Alerts for unpaid quarters: from the tables at once, and file by file with a stop in between."""

import uuid
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from quarterwise.plans import reference_sql, streams
from quarterwise.sinks import tables as table_sink
from quarterwise.streaming import alerts
from tests.helpers import assert_same_rows, duck, rows_of


def test_alerts_equal_the_tables(spark, small_dir):
    expected = Counter(tuple(r) for r in duck(small_dir).sql(reference_sql.UNPAID_QUARTERS_SQL).fetchall())
    assert expected
    assert_same_rows(rows_of(streams.unpaid_quarter_alerts(spark, small_dir)), expected)


def test_alerts_come_when_a_window_closes_and_go_with_a_late_payment(spark, scratch_dir, monkeypatch, request):
    table = f"quarterwise_test_{uuid.uuid4().hex[:8]}"
    codes = spark.createDataFrame([("A", "OTE")], "pay_code string, ote_treament string")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")  # of the state kept between runs
    request.addfinalizer(lambda: spark.conf.set("spark.sql.shuffle.partitions", parts))
    lines, paid = f"{scratch_dir}/lines", f"{scratch_dir}/paid"

    def arrive(new_lines, new_paid):
        spark.createDataFrame([(e, "A", Decimal(100), end, 1) for e, end in new_lines], alerts.totals.PAYSLIP_SCHEMA).write.mode("append").parquet(lines)
        rows = [(e, f"{day}T23:59:59", Decimal(amount), None) for e, day, amount in new_paid]
        spark.createDataFrame(rows, alerts.totals.DISBURSEMENT_SCHEMA).write.mode("append").parquet(paid)

    def run():
        alerts.alert_unpaid_quarters(spark, lines, codes, paid, table, f"{scratch_dir}/checkpoint").awaitTermination()
        spark.catalog.refreshTable(table)  # the stream writes in a session of its own
        return sorted((r["employee_code"], r["year"], r["quarter"], r["closed_on"]) for r in spark.table(table).collect())

    first, second = (1, 2023, "Q4", date(2024, 1, 28)), (2, 2024, "Q1", date(2024, 4, 28))
    arrive([(1, "2023-12-31"), (2, "2024-01-31")], [(3, "2024-01-28", 5)])
    assert run() == []
    arrive([], [(None, "2024-01-29", 5)])
    # Stopped after the ledger is written and before the alerts are.
    with monkeypatch.context() as stopped:
        stopped.setattr(alerts, "unpaid_quarters", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            run()
    assert run() == [first]
    arrive([], [(None, "2024-04-29", 5)])
    assert run() == [first, second]
    arrive([], [(1, "2024-01-02", 1)])
    assert run() == [second]
    assert table_sink.years_of(spark.table(table)) == {2024}
