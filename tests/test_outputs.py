"""Sinks, stored tables, restarts and streams: each read back equal to the report it was given."""

from __future__ import annotations

import os
import random
import shutil
import uuid
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarterwise.functions import periods
from quarterwise.operators import reconcile as rc
from quarterwise.plans import jobs, reports, streams
from quarterwise.sinks import csv as csv_sink
from quarterwise.sinks import publish
from quarterwise.sinks import tables as table_sink
from quarterwise.sinks import workbook as workbook_sink
from quarterwise.sources.csv import PAYSLIPS_CSV_SCHEMA, file_headers, read_csv_by_header
from quarterwise.sources.tables import MissingColumnsError, load_payroll
from tests.helpers import assert_same_rows, rows_of

PAYSLIPS = "employee_code bigint, code string, amount decimal(18,4), `end` string, payslip_id bigint"

# Made-up text that CSV files commonly mangle.
AWKWARD = [
    (1, "007", Decimal("1.5000"), None, 1),
    (2, "", None, "", 2),
    (3, " padded ", Decimal("-2.0000"), 'say "hi", ok', 3),
    (4, "NA", Decimal("0.0001"), "line one\nline two", 4),
    (None, None, None, "x" * 5000, None),
    (4, "NA", Decimal("0.0001"), "line one\nline two", 4),
]


@pytest.fixture(scope="module")
def small_report(spark, small_dir):
    return rows_of(reports.reconciliation_from_tables(spark, small_dir))


def test_csv_round_trip_keeps_every_value(spark, scratch_dir):
    df = spark.createDataFrame(AWKWARD, PAYSLIPS)
    folder = os.path.join(scratch_dir, "awkward")
    csv_sink.write_csv_folder(df.select("end", "amount", "payslip_id", "code", "employee_code"), folder)
    back = read_csv_by_header(spark, folder, PAYSLIPS_CSV_SCHEMA)
    assert back.dtypes == [("employee_code", "bigint"), ("code", "string"), ("amount", "decimal(18,4)"),
                           ("end", "string"), ("payslip_id", "bigint")]
    assert rows_of(back) == Counter(AWKWARD)


def test_csv_files_of_any_text_read_back_equal(spark, scratch_dir):
    """Many small files, so that each mix of quotes, commas and line breaks decides how its own file is read."""
    rng = random.Random(4)
    texts = [("".join(rng.choice('"",,\n a\u0085\u2028') for _ in range(rng.randint(0, 6))), rng.choice([None, "b", '"'])) for _ in range(600)]
    df = spark.createDataFrame(texts, "a string, b string")
    for columns in (["a", "b"], ["b", "a"]):
        folder = os.path.join(scratch_dir, "".join(columns))
        csv_sink.write_csv_folder(df.select(*columns).repartition(120), folder)
        assert rows_of(read_csv_by_header(spark, folder, (("a", "string"), ("b", "string")))) == Counter(texts)
        assert len({spans for _, spans in file_headers(spark, folder).values()}) == 2


def test_csv_file_without_line_breaks_is_split(spark, scratch_dir):
    rows = [(i, 'say "hi", ok') for i in range(20_000)]
    folder = os.path.join(scratch_dir, "one-file")
    csv_sink.write_csv_folder(spark.createDataFrame(rows, "n long, t string").coalesce(1), folder)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        back = read_csv_by_header(spark, folder, (("n", "bigint"), ("t", "string")))
        assert back.select(F.spark_partition_id()).distinct().count() > 2
        assert rows_of(back) == Counter(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_csv_files_with_different_column_orders_bind_by_name(spark, scratch_dir):
    df = spark.createDataFrame(AWKWARD[:3], PAYSLIPS)
    folder = os.path.join(scratch_dir, "mixed")
    csv_sink.write_csv_folder(df.select("end", "code", "amount", "payslip_id", "employee_code"), f"{folder}/a")
    csv_sink.write_csv_folder(
        df.select("payslip_id", "employee_code", "amount", "code", "end", F.lit("x").alias("notes")), f"{folder}/b"
    )
    back = read_csv_by_header(spark, f"{folder}/*", PAYSLIPS_CSV_SCHEMA)
    assert rows_of(back) == Counter(AWKWARD[:3] * 2)


def test_csv_missing_column_fails_before_reading_values(spark, scratch_dir):
    df = spark.createDataFrame(AWKWARD[:2], PAYSLIPS).drop("amount")
    folder = os.path.join(scratch_dir, "short")
    csv_sink.write_csv_folder(df, folder)
    with pytest.raises(MissingColumnsError, match="amount"):
        read_csv_by_header(spark, folder, PAYSLIPS_CSV_SCHEMA)


def test_report_csv_reads_back_equal(spark, small_dir, scratch_dir, small_report):
    back = jobs.csv_sink_report(spark, small_dir, os.path.join(scratch_dir, "report"))
    assert_same_rows(rows_of(back), small_report)


def test_rerun_publishes_one_whole_report(spark, small_dir, scratch_dir, small_report):
    target = os.path.join(scratch_dir, "restart")

    def stop_while_writing(folder):
        csv_sink.write_csv_folder(spark.range(3), folder)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        publish.publish(spark, target, stop_while_writing)
    assert not os.path.exists(target)
    for _ in range(2):
        assert_same_rows(rows_of(jobs.reconciliation_restartable(spark, small_dir, target)), small_report)
        plain = spark.read.csv(target, header=True)
        assert plain.columns == rc.REPORT_COLUMNS and plain.count() == sum(small_report.values())
    assert [n for n in os.listdir(scratch_dir) if not n.startswith("_")] == ["restart"]
    before = os.listdir(target)
    kept = jobs.reconciliation_restartable(spark, small_dir, target, mode=publish.SKIP)
    assert_same_rows(rows_of(kept), small_report)
    assert os.listdir(target) == before


def test_report_workbooks_read_back_equal_and_split_by_year_and_size(spark, small_dir, scratch_dir, small_report):
    report = reports.reconciliation_from_tables(spark, small_dir)
    folder = os.path.join(scratch_dir, "xlsx")
    written = workbook_sink.write_report_workbooks(report, folder, max_rows=500)
    assert sum(r["rows"] for r in written) == sum(small_report.values())
    assert all(r["rows"] <= 500 for r in written)
    back = jobs.read_report_workbooks(spark, folder)
    assert_same_rows(rows_of(back.drop("file")), small_report)
    # Each file holds one year.
    assert back.groupBy("file").agg(F.countDistinct("year").alias("years")).where("years <> 1").count() == 0


def test_year_table_and_upsert_equal_a_full_run(spark, small_dir, small_report, monkeypatch):
    t = load_payroll(spark, small_dir)
    table = f"quarterwise_test_{uuid.uuid4().hex[:8]}"
    cutoff = F.lit("2023-07-01").cast("date")
    end = periods.parse_period_end("end")
    early_lines = end.isNull() | (end < cutoff)
    day = periods.payment_day("payment_made")
    early_payments = day.isNull() | (day < cutoff)
    first = (t.payslips.where(early_lines), t.pay_codes, t.disbursements.where(early_payments))
    second = (t.payslips.where(~early_lines), t.pay_codes, t.disbursements.where(~early_payments))
    table_sink.upsert(spark, table, "first", *first)
    # Stopped after the ledger is written and before the report is.
    with monkeypatch.context() as stopped:
        stopped.setattr(table_sink, "_rounded", lambda ledger: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table_sink.upsert(spark, table, "second", *second)
    for _ in range(2):
        table_sink.upsert(spark, table, "second", *second)
        assert_same_rows(rows_of(table_sink.read_report_table(spark, table)), small_report)
    parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    assert len(parts) > 1 and all(p.startswith("year=") for p in parts)


def test_a_corrected_batch_moves_its_totals_to_another_year(spark):
    table = f"quarterwise_test_{uuid.uuid4().hex[:8]}"
    codes = spark.createDataFrame([("A", "OTE")], "pay_code string, ote_treament string")
    paid = spark.createDataFrame([], "employee_code long, payment_made string, sgc_amount decimal(18,4)")

    def lines(*ends):
        return spark.createDataFrame([(1, "A", 100, e) for e in ends], "employee_code long, code string, amount int, end string")

    def stored():
        return sorted((r["year"], int(r["total_ote"])) for r in table_sink.read_report_table(spark, table).collect())

    table_sink.upsert(spark, table, "it's b", lines("2022-02-01", "2021-02-01"), codes, paid)
    table_sink.upsert(spark, table, "other", lines("2021-02-01"), codes, paid)
    assert stored() == [(2021, 200), (2022, 100)]
    for _ in range(2):
        table_sink.upsert(spark, table, "it's b", lines("2023-02-01"), codes, paid)
        assert stored() == [(2021, 100), (2023, 100)]


def test_workbook_folders_on_s3_are_named_for_the_writer():
    name = workbook_sink.file_system_uri
    assert name("s3a://bucket/reports") == name("s3n://bucket/reports") == "s3://bucket/reports"
    assert name("hdfs://host/s3a://x") == "hdfs://host/s3a://x"


def test_report_table_by_year(spark, small_dir, small_report):
    back = jobs.report_table_by_year(spark, small_dir)
    assert_same_rows(rows_of(back), small_report)


def test_streamed_report_equals_batch_report(spark, small_dir, small_report):
    assert_same_rows(rows_of(streams.streaming_reconciliation(spark, small_dir)), small_report)


def test_streamed_totals_equal_batch_totals(spark, small_dir):
    t = load_payroll(spark, small_dir)
    payable = rc.quarterly_payable(t.payslips, t.pay_codes).select(*rc.KEY, "total_ote", "total_super_payable")
    disbursed = rc.quarterly_disbursed(t.disbursements).select(*rc.KEY, "total_disbursed")
    assert_same_rows(rows_of(streams.streaming_payable_totals(spark, small_dir)), rows_of(payable))
    assert_same_rows(rows_of(streams.streaming_disbursed_totals(spark, small_dir)), rows_of(disbursed))


def test_variance_quantiles_are_within_rank_error(spark, small_dir):
    values = sorted(r.variance for r in reports.reconciliation_from_tables(spark, small_dir).collect())
    n = len(values)
    got = {r.p: r.variance for r in reports.variance_quantiles_approx(spark, small_dir).collect()}
    assert sorted(got) == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for p, v in got.items():
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks, (p, v)
        assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1, (p, v)


def test_distinct_employees_within_five_percent(spark, small_dir):
    t = load_payroll(spark, small_dir)
    lines = rc.payable_lines(t.payslips, t.pay_codes).where(F.col("employee_code").isNotNull())
    exact = {
        (r.year, r.quarter): r.n
        for r in lines.groupBy("year", "quarter").agg(F.countDistinct("employee_code").alias("n")).collect()
    }
    got = {(r.year, r.quarter): r.employees for r in reports.distinct_employees_approx(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_quarantine_then_reconcile(spark, small_dir, odd_dir, small_report):
    table = f"quarterwise_quarantine_{uuid.uuid4().hex[:8]}"
    assert_same_rows(rows_of(jobs.reconciliation_checked(spark, small_dir, table)), small_report)
    assert spark.table(table).where("blocking").count() == 0
    with pytest.raises(Exception, match="does not parse"):
        jobs.reconciliation_checked(spark, odd_dir, f"{table}_odd")
    assert spark.table(f"{table}_odd").where("blocking").count() > 0


def test_stream_resumes_after_stop_without_counting_twice(spark, small_dir, scratch_dir):
    from quarterwise.streaming import totals

    t = load_payroll(spark, small_dir)
    arriving = os.path.join(scratch_dir, "arriving")
    checkpoint = os.path.join(scratch_dir, "stream-checkpoint")
    table = f"quarterwise_stream_{uuid.uuid4().hex[:8]}"
    first = periods.parse_period_end("end") < F.lit("2023-07-01").cast("date")
    lines = t.payslips.select("employee_code", "code", "amount", "end", "payslip_id")
    lines.where(first).write.parquet(f"{arriving}/first")

    def run():
        totals.maintain_payable_totals(spark, f"{arriving}/*/*.parquet", t.pay_codes, table, checkpoint).awaitTermination()

    run()
    run()  # a restart with nothing new changes nothing
    lines.where(~first | first.isNull()).write.parquet(f"{arriving}/second")
    run()
    expected = rc.quarterly_payable(t.payslips, t.pay_codes).select(*rc.KEY, "total_ote", "total_super_payable")
    got = spark.table(table).select(*rc.KEY, "total_ote", "total_super_payable")
    assert_same_rows(rows_of(got), rows_of(expected))


def test_stored_report_is_sorted(spark, small_dir, small_report):
    stored = jobs.stored_report(spark, small_dir)
    assert_same_rows(rows_of(stored), small_report)
    keys = [tuple(r)[:3] for r in stored.orderBy(F.input_file_name(), F.col("_metadata.row_index")).collect()]
    assert keys == sorted(keys)


def test_streams_read_only_their_own_table(spark, small_dir, scratch_dir):
    for name in ("disbursements.parquet", "disbursements.parquet_old"):
        shutil.copyfile(f"{small_dir}/disbursements.parquet", f"{scratch_dir}/{name}")
    once = rc.quarterly_disbursed(load_payroll(spark, small_dir).disbursements).select(*rc.KEY, "total_disbursed")
    assert_same_rows(rows_of(streams.streaming_disbursed_totals(spark, scratch_dir)), rows_of(once))


@pytest.mark.parametrize("query", ["quarterly_payable", "payable_lines", "payable_by_pay_code"])
def test_one_year_can_be_picked(spark, small_dir, query):
    found = getattr(reports, query)(spark, small_dir)
    assert found.where("year = 2023").count() == [r["year"] for r in found.collect()].count(2023) > 0


def test_bad_dates_fail_without_an_employee_too(spark):
    lines = spark.createDataFrame(
        [(None, "A", Decimal(1), "soon"), (1, "A", Decimal(1), "2023-01-31")],
        "employee_code long, code string, amount decimal(18,4), end string",
    )
    codes = spark.createDataFrame([("A", "OTE")], "pay_code string, ote_treament string")
    paid = spark.createDataFrame([(None, "soon", Decimal(1))], "employee_code long, payment_made string, sgc_amount decimal(18,4)")
    for found in (rc.quarterly_payable(lines, codes), rc.quarterly_disbursed(paid), rc.reconcile(lines, codes, paid.limit(0))):
        with pytest.raises(Exception, match="parse|YYYY"):
            found.collect()


def test_payment_time_with_a_line_break_is_invalid(spark):
    row = spark.sql("SELECT '2023-01-30T00:00:00\\n' AS t").select(periods.parse_payment_time("t"), periods.payment_time_is_valid("t"))
    assert tuple(row.first()) == (None, False)


def test_replaced_keys_leave_other_partitions_alone(spark):
    """A batch with one employee rewrites that employee's partition of that year and no other file."""
    table, columns = f"replaced_{uuid.uuid4().hex[:12]}", ["employee_code", "quarter", "paid", "year"]
    kinds = "employee_code long, quarter string, paid long, year long"
    rows = {(e, q, y): 1 for e in [None, *range(60)] for q in ("Q1", "Q2") for y in (2023, 2024)}

    def files():
        return {r[0] for r in spark.table(table).select("_metadata.file_path").distinct().collect()}

    def store(changed):
        rows.update(changed)
        table_sink.replace_keys(spark.createDataFrame([(e, q, n, y) for (e, q, y), n in changed.items()], kinds), table, columns)
        spark.catalog.refreshTable(table)
        assert rows_of(spark.table(table).select(*columns)) == Counter((e, q, n, y) for (e, q, y), n in rows.items())

    store(dict(rows))
    before = files()
    store({(7, "Q1", 2024): 5, (7, "Q3", 2024): 6})
    assert len(before - files()) == 1
    store({(None, "Q1", 2023): 2, (7, "Q1", 2025): 3})
    store({})
