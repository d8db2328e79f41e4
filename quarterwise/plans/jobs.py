"""Jobs that read workbooks, write reports and keep stored reports current.

Each takes a ``SparkSession``, the folder of input tables and, where it
writes, an output location (a new folder under the session's shared
checkpoint or warehouse folder when none is given).  Outputs are
published atomically or through catalog tables, so a stopped job never
leaves a partial report visible.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterwise.functions import money
from quarterwise.operators import audits, codes, followup, spans
from quarterwise.operators import reconcile as rc
from quarterwise.sinks import csv as csv_sink
from quarterwise.sinks import publish, storage
from quarterwise.sinks import tables as table_sink
from quarterwise.sinks import workbook as workbook_sink
from quarterwise.sinks.tables import ensure_checkpoint_dir
from quarterwise.sources import csv as csv_source
from quarterwise.sources import workbooks as wb
from quarterwise.sources.tables import TREATMENT_COLUMN, load_payroll

REPORT_SCHEMA = (
    ("employee_code", "bigint"),
    ("year", "bigint"),
    ("quarter", "string"),
    ("total_ote", money.REPORT_TYPE),
    ("total_super_payable", money.REPORT_TYPE),
    ("total_disbursed", money.REPORT_TYPE),
    ("variance", money.REPORT_TYPE),
)

# Cells may have more places than the payroll tables; none is cut before the sums.
CELL_AMOUNT = "decimal(20,8)"
STAGED_TYPES = {
    wb.PAYSLIPS_SHEET: (
        ("employee_code", "bigint"), ("code", "string"), ("amount", CELL_AMOUNT), ("end", "string"),
    ),
    wb.PAY_CODES_SHEET: (("pay_code", "string"), (TREATMENT_COLUMN, "string")),
    wb.DISBURSEMENTS_SHEET: (
        ("employee_code", "bigint"), ("payment_made", "string"), ("sgc_amount", CELL_AMOUNT),
    ),
}


def _workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/workbooks.parquet")


def _report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_payroll(spark, base_dir)
    return rc.reconcile(t.payslips, t.pay_codes, t.disbursements, sort=False)


# ---------------------------------------------------------------------------
# Workbooks
# ---------------------------------------------------------------------------


def workbook_scan(spark: SparkSession, base_dir: str, sheet: str = wb.PAYSLIPS_SHEET) -> DataFrame:
    """One named sheet (default Payslips) of every uploaded workbook, cells as text."""
    return wb.scan_sheet(_workbooks(spark, base_dir), sheet)


def workbook_sheet_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sheets of every uploaded workbook with header, data row count and missing required sheets."""
    return wb.sheet_inventory(_workbooks(spark, base_dir))


def workbook_scan_general(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sheet of every workbook, whatever payroll system made it, cells keyed by header."""
    rows = wb.sheet_rows(_workbooks(spark, base_dir))
    return rows.select("path", "sheet", "row_no", wb.cell_map().alias("cells"))


def stage_workbooks(
    workbooks: DataFrame, output: str, mode: str = publish.OVERWRITE
) -> tuple[DataFrame, dict[str, str]]:
    """Stage the three payroll sheets of all workbooks as CSV folders under ``output``.

    The workbooks are decoded once into a checkpoint; each sheet becomes a
    CSV folder ``output/<sheet>`` with ``path``, ``row_no`` and one column
    per header name found in any workbook.  Returns the decoded rows and
    the published folder of each sheet.
    """
    spark = workbooks.sparkSession
    ensure_checkpoint_dir(spark)
    rows = wb.staged_rows(workbooks).checkpoint(eager=True)
    folders = {}
    for sheet in wb.REQUIRED_SHEETS:
        of_sheet = rows.where(F.col("sheet") == sheet)
        names = {r[0] for r in of_sheet.select(F.explode(F.map_keys("cells"))).distinct().collect()}
        required = list(wb.SHEET_COLUMNS[sheet])
        columns = csv_sink.column_names(["path", "row_no", *required], sorted(names - set(required)))
        table = of_sheet.select(
            "path", "row_no", *(F.col("cells").getItem(c).alias(columns[c]) for c in [*required, *sorted(names - set(required))])
        )
        folders[sheet] = csv_sink.publish_csv(spark, table, f"{output}/{sheet}", mode)
    return rows, folders


def workbook_to_csv(
    spark: SparkSession, base_dir: str, output: str | None = None, mode: str = publish.OVERWRITE
) -> DataFrame:
    """Stage Payslips, PayCodes and Disbursements of all workbooks as three CSV tables."""
    output = output or storage.session_location(spark, "staged")
    rows, _ = stage_workbooks(_workbooks(spark, base_dir), output, mode)
    return rows


def read_staged(spark: SparkSession, folders: dict[str, str], employee_type: str = "bigint"):
    """The staged CSV tables read back by header name as typed payroll tables with ``path``."""
    out = []
    for sheet in wb.REQUIRED_SHEETS:
        types = [(n, employee_type if n == "employee_code" else t) for n, t in STAGED_TYPES[sheet]]
        schema = (("path", "string"), ("row_no", "bigint"), *types)
        out.append(csv_source.read_csv_by_header(spark, folders[sheet], schema).drop("row_no"))
    return tuple(out)


def reconcile_workbooks(
    spark: SparkSession, workbooks: DataFrame, output: str, mode: str = publish.OVERWRITE,
    employee_type: str = "bigint",
) -> DataFrame:
    """Reconcile each workbook alone and write the report as CSV and as workbooks.

    ``employee_type='string'`` takes employee codes that are not numbers.  In
    skip mode, if both reports are there, the stored one is returned and no
    workbook is read.

    Steps: stage the sheets as CSV; read them back by header name; build
    the report per path and materialise it in a checkpoint, which fails
    before anything is written if an OTE line's end or a payment time does
    not parse; then publish the report as CSV sorted by key and as
    ``.xlsx`` files per year.
    """
    if all(publish.is_kept(spark, f"{output}/{name}", mode) for name in ("report_csv", "report_xlsx")):
        types = [(n, employee_type if n == "employee_code" else t) for n, t in REPORT_SCHEMA]
        return csv_source.read_csv_by_header(spark, f"{output}/report_csv", (("path", "string"), *types))
    _, folders = stage_workbooks(workbooks, f"{output}/staged", mode)
    payslips, pay_codes, disbursements = read_staged(spark, folders, employee_type)
    report = rc.reconcile(
        payslips, pay_codes, disbursements, sort=False, scope=("path",)
    ).checkpoint(eager=True)
    ordered = report.orderBy("path", *rc.KEY)
    csv_sink.publish_csv(spark, ordered, f"{output}/report_csv", mode)

    def write_xlsx(folder: str) -> None:
        workbook_sink.write_report_workbooks(
            report, folder, columns=("path", *rc.REPORT_COLUMNS),
            order=("employee_code", "quarter", "path"),
        )

    publish.publish(spark, f"{output}/report_xlsx", write_xlsx, mode)
    return report


def reconciliation_job(
    spark: SparkSession, base_dir: str, output: str | None = None, mode: str = publish.OVERWRITE
) -> DataFrame:
    """Reconcile every uploaded workbook of ``base_dir`` and write CSV and workbook reports."""
    output = output or storage.session_location(spark, "job")
    return reconcile_workbooks(spark, _workbooks(spark, base_dir), output, mode)


# ---------------------------------------------------------------------------
# Input checks
# ---------------------------------------------------------------------------


def quarantine_invalid_dates(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Write every row whose date text would not parse to the quarantine ``table``; return it.

    Required columns are checked by name before any value is read.  Rows
    marked ``blocking`` would fail a reconciliation of these inputs.
    """
    t = load_payroll(spark, base_dir)
    table = table or f"quarterwise_quarantine_{uuid.uuid4().hex[:12]}"
    audits.invalid_dates(t.payslips, t.pay_codes, t.disbursements).write.mode("overwrite").saveAsTable(table)
    return spark.table(table)


def reconciliation_checked(
    spark: SparkSession, base_dir: str, quarantine_table: str | None = None
) -> DataFrame:
    """Quarantine unreadable dates first, fail if any blocks, then return the report.

    The failure names a few offending values, so a bad upload is rejected
    before the report job starts instead of partway through it.
    """
    audits.assert_no_blocking(quarantine_invalid_dates(spark, base_dir, quarantine_table))
    t = load_payroll(spark, base_dir)
    return rc.reconcile(t.payslips, t.pay_codes, t.disbursements)


# ---------------------------------------------------------------------------
# Report sinks
# ---------------------------------------------------------------------------


def stored_report(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Write the report to a new catalog table, sorted by key, and return the table."""
    table = table or f"quarterwise_report_{uuid.uuid4().hex[:12]}"
    table_sink.write_sorted_report(_report(spark, base_dir), table)
    return spark.table(table)


def read_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """A report CSV folder read back by header name with report types."""
    return csv_source.read_csv_by_header(spark, folder, REPORT_SCHEMA)


def csv_sink_report(
    spark: SparkSession, base_dir: str, output: str | None = None, mode: str = publish.OVERWRITE
) -> DataFrame:
    """Write the report as CSV, published atomically, and read it back by header name."""
    target = output or storage.session_location(spark, "report-csv")
    ordered = _report(spark, base_dir).orderBy(*rc.KEY)
    folder = csv_sink.publish_csv(spark, ordered, target, mode)
    return read_report_csv(spark, folder)


def reconciliation_restartable(
    spark: SparkSession, base_dir: str, output: str | None = None, mode: str = publish.OVERWRITE
) -> DataFrame:
    """Run the report into ``output`` so that a stop never leaves a partial report.

    Rerunning with the same arguments after a stop publishes one whole
    report; ``mode='skip'`` leaves an existing published report untouched.
    """
    output = output or storage.session_location(spark, "report")
    ordered = _report(spark, base_dir).orderBy(*rc.KEY)
    folder = csv_sink.publish_csv(spark, ordered, output, mode)
    return read_report_csv(spark, folder)


def workbook_sink_report(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Write the report as ``.xlsx`` files per year and read every file back."""
    target = output or storage.session_location(spark, "report-xlsx")
    folder = publish.publish(
        spark, target, lambda f: workbook_sink.write_report_workbooks(_report(spark, base_dir), f)
    )
    return read_report_workbooks(spark, folder)


def read_report_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Report workbooks under ``folder`` read back: file and the seven typed columns."""
    files = wb.read_workbook_files(spark, folder)
    rows = wb.sheet_rows(files, (workbook_sink.SHEET_NAME,), require=True)
    return rows.select(
        F.col("path").alias("file"),
        *(wb.cell(n).try_cast(t).alias(n) for n, t in REPORT_SCHEMA),
    )


def employee_quarter_lines(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Store the payslip lines and payments behind every report row, and return the table.

    Its files are ranges of employees within a year, so reading one employee's
    quarter skips all others by their statistics.
    """
    t = load_payroll(spark, base_dir)
    table = table or f"quarterwise_lines_{uuid.uuid4().hex[:12]}"
    lines = followup.employee_quarter_lines(t.payslips, t.pay_codes, t.disbursements)
    # The amounts split an employee who has more lines than one file should hold.
    dealt = lines.repartitionByRange("year", *rc.KEY[:1], "quarter", "amount", "sgc_amount")
    dealt.sortWithinPartitions("year", "employee_code", "quarter").write.partitionBy("year").saveAsTable(table)
    return spark.table(table).select(*followup.DETAIL_COLUMNS)


def report_table_by_year(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Store the report as a catalog table partitioned by year and read it back."""
    table = table or f"quarterwise_report_{uuid.uuid4().hex[:12]}"
    table_sink.write_report_by_year(_report(spark, base_dir), table)
    return table_sink.read_report_table(spark, table)


def employees_by_span(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Estimated employees with ordinary time earnings in every span of quarters.

    One summary per quarter is stored as ``table``; every span is answered from it.
    """
    t = load_payroll(spark, base_dir)
    table = table or f"quarterwise_employee_sketches_{uuid.uuid4().hex[:12]}"
    lines = rc.earned_lines(t.payslips, t.pay_codes, money.DEFAULT_RATE, TREATMENT_COLUMN)
    spans.employee_sketches(lines).write.saveAsTable(table)
    return spans.employees_by_span(spark.table(table))


def reconcile_by_dated_codes(
    payslips: DataFrame, mappings: DataFrame, disbursements: DataFrame, set_aside: str | None = None
) -> DataFrame:
    """The report when each line takes the mappings valid on its period end.

    Lines whose code is mapped, but not on their end, are written to the table ``set_aside``.
    """
    set_aside = set_aside or f"quarterwise_undated_{uuid.uuid4().hex[:12]}"
    lines = codes.dated_lines(payslips, mappings)
    lines.where("times is null").select("employee_code", "code", "amount", "end").write.saveAsTable(set_aside)
    return codes.reconcile_dated_codes(lines, disbursements)
