"""Uploaded Excel workbooks as Spark tables.

The input is a table of files - ``path``, ``modified``, ``length`` and
``content`` - as Spark's ``binaryFile`` source gives it, or as stored
in Parquet.  ``mapInPandas`` decodes each workbook's cells on the
executor that holds it (one file never leaves its task), and every later
step is a DataFrame transformation: headers become column names, texts
are cast to declared types, and the three payroll sheets become the
``payslips``, ``pay_codes`` and ``disbursements`` tables of a
reconciliation scoped by ``path``.

Workbooks are spread over tasks by size before decoding, so a task holds
about ``TARGET_PARTITION_BYTES`` of files whatever the number of uploads,
and a large workbook mostly has a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterwise.sources import xlsx
from quarterwise.sources.tables import TREATMENT_COLUMN

PAYSLIPS_SHEET = "Payslips"
PAY_CODES_SHEET = "PayCodes"
DISBURSEMENTS_SHEET = "Disbursements"
REQUIRED_SHEETS = (PAYSLIPS_SHEET, PAY_CODES_SHEET, DISBURSEMENTS_SHEET)

# Columns each payroll sheet must have, by header name.
SHEET_COLUMNS = {
    PAYSLIPS_SHEET: ("employee_code", "code", "amount", "end"),
    PAY_CODES_SHEET: ("pay_code", TREATMENT_COLUMN),
    DISBURSEMENTS_SHEET: ("employee_code", "payment_made", "sgc_amount"),
}

# Compressed workbook bytes per decoding task; a megabyte takes seconds to decode.
TARGET_PARTITION_BYTES = 2 * 1024 * 1024

# Rows of a workbook held in memory at once.
ROWS_AT_ONCE = 20_000

ROW_COLUMNS = ["path", "sheet", "row_no", "header", "cells"]
ROWS_SCHEMA = "path string, sheet string, row_no bigint, header array<string>, cells array<string>"
INVENTORY_SCHEMA = (
    "path string, sheet string, header array<string>, data_rows bigint, required boolean, missing_required array<string>"
)


def read_workbook_files(spark: SparkSession, location: str) -> DataFrame:
    """Every ``.xlsx`` file under ``location`` as ``path, modified, length, content``."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(location)
        .select("path", F.col("modificationTime").alias("modified"), "length", "content")
    )


def spread_by_size(workbooks: DataFrame, target_bytes: int = TARGET_PARTITION_BYTES) -> DataFrame:
    """Repartition workbooks by path into enough tasks for ``target_bytes`` each.

    The total is read from the ``length`` column alone, a cheap action.
    """
    total = workbooks.agg(F.sum("length")).first()[0] or 0
    parts = max(1, math.ceil(total / target_bytes))
    return workbooks.repartition(parts, "path")


def _workbook_rows(path: str, content: bytes, sheets: tuple[str, ...] | None, require: bool) -> Iterator[pd.DataFrame]:
    """The data rows of one workbook, some at a time."""
    out = []
    for sheet, rows in xlsx.read_workbook(content, sheets, require):
        header = None
        for row_no, values in rows:
            if header is None:
                header = _unique_names(values)
                if require:
                    _check_header(path, sheet, header)
                continue
            out.append((path, sheet, row_no, header, values))
            if len(out) >= ROWS_AT_ONCE:
                yield pd.DataFrame(out, columns=ROW_COLUMNS)
                out = []
        if header is None and require:
            raise xlsx.WorkbookError(f"{path}: sheet {sheet} has no header row")
    if out:
        yield pd.DataFrame(out, columns=ROW_COLUMNS)


def _decode_rows(sheets: tuple[str, ...] | None, require: bool, report_failures: bool = False):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    for rows in _workbook_rows(path, content, sheets, require):
                        yield rows.assign(failure=None) if report_failures else rows
                except Exception as error:
                    # A damaged file can fail in the zip, XML or cell layer, each with errors of its own.
                    if not report_failures:
                        raise
                    failure = f"{type(error).__name__}: {error}"
                    yield pd.DataFrame([(path, None, None, None, None, failure)], columns=[*ROW_COLUMNS, "failure"])

    return decode


def _check_header(path: str, sheet: str, header: list) -> None:
    """Fail when a payroll sheet's header lacks one of its required columns."""
    missing = [c for c in SHEET_COLUMNS.get(sheet, ()) if c not in header]
    if missing:
        raise xlsx.WorkbookError(f"sheet {sheet} of {path} lacks columns {', '.join(missing)}")


def _unique_names(values: list) -> list:
    """Header texts, each once: repeats get a number, blanks the number of their column."""
    out = []
    for place, v in enumerate(values, 1):
        name = plain = v if v is not None else f"column {place}"
        number = 2
        while name in out or (name != plain and name in values):
            name, number = f"{plain} ({number})", number + 1
        out.append(name)
    return out


def sheet_rows(
    workbooks: DataFrame, sheets: tuple[str, ...] | None = None, require: bool = False
) -> DataFrame:
    """One row per data row of the chosen sheets: path, sheet, row_no, header, cells.

    ``cells`` holds the cell texts by column position and ``header`` the
    sheet's first row.  Rows with no cell are skipped.  With ``require`` a
    workbook lacking one of ``sheets``, or a payroll sheet whose header
    lacks a required column, fails the job.
    """
    files = spread_by_size(workbooks.select("path", "content", "length")).select("path", "content")
    return files.mapInPandas(_decode_rows(sheets, require), ROWS_SCHEMA)


def payroll_rows_or_failure(workbooks: DataFrame) -> DataFrame:
    """The rows of the three payroll sheets as :func:`sheet_rows` gives them, with ``failure``.

    A workbook that can't be read, or lacks a required sheet or column, has one
    row with the reason in ``failure``, perhaps after rows of the sheets before.
    """
    files = spread_by_size(workbooks.select("path", "content", "length")).select("path", "content")
    return files.mapInPandas(_decode_rows(REQUIRED_SHEETS, True, report_failures=True), f"{ROWS_SCHEMA}, failure string")


def cell_map(header: Column | str = "header", cells: Column | str = "cells") -> Column:
    """Cells keyed by header name; columns without a header name are left out."""
    h = F.col(header) if isinstance(header, str) else header
    c = F.col(cells) if isinstance(cells, str) else cells
    pairs = F.filter(F.arrays_zip(h.alias("k"), c.alias("v")), lambda p: p["k"].isNotNull())
    return F.map_from_entries(F.transform(pairs, lambda p: F.struct(p["k"], p["v"])))


def cell(name: str) -> Column:
    """Text of the cell under header ``name``, null when the row lacks it."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int")))


def require_headers(rows: DataFrame, sheet: str, columns: tuple[str, ...]) -> DataFrame:
    """Rows of ``sheet`` unchanged; the job fails on a row whose header lacks a column."""
    return rows.where((F.col("sheet") != sheet) | require_headers_condition(sheet, columns))


def scan_sheet(
    workbooks: DataFrame, sheet: str = PAYSLIPS_SHEET, columns: tuple[str, ...] | None = None
) -> DataFrame:
    """One named sheet of every workbook as text columns: path, row_no and ``columns``.

    A workbook without the sheet, or a sheet without one of ``columns`` in
    its header, fails the scan.
    """
    columns = columns if columns is not None else SHEET_COLUMNS.get(sheet, ())
    rows = require_headers(sheet_rows(workbooks, (sheet,), require=True), sheet, columns)
    return rows.select("path", "row_no", *(cell(c).alias(c) for c in columns))


def staged_rows(workbooks: DataFrame) -> DataFrame:
    """Data rows of the three payroll sheets with all their cells keyed by header."""
    rows = sheet_rows(workbooks, REQUIRED_SHEETS, require=True)
    return rows.select("path", "sheet", "row_no", cell_map().alias("cells"))


def require_headers_condition(sheet: str, columns: tuple[str, ...]) -> Column:
    """True for rows whose header has ``columns``; raises for the first row that lacks one."""
    missing = F.array_except(
        F.array(*(F.lit(c) for c in columns)), F.coalesce(F.col("header"), F.array())
    )
    return F.when(
        F.size(missing) > 0,
        F.raise_error(
            F.concat(
                F.lit(f"sheet {sheet} of "), F.col("path"), F.lit(" lacks columns "),
                F.array_join(missing, ", "),
            )
        ),
    ).isNull()


def sheet_inventory(workbooks: DataFrame) -> DataFrame:
    """One row per workbook and sheet: header, data row count and required-sheet checks."""

    def inventory(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, rows = [], []
            for path, content in zip(batch["path"], batch["content"]):
                for sheet, cells in xlsx.read_workbook(content):
                    header, n = None, 0
                    for i, (_, values) in enumerate(cells):
                        if i == 0:
                            header = values
                        else:
                            n += 1
                    out.append((path, sheet, header, n, sheet in REQUIRED_SHEETS))
                missing = sorted(set(REQUIRED_SHEETS) - {row[1] for row in out if row[0] == path})
                rows += [(*row, missing) for row in out]
                out = []
            yield pd.DataFrame(rows, columns=["path", "sheet", "header", "data_rows", "required", "missing_required"])

    files = spread_by_size(workbooks.select("path", "content", "length")).select("path", "content")
    return files.mapInPandas(inventory, INVENTORY_SCHEMA)
