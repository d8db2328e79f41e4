"""The report as Excel workbooks: one sheet per file, one or more files per year.

Each year's rows are numbered in key order over range partitions, so no
task sorts a whole year.
The numbers split a year into files of at most ``MAX_DATA_ROWS`` rows;
Spark then sends each file's rows to one task, sorted by key, and the
task streams them into the file.  File names follow from year and part
number, and a file is written aside and moved into place, so a retried
task replaces its file rather than adding another.
"""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterwise.operators.analytics import numbered
from quarterwise.operators.reconcile import REPORT_COLUMNS
from quarterwise.sources import xlsx

MAX_DATA_ROWS = xlsx.MAX_DATA_ROWS
SHEET_NAME = "Report"
MONEY_COLUMNS = {"total_ote", "total_super_payable", "total_disbursed", "variance"}

WRITTEN_SCHEMA = "file string, rows bigint"


def file_system_uri(folder: str) -> str:
    """``folder`` as the tasks' file system names it; Hadoop's names for S3 differ.

    Tasks take their S3 credentials from the environment or the machine's role.
    """
    return re.sub("^s3[an]://", "s3://", folder)


def _writer(folder: str, columns: list[str]):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = pafs.FileSystem.from_uri(file_system_uri(folder))
        fs.create_dir(base, recursive=True)

        def rows():
            for batch in batches:
                yield from batch.itertuples(index=False, name=None)

        written = []
        for (year, part), group in itertools.groupby(rows(), key=lambda r: (r[0], r[1])):
            name = f"report_{year}_{part:03d}.xlsx"
            final = f"{base}/{name}"
            tmp = f"{base}/_tmp-{uuid.uuid4().hex}-{name}"
            count = 0

            def cells(group=group):
                nonlocal count
                for r in group:
                    count += 1
                    yield [None if v is None or v is pd.NA or v != v else v for v in r[2:]]

            with fs.open_output_stream(tmp) as f:
                xlsx.write_sheet(f, SHEET_NAME, columns, cells(), MONEY_COLUMNS)
            fs.move(tmp, final)
            written.append((folder.rstrip("/") + "/" + name, count))
        yield pd.DataFrame(written, columns=["file", "rows"])

    return write


def write_report_workbooks(
    report: DataFrame,
    folder: str,
    max_rows: int = MAX_DATA_ROWS,
    columns: tuple[str, ...] = tuple(REPORT_COLUMNS),
    order: tuple[str, ...] = ("employee_code", "quarter"),
) -> list:
    """Write the report as ``.xlsx`` files under ``folder``; return ``(file, rows)`` per file.

    Each year gets files of at most ``max_rows`` rows sorted by ``order``
    within the year; ``folder`` and its parents are created when missing.
    """
    positioned = numbered(report.select(*columns), "_pos", list(order), within=("year",)).withColumn(
        "_part", ((F.col("_pos") - 1) / F.lit(max_rows)).cast("int")
    )
    ordered = (
        positioned.repartition("year", "_part")
        .sortWithinPartitions("year", "_part", *order)
        .select("year", "_part", *(F.col(c).cast("string").alias(c) if c in MONEY_COLUMNS else c for c in columns))
    )
    return ordered.mapInPandas(_writer(folder, list(columns)), WRITTEN_SCHEMA).collect()
