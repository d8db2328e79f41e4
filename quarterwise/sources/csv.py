"""Reading CSV folders back by header name, with declared types.

Part files may order their columns differently.  One pass over the lines
finds each file's header and whether any of its values holds a line break.
Files are then grouped by both, and each group is read with a schema in its
own column order, so columns bind by name, never by position.  Only files
with line breaks in values are read whole; Spark splits all others.

Every value is read as text and cast afterwards, so codes like ``007`` stay
text and ``NA`` is not taken for null.  An empty unquoted field is null and a
quoted ``""`` is empty text, as the CSV sink writes them.
"""

from __future__ import annotations

import csv as pycsv
import io
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterwise.sinks.csv import CSV_OPTIONS
from quarterwise.sources.tables import MissingColumnsError

PAYSLIPS_CSV_SCHEMA = (
    ("employee_code", "bigint"),
    ("code", "string"),
    ("amount", "decimal(18,4)"),
    ("end", "string"),
    ("payslip_id", "bigint"),
)


# Texts taken for numbers when types are inferred; a blank beside one makes it text.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# What the CSV parser hands back for an empty unquoted field, so that it
# reads as null while a quoted "" stays empty text; NUL characters keep it
# apart from any real value.
_NULL_FIELD = "\u0000null\u0000"


def _parse_header(line: str) -> list[str]:
    return next(pycsv.reader(io.StringIO(line), quotechar='"', doublequote=True))


def _part_of_a_record(line: Column) -> Column:
    """True if ``line`` may not be a whole record: a quote stays open in it, or it is blank.

    Doubled quotes go first, then every quoted value from its comma to the next;
    a quote left over belongs to a value that goes on in another line.
    """
    rest = F.regexp_replace(F.replace(line, F.lit('""'), F.lit("")), r'(^|,)"[^"]*+"(?=,|\z)', "")
    return rest.contains('"') | line.rlike(r"^[\x00-\x20]*\z")


def file_headers(spark: SparkSession, folder: str) -> dict[str, tuple[list[str], bool]]:
    """Header names of every CSV part file in ``folder``, by file path, and whether its records span lines."""
    place = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    files = (
        spark.read.text(folder)
        .select(F.col("_metadata.file_path").alias("file"), "value", place.alias("place"))
        .groupBy("file")
        .agg(F.min_by("value", "place").alias("header"), F.bool_or(_part_of_a_record(F.col("value"))).alias("spans"))
        .collect()
    )
    return {r["file"]: (_parse_header(r["header"]), r["spans"]) for r in files if r["header"] is not None}


def read_csv_by_header(
    spark: SparkSession, folder: str, schema: tuple[tuple[str, str], ...]
) -> DataFrame:
    """All rows of the CSV files in ``folder``, columns bound by header name and cast.

    Every file must have each column of ``schema`` in its header; this is
    checked before any value is read.  Extra columns are ignored.
    """
    headers = file_headers(spark, folder)
    names = [n for n, _ in schema]
    groups: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    for path, (header, spans) in headers.items():
        missing = [n for n in names if n not in _unique(header)]
        if missing:
            raise MissingColumnsError(f"{path} lacks columns {missing}; has {header}")
        groups.setdefault((tuple(header), spans), []).append(path)
    out = None
    for (header, spans), files in sorted(groups.items()):
        text_schema = ", ".join(f"`{h}` string" for h in _unique(header))
        part = (
            spark.read.options(**CSV_OPTIONS)
            .option("multiLine", spans)
            .option("mode", "FAILFAST")
            .option("enforceSchema", "true")
            .option("nullValue", _NULL_FIELD)
            .schema(text_schema)
            .csv(files)
            .select(*(F.col(f"`{n}`").cast(t).alias(n) for n, t in schema))
        )
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], ", ".join(f"`{n}` {t}" for n, t in schema))
    return out


def read_csv_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the CSV files in ``folder``, each column typed by its values in all files.

    A column is ``bigint`` if every value is a whole number that fits, else
    ``double`` if every value is a number, else ``string``.  Nulls fit every
    type, so a column without values is ``bigint``.  Dates stay text.  One pass
    over the files finds the types, whatever their order; the files must have
    the same columns, in any order.
    """
    headers = file_headers(spark, folder)
    names = _unique(headers[min(headers)][0]) if headers else []
    rows = read_csv_by_header(spark, folder, tuple((n, "string") for n in names))
    if not names:
        return rows
    columns = [F.col(f"`{n}`") for n in names]
    whole = [c.rlike(WHOLE_NUMBER) & F.when(c.isNotNull(), c.try_cast("bigint").isNotNull()) for c in columns]
    tests = [F.bool_and(w).alias(f"w{i}") for i, w in enumerate(whole)]
    tests += [F.bool_and(c.rlike(NUMBER)).alias(f"n{i}") for i, c in enumerate(columns)]
    found = rows.agg(*tests).first()

    def kind(i: int) -> str:
        if found[f"w{i}"] is not False:
            return "bigint"
        return "double" if found[f"n{i}"] else "string"

    return rows.select(*(c.cast(kind(i)).alias(names[i]) for i, c in enumerate(columns)))


def _unique(header: Sequence[str]) -> list[str]:
    seen: dict[str, int] = {}
    out = []
    for h in header:
        k = seen.get(h, 0)
        out.append(h if k == 0 else f"{h}__{k}")
        seen[h] = k + 1
    return out
