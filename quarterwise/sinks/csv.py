"""CSV output: a folder of part files, each with a header row.

Values are written as they are: no trimming, quotes doubled inside quoted
fields, null as an empty field and empty text as ``""``, so reading the
folder back by header name gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterwise.sinks import publish

# Writer and reader options that keep values exactly as they are.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def column_names(taken: list[str], more: list[str]) -> dict[str, str]:
    """A CSV column name for each of ``taken`` and ``more``.

    ``taken`` keep theirs.  In the others line breaks become blanks, and a name
    that differs from an earlier one only in case gets a number.
    """
    names, used = {name: name for name in taken}, {name.lower() for name in taken}
    for name in more:
        plain = new = " ".join(name.splitlines()) or "column"
        number = 2
        while new.lower() in used:
            new, number = f"{plain} ({number})", number + 1
        used.add(new.lower())
        names[name] = new
    return names


def write_csv_folder(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV part files with a header into a new ``folder``."""
    df.write.options(**CSV_OPTIONS).mode("errorifexists").csv(folder)


def publish_csv(
    spark: SparkSession, df: DataFrame, target: str, mode: str = publish.OVERWRITE
) -> str:
    """Write ``df`` as CSV and publish it atomically under ``target``; return its folder."""
    return publish.publish(spark, target, lambda folder: write_csv_folder(df, folder), mode)
