"""Small helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterwise.sinks.storage import default_checkpoint_dir

#: White space as the corpus rules define it: blank, tab, line breaks, vertical tab, form feed.
BLANKS = r"\x20\x09-\x0D"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so a lost executor costs nothing."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(
            df.sparkSession.conf.get("spark.checkpoint.dir", None) or default_checkpoint_dir(df.sparkSession)
        )
    return df.checkpoint()


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, even where ``use`` reads it per array element."""
    return F.transform(F.array(value), use)[0]


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )


def covered(spans: Column) -> Column:
    """How many words lie in at least one of ``spans`` (start, size)."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total"))

    def add(seen: Column, span: Column) -> Column:
        end = span["start"] + span["size"]
        new = F.greatest(end - F.greatest(span["start"], seen["end"]), F.lit(0))
        return F.struct(F.greatest(end, seen["end"]).alias("end"), (seen["total"] + new).alias("total"))

    return F.aggregate(F.array_sort(spans), start, add, lambda seen: seen["total"])


def learning_rows(docs: DataFrame) -> Column:
    """True for the three quarters of the documents that models learn from, by a checksum of the id."""
    return ~held_out(docs)


def held_out(docs: DataFrame) -> Column:
    return F.coalesce(F.crc32(docs["doc_id"].cast("string").cast("binary")) % 4 == 2, F.lit(False))
