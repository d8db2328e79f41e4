"""Pay codes that don't fit their lines: mistyped ones, and ones whose treatment changed over time."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterwise.functions import money, periods
from quarterwise.operators import reconcile as rc
from quarterwise.sources.tables import TREATMENT_COLUMN

MAX_EDITS = 2
#: Codes up to this length are found by what deletions leave of them, longer ones by a third that no edit touched.
DELETION_CHARS = 12
ALWAYS_FROM, ALWAYS_TO = "0001-01-01", "9999-12-31"


def _upper(text: Column) -> Column:
    """``text`` with a-z in upper case and every other character as it is."""
    return F.translate(text, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _after_deletions(text: Column) -> Column:
    """``text`` and all that is left of it when one or two characters go."""
    def without_one(t: Column) -> Column:
        places = F.when(F.char_length(t) > 0, F.sequence(F.lit(1), F.char_length(t))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.char_length(t))))

    kept = F.array(text)
    for _ in range(MAX_EDITS):
        kept = F.array_distinct(F.concat(kept, F.flatten(F.transform(kept, without_one))))
    return F.transform(kept, lambda t: F.concat(F.lit("d"), t))


def _third(text: Column, length: Column, part: int, shift: Column | int = 0) -> Column:
    """A key of third ``part`` of a text with ``length`` characters, read ``shift`` places further on in ``text``."""
    start, end = F.floor(length * part / 3).cast("int"), F.floor(length * (part + 1) / 3).cast("int")
    at = start + shift
    piece = F.when(at >= 0, F.substring(text, at + 1, end - start))
    return F.concat_ws(":", F.lit(f"p{part}"), length, piece)


def _known_keys(text: Column) -> Column:
    """Keys under which a known code is looked up."""
    thirds = F.array(*[_third(text, F.char_length(text), part) for part in range(MAX_EDITS + 1)])
    return F.when(F.char_length(text) <= DELETION_CHARS, _after_deletions(text)).otherwise(thirds)


def _search_keys(text: Column) -> Column:
    """Keys of which at least one is shared with every known code at most two edits away.

    Two texts that close have a common rest after two deletions each.  And of
    the three thirds of a text, two edits leave one whole, moved by two places at most.
    """
    deletions = F.when(F.char_length(text) <= DELETION_CHARS + MAX_EDITS, _after_deletions(text)).otherwise(F.array().cast("array<string>"))
    shifts = range(-MAX_EDITS, MAX_EDITS + 1)
    thirds = F.array(*[
        F.when(F.char_length(text) + longer > DELETION_CHARS, _third(text, F.char_length(text) + longer, part, shift))
        for longer in shifts for part in range(MAX_EDITS + 1) for shift in shifts
    ])
    return F.array_distinct(F.concat(deletions, F.array_compact(thirds)))


def pay_code_suggestions(payslips: DataFrame, pay_codes: DataFrame, treatment: str = TREATMENT_COLUMN) -> DataFrame:
    """Known pay codes at most two edits away from each code that matches no mapping, ignoring the case of a-z.

    Only texts that share a key are compared, so neither all pairs of codes nor
    long notes in place of a code cost more than their own keys.
    """
    known = pay_codes.where("pay_code is not null").groupBy("pay_code").agg(
        F.max(F.coalesce(F.col(treatment) == rc.OTE, F.lit(False))).alias("ote")
    )
    used = payslips.where("code is not null").groupBy("code").agg(F.count(F.lit(1)).alias("lines"))
    unknown = used.join(known, used["code"] == known["pay_code"], "left_anti")
    known, unknown = known.withColumn("known", _upper(F.col("pay_code"))), unknown.withColumn("text", _upper(F.col("code")))
    met = unknown.withColumn("key", F.explode(_search_keys(F.col("text")))).join(
        known.withColumn("key", F.explode(_known_keys(F.col("known")))), "key"
    )
    near = met.withColumn("edits", F.levenshtein("text", "known", MAX_EDITS).cast("bigint")).where("edits >= 0")
    return near.groupBy("code", "pay_code").agg(
        F.first("edits").alias("edits"), F.first("lines").alias("lines"), F.first("ote").alias("ote")
    )


def treatment_periods(mappings: DataFrame, treatment: str = TREATMENT_COLUMN) -> DataFrame:
    """Per ``pay_code`` the ``periods`` (``since``, ``until``, both included, and ``times`` its OTE mappings count then).

    ``mappings`` have ``valid_from`` and ``valid_to``, both included; null is
    open.  Overlapping mappings add up, and periods in which a code is mapped but
    never as OTE have ``times`` 0, so how a mapping is split doesn't matter.
    """
    since, until = F.coalesce("valid_from", F.lit(ALWAYS_FROM).cast("date")), F.coalesce("valid_to", F.lit(ALWAYS_TO).cast("date"))
    counts = F.coalesce((F.col(treatment) == rc.OTE).cast("int"), F.lit(0))
    valid = mappings.where("pay_code is not null").select("pay_code", since.alias("since"), until.alias("until"), counts.alias("ote")).where("since <= until")
    # The day after the last possible one is never looked up.
    ends = F.when(F.col("until") < F.lit(ALWAYS_TO).cast("date"), F.date_add("until", 1))
    steps = valid.select("pay_code", F.col("since").alias("day"), F.col("ote"), F.lit(1).alias("mapped")).unionByName(
        valid.select("pay_code", ends.alias("day"), -F.col("ote"), F.lit(-1).alias("mapped")).toDF("pay_code", "day", "ote", "mapped").where("day is not null")
    ).groupBy("pay_code", "day").agg(F.sum("ote").alias("ote"), F.sum("mapped").alias("mapped"))
    by_day = Window.partitionBy("pay_code").orderBy("day")
    running = steps.select(
        "pay_code", F.col("day").alias("since"), F.sum("ote").over(by_day).alias("times"), F.sum("mapped").over(by_day).alias("mapped"),
        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(ALWAYS_TO).cast("date")).alias("until"),
    ).where("mapped > 0")
    return running.groupBy("pay_code").agg(F.collect_list(F.struct("since", "until", "times")).alias("periods"))


def dated_lines(payslips: DataFrame, mappings: DataFrame, treatment: str = TREATMENT_COLUMN) -> DataFrame:
    """Payslip lines whose code is mapped at some time, with their ``day`` and how many ``times`` they count.

    ``times`` is null where no mapping is valid on the day, or the line's ``end``
    is missing or no date.  A code's periods are one row, so a code that most
    lines carry is no larger than others in the join.
    """
    periods_of = treatment_periods(mappings, treatment).withColumnRenamed("pay_code", "_code")
    lines = payslips.select("employee_code", "code", "amount", "end", periods.parse_period_end("end").alias("day"))
    met = lines.join(periods_of, F.col("code") == F.col("_code"))
    valid = F.filter("periods", lambda p: (p["since"] <= F.col("day")) & (F.col("day") <= p["until"]))
    return met.select("employee_code", "code", "amount", "end", "day", F.get(valid, F.lit(0))["times"].alias("times"))


def reconcile_dated_codes(
    lines: DataFrame, disbursements: DataFrame, rate: Decimal | str | float = money.DEFAULT_RATE
) -> DataFrame:
    """The report over :func:`dated_lines`: each line counts by the mappings valid on its period end."""
    amount = F.col("amount") * F.col("times").cast("decimal(4,0)")
    earned = lines.where("times > 0 and employee_code is not null").select(
        "employee_code", periods.calendar_year("day").alias("year"), periods.calendar_quarter("day").alias("quarter"),
        amount.alias("ote"), (amount * money.rate_literal(rate)).alias("owed"),
    )
    payable = earned.groupBy(*rc.KEY).agg(
        money.sum_or_zero("ote").cast(money.TOTAL_TYPE).alias("total_ote"),
        money.sum_or_zero("owed").cast(money.PRICED_TYPE).alias("total_super_payable"),
    )
    return rc.finish_report(rc.quarterly_variance(payable, rc.quarterly_disbursed(disbursements)))
