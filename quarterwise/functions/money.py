"""Exact money arithmetic.

Money stays ``decimal`` from input to report so that sums do not depend on
how Spark splits or orders the rows.  Only the final report is rounded,
half to even, each column on its own.

Widths: an input amount is ``decimal(18,4)``; priced at a rate of at most
four places it is ``decimal(24,8)``; a sum of those is ``decimal(34,8)``.
All fit in 38 digits, so no scale is ever lost.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Superannuation guarantee rate applied to ordinary time earnings.
DEFAULT_RATE = Decimal("0.095")
# Places the report shows money to.
REPORT_SCALE = 2

AMOUNT_TYPE = "decimal(18,4)"
RATE_TYPE = "decimal(5,4)"
TOTAL_TYPE = "decimal(38,4)"
PRICED_TYPE = "decimal(38,8)"
REPORT_TYPE = "decimal(38,2)"
# Whole digits of the operands of a difference of totals, so that the result
# fits 38 digits with up to 15 places and Spark keeps every one.  At full
# width (38) Spark would cut the result's scale to 6 to make room.
DIFF_WHOLE_DIGITS = 22


def rate_literal(rate: Decimal | str | float = DEFAULT_RATE) -> Column:
    """The contribution rate as an exact ``decimal(5,4)`` literal.

    Floats are converted through their shortest text so ``0.095`` stays
    exactly ``0.095``.  More than four places is refused rather than
    silently rounded.
    """
    value = Decimal(str(rate))
    if value != value.quantize(Decimal("0.0001")):
        raise ValueError(f"rate {rate} has more than four decimal places")
    if not Decimal("-10") < value < Decimal("10"):
        raise ValueError(f"rate {rate} is out of range")
    return F.lit(value).cast(RATE_TYPE)


def priced(amount: Column | str, rate: Decimal | str | float = DEFAULT_RATE) -> Column:
    """``amount x rate``, exact and unrounded; null when the amount is null."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return a.cast(AMOUNT_TYPE) * rate_literal(rate)


def sum_or_zero(c: Column | str) -> Column:
    """Exact sum that skips nulls and gives 0 for a group of only nulls."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0))


def round_money(c: Column | str, scale: int = REPORT_SCALE) -> Column:
    """Round to ``scale`` places, exact halves to the even digit, as ``decimal(38,2)``.

    ``F.round`` rounds halves up and would give 0.29 for 0.285; ``bround``
    gives 0.28 as banking practice and the report require.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.bround(c, scale).cast(f"decimal(38,{scale})")


def places(df: DataFrame, name: str, least: int = 4) -> int:
    """Decimal places of column ``name``, at least ``least``."""
    return max(getattr(df.schema[name].dataType, "scale", 0), least)


def exact_difference(a: Column | str, b: Column | str, scale: int = 8) -> Column:
    """``a - b`` with ``scale`` places kept, as ``decimal(38,scale)``.

    Two ``decimal(38, s)`` operands would make Spark drop places from the
    result to fit 38 digits; narrowing the operands first avoids that.
    """
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    operand = f"decimal({DIFF_WHOLE_DIGITS + scale},{scale})"
    return (a.cast(operand) - b.cast(operand)).cast(f"decimal(38,{scale})")


def exact_sum(a: Column | str, b: Column | str, scale: int = 8) -> Column:
    """``a + b`` with ``scale`` places kept, as :func:`exact_difference` keeps them."""
    return exact_difference(a, -(F.col(b) if isinstance(b, str) else b), scale)
