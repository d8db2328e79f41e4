"""A plain-Python reconciliation, row by row, to hold the Spark version to.

It follows the written rules directly, with no shared code: exact decimal
sums, calendar quarters of the period end, payment windows opening on day
29 of a quarter's first month, rounding half to even at the end.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

RATE = Decimal("0.095")
CENT = Decimal("0.01")

_END = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")
_PAID = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]")


class Unparseable(ValueError):
    pass


def period_end(text):
    if text is None or not _END.fullmatch(text):
        raise Unparseable(text)
    y, m, d = (int(p) for p in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        raise Unparseable(text) from None


def payment_day(text):
    if text is None or not _PAID.fullmatch(text):
        raise Unparseable(text)
    try:
        return dt.date.fromisoformat(text[:10])
    except ValueError:
        raise Unparseable(text) from None


def quarter_of(d: dt.date) -> tuple[int, str]:
    return d.year, f"Q{(d.month - 1) // 3 + 1}"


def window_of(day: dt.date) -> tuple[int, str]:
    """The quarter whose payment window (29th of its first month to the 28th three months on) holds the day."""
    for year in (day.year - 1, day.year):
        for q in range(4):
            opens = dt.date(year, 3 * q + 1, 29)
            closes_month = 3 * q + 4
            closes = dt.date(year + (closes_month > 12), (closes_month - 1) % 12 + 1, 28)
            if opens <= day <= closes:
                return year, f"Q{q + 1}"
    raise AssertionError(day)


def reconcile(payslips, pay_codes, disbursements):
    """Report rows ``(employee, year, quarter, ote, owed, paid, variance)`` from plain tuples.

    ``payslips`` holds ``(employee_code, code, amount, end)``, ``pay_codes``
    ``(pay_code, treatment)`` and ``disbursements``
    ``(employee_code, payment_made, sgc_amount)``.
    """
    ote_mappings = defaultdict(int)
    for code, treatment in pay_codes:
        if treatment == "OTE":
            ote_mappings[code] += 1
    owed = defaultdict(lambda: [Decimal(0), Decimal(0)])
    paid = defaultdict(lambda: Decimal(0))
    for employee, code, amount, end in payslips:
        k = ote_mappings.get(code, 0)
        if k == 0:
            continue
        year, quarter = quarter_of(period_end(end))
        if employee is None:
            continue
        totals = owed[(employee, year, quarter)]
        if amount is not None:
            totals[0] += k * Decimal(amount)
            totals[1] += k * Decimal(amount) * RATE
    for employee, made, amount in disbursements:
        year, quarter = window_of(payment_day(made))
        if employee is None:
            continue
        paid[(employee, year, quarter)] += Decimal(amount) if amount is not None else Decimal(0)
    rows = []
    for key in set(owed) | set(paid):
        ote, payable = owed.get(key, (Decimal(0), Decimal(0)))
        disbursed = paid.get(key, Decimal(0))
        rows.append(
            (*key, *(v.quantize(CENT, ROUND_HALF_EVEN) for v in (ote, payable, disbursed, payable - disbursed)))
        )
    return rows
