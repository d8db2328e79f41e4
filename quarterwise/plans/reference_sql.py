"""Reference SQL for the reconciliation queries, written for DuckDB.

Each constant is one self-contained statement over views named
``payslips``, ``pay_codes`` and ``disbursements``.  They state the rules
directly - payment windows as month and day ranges, rounding with
DuckDB's ``round_even`` - rather than the way the Spark plans compute
them, so a test that runs both checks one against the other.
Queries whose answer is approximate (sketches) or that write files have
no entry here.
"""

from __future__ import annotations

# A pay period end is Y-M-D text with a four-digit year and one- or two-digit month and day.
_PERIOD_END_DATE = (
    "CASE WHEN regexp_full_match(\"end\", '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
    "THEN CAST(try_strptime(\"end\", '%Y-%m-%d') AS DATE) END"
)

# A payment time is YYYY-MM-DDTHH:MM:SS with a literal T and nothing else.
_PAYMENT_TIME = (
    "CASE WHEN regexp_full_match(payment_made, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(payment_made, '%Y-%m-%dT%H:%M:%S') END"
)

# Quarter whose payment window holds day d: Q1 29 Jan-28 Apr, Q2 29 Apr-28 Jul,
# Q3 29 Jul-28 Oct, Q4 29 Oct-28 Jan; the year is the one the window opens in.
_WINDOW_QUARTER = """CASE
      WHEN (month(d) = 1 AND day(d) >= 29) OR month(d) IN (2, 3) OR (month(d) = 4 AND day(d) <= 28) THEN 'Q1'
      WHEN (month(d) = 4 AND day(d) >= 29) OR month(d) IN (5, 6) OR (month(d) = 7 AND day(d) <= 28) THEN 'Q2'
      WHEN (month(d) = 7 AND day(d) >= 29) OR month(d) IN (8, 9) OR (month(d) = 10 AND day(d) <= 28) THEN 'Q3'
      ELSE 'Q4' END"""
_WINDOW_YEAR = "CAST(year(d) - CASE WHEN month(d) = 1 AND day(d) <= 28 THEN 1 ELSE 0 END AS BIGINT)"

_DATED_LINES = f"""dated_lines AS (
  SELECT *, {_PERIOD_END_DATE} AS end_date FROM payslips
)"""

_PAYABLE_LINES = f"""{_DATED_LINES},
payable_lines AS (
  SELECT l.employee_code, l.code, l.amount, l."end", l.payslip_id,
         c.pay_code, c.ote_treament, c.description,
         CAST(l.amount * 0.095 AS DECIMAL(38,8)) AS super_payable,
         'Q' || CAST(quarter(l.end_date) AS VARCHAR) AS quarter,
         CAST(year(l.end_date) AS BIGINT) AS year
  FROM dated_lines l JOIN pay_codes c ON l.code IS NOT DISTINCT FROM c.pay_code
  WHERE c.ote_treament = 'OTE'
)"""

_TAGGED_PAYMENTS = f"""payment_days AS (
  SELECT *, CAST({_PAYMENT_TIME} AS DATE) AS d FROM disbursements
),
tagged_payments AS (
  SELECT employee_code, payment_made, sgc_amount, payment_ref,
         {_WINDOW_YEAR} AS year, {_WINDOW_QUARTER} AS quarter
  FROM payment_days
)"""

_QUARTERLY = f"""{_PAYABLE_LINES},
{_TAGGED_PAYMENTS},
quarterly_payable AS (
  SELECT employee_code, year, quarter,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(38,4)) AS total_ote,
         CAST(coalesce(sum(super_payable), 0) AS DECIMAL(38,8)) AS total_super_payable
  FROM payable_lines WHERE employee_code IS NOT NULL
  GROUP BY employee_code, year, quarter
),
quarterly_disbursed AS (
  SELECT employee_code, year, quarter,
         CAST(coalesce(sum(sgc_amount), 0) AS DECIMAL(38,4)) AS total_disbursed
  FROM tagged_payments WHERE employee_code IS NOT NULL
  GROUP BY employee_code, year, quarter
),
ledger AS (
  SELECT coalesce(p.employee_code, d.employee_code) AS employee_code,
         coalesce(p.year, d.year) AS year,
         coalesce(p.quarter, d.quarter) AS quarter,
         p.total_ote, p.total_super_payable, d.total_disbursed
  FROM quarterly_payable p FULL OUTER JOIN quarterly_disbursed d
    ON p.employee_code = d.employee_code AND p.year = d.year AND p.quarter = d.quarter
),
filled AS (
  SELECT employee_code, year, quarter,
         CAST(coalesce(total_ote, 0) AS DECIMAL(38,4)) AS total_ote,
         CAST(coalesce(total_super_payable, 0) AS DECIMAL(38,8)) AS total_super_payable,
         CAST(coalesce(total_disbursed, 0) AS DECIMAL(38,4)) AS total_disbursed
  FROM ledger
),
variance AS (
  SELECT *, CAST(total_super_payable - total_disbursed AS DECIMAL(38,8)) AS variance FROM filled
),
report AS (
  SELECT employee_code, year, quarter,
         CAST(round_even(total_ote, 2) AS DECIMAL(38,2)) AS total_ote,
         CAST(round_even(total_super_payable, 2) AS DECIMAL(38,2)) AS total_super_payable,
         CAST(round_even(total_disbursed, 2) AS DECIMAL(38,2)) AS total_disbursed,
         CAST(round_even(variance, 2) AS DECIMAL(38,2)) AS variance
  FROM variance
)"""


def _with(ctes: str, select: str) -> str:
    return f"WITH {ctes}\n{select}"


def _round2(expr: str) -> str:
    return f"CAST(round_even({expr}, 2) AS DECIMAL(38,2))"


RECONCILIATION_SQL = _with(_QUARTERLY, "SELECT * FROM report ORDER BY employee_code, year, quarter")


def reconciliation_sql_over(payslips: str, pay_codes: str, disbursements: str) -> str:
    """The report statement over inputs given as SELECT statements instead of views."""
    inputs = (
        f"payslips AS ({payslips}),\npay_codes AS ({pay_codes}),\n"
        f"disbursements AS ({disbursements})"
    )
    return _with(f"{inputs},\n{_QUARTERLY}", "SELECT * FROM report")


SUM_PAYABLE_SQL = _with(
    _QUARTERLY,
    "SELECT employee_code, year, quarter, total_ote AS amount, "
    "total_super_payable AS super_payable FROM quarterly_payable",
)
SUM_DISBURSED_SQL = _with(
    _QUARTERLY,
    "SELECT employee_code, year, quarter, total_disbursed AS sgc_amount FROM quarterly_disbursed",
)
QUARTERLY_PAYABLE_SQL = _with(_QUARTERLY, "SELECT * FROM quarterly_payable")
QUARTERLY_DISBURSED_SQL = _with(_QUARTERLY, "SELECT * FROM quarterly_disbursed")
OWED_AND_PAID_SQL = _with(_QUARTERLY, "SELECT * FROM ledger")
ZERO_FILLED_SQL = _with(_QUARTERLY, "SELECT * FROM filled")
VARIANCE_COLUMN_SQL = _with(_QUARTERLY, "SELECT employee_code, year, quarter, variance FROM variance")
QUARTERLY_VARIANCE_SQL = _with(_QUARTERLY, "SELECT * FROM variance")

REPORT_POSITIONS_SQL = _with(
    _QUARTERLY,
    "SELECT CAST(row_number() OVER (ORDER BY employee_code, year, quarter) AS BIGINT) AS position, "
    "* FROM report",
)
UNDERPAID_QUARTERS_SQL = _with(_QUARTERLY, "SELECT * FROM report WHERE variance > 0")
OVERPAID_QUARTERS_SQL = _with(_QUARTERLY, "SELECT * FROM report WHERE variance < 0")

EMPLOYEE_VARIANCE_TOTALS_SQL = _with(
    _QUARTERLY,
    f"""SELECT employee_code, count(*) AS periods,
       count(*) FILTER (WHERE variance > 0) AS underpaid_periods,
       {_round2('sum(total_super_payable)')} AS total_super_payable,
       {_round2('sum(total_disbursed)')} AS total_disbursed,
       {_round2('sum(variance)')} AS net_variance
FROM variance GROUP BY employee_code""",
)

QUARTER_SUMMARY_SQL = _with(
    _QUARTERLY,
    f"""SELECT year, quarter, count(*) AS employees,
       count(*) FILTER (WHERE variance > 0) AS underpaid,
       {_round2('sum(total_ote)')} AS total_ote,
       {_round2('sum(total_super_payable)')} AS total_super_payable,
       {_round2('sum(total_disbursed)')} AS total_disbursed,
       {_round2('coalesce(sum(variance) FILTER (WHERE variance > 0), 0)')} AS shortfall
FROM variance GROUP BY year, quarter""",
)

TOP_SHORTFALLS_SQL = _with(
    _QUARTERLY,
    """SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY variance DESC, employee_code, year, quarter) AS BIGINT) AS rank, *
  FROM report
) WHERE rank <= 100""",
)

RUNNING_VARIANCE_SQL = _with(
    _QUARTERLY,
    f"""SELECT employee_code, year, quarter, {_round2('variance')} AS variance,
       {_round2('sum(variance) OVER (PARTITION BY employee_code ORDER BY year, quarter ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')} AS cumulative_variance
FROM variance""",
)

LATE_PAYMENT_SUSPECTS_SQL = _with(
    _QUARTERLY,
    """SELECT r.employee_code, r.year, r.quarter, r.variance, n.variance AS next_variance
FROM report r JOIN report n
  ON n.employee_code = r.employee_code
 AND ((r.quarter = 'Q4' AND n.quarter = 'Q1' AND n.year = r.year + 1)
   OR (r.quarter <> 'Q4' AND n.year = r.year
       AND n.quarter = 'Q' || CAST(CAST(substr(r.quarter, 2, 1) AS INTEGER) + 1 AS VARCHAR)))
WHERE r.variance > 0 AND n.variance < 0""",
)

EMPLOYEES_NEVER_PAID_SQL = _with(
    _QUARTERLY,
    f"""SELECT employee_code, {_round2('sum(total_ote)')} AS total_ote,
       {_round2('sum(total_super_payable)')} AS total_super_payable
FROM quarterly_payable
WHERE employee_code NOT IN (SELECT employee_code FROM disbursements WHERE employee_code IS NOT NULL)
GROUP BY employee_code""",
)

PAYABLE_BY_PAY_CODE_SQL = _with(
    _PAYABLE_LINES,
    f"""SELECT pay_code, year, quarter, count(*) AS lines,
       {_round2('coalesce(sum(amount), 0)')} AS total_ote,
       {_round2('coalesce(sum(super_payable), 0)')} AS total_super_payable
FROM payable_lines GROUP BY pay_code, year, quarter""",
)

OTE_FILTER_SQL = "SELECT * FROM pay_codes WHERE ote_treament = 'OTE'"

SUPER_PAYABLE_SQL = (
    "SELECT *, CAST(amount * 0.095 AS DECIMAL(38,8)) AS super_payable FROM payslips"
)

TAG_EARNING_PERIOD_SQL = _with(
    _DATED_LINES,
    """SELECT employee_code, code, amount, "end", payslip_id,
       CAST(year(end_date) AS BIGINT) AS year,
       'Q' || CAST(quarter(end_date) AS VARCHAR) AS quarter
FROM dated_lines""",
)

TAG_PAYMENT_PERIOD_SQL = _with(_TAGGED_PAYMENTS, "SELECT * FROM tagged_payments")

PAYCODE_JOIN_SQL = """SELECT l.*, c.*
FROM payslips l JOIN pay_codes c ON l.code IS NOT DISTINCT FROM c.pay_code"""

PAYABLE_LINES_SQL = _with(_PAYABLE_LINES, "SELECT * FROM payable_lines")

ROUND_MONEY_SQL = """SELECT employee_code, amount,
       CAST(amount * 0.095 AS DECIMAL(38,8)) AS super_payable,
       CAST(round_even(CAST(amount * 0.095 AS DECIMAL(38,8)), 2) AS DECIMAL(38,2)) AS rounded
FROM payslips WHERE amount IS NOT NULL"""

PARSE_PERIOD_END_SQL = f"""SELECT "end", end_date, end_date IS NOT NULL AS valid
FROM (SELECT DISTINCT "end", {_PERIOD_END_DATE} AS end_date FROM payslips)"""

CALENDAR_QUARTER_SQL = f"""SELECT "end", 'Q' || CAST(quarter(end_date) AS VARCHAR) AS quarter
FROM (SELECT DISTINCT "end", {_PERIOD_END_DATE} AS end_date FROM payslips) WHERE end_date IS NOT NULL"""

CALENDAR_YEAR_SQL = f"""SELECT "end", CAST(year(end_date) AS BIGINT) AS year
FROM (SELECT DISTINCT "end", {_PERIOD_END_DATE} AS end_date FROM payslips) WHERE end_date IS NOT NULL"""

_DISTINCT_PAYMENT_DAYS = f"""payment_texts AS (
  SELECT DISTINCT payment_made, {_PAYMENT_TIME} AS paid_at FROM disbursements
),
valid_days AS (
  SELECT payment_made, CAST(paid_at AS DATE) AS d FROM payment_texts WHERE paid_at IS NOT NULL
)"""

PARSE_PAYMENT_TIME_SQL = _with(
    _DISTINCT_PAYMENT_DAYS,
    "SELECT payment_made, paid_at, paid_at IS NOT NULL AS valid FROM payment_texts",
)
PAYMENT_DAY_SQL = _with(_DISTINCT_PAYMENT_DAYS, "SELECT payment_made, d AS payment_day FROM valid_days")
PAYMENT_QUARTER_SQL = _with(
    _DISTINCT_PAYMENT_DAYS, f"SELECT payment_made, {_WINDOW_QUARTER} AS quarter FROM valid_days"
)
PAYMENT_YEAR_SQL = _with(
    _DISTINCT_PAYMENT_DAYS, f"SELECT payment_made, {_WINDOW_YEAR} AS year FROM valid_days"
)

PAYMENT_WINDOW_BOUNDS_SQL = _with(
    _DISTINCT_PAYMENT_DAYS,
    f"""SELECT payment_made,
       CAST(make_date(CAST(y AS INTEGER), m, 29) AS DATE) AS window_start,
       CAST(make_date(CAST(y AS INTEGER), m, 28) + INTERVAL 3 MONTH AS DATE) AS window_end
FROM (
  SELECT payment_made, {_WINDOW_YEAR} AS y,
         CAST(substr({_WINDOW_QUARTER}, 2, 1) AS INTEGER) * 3 - 2 AS m
  FROM valid_days
)""",
)

IN_PAYMENT_WINDOW_SQL = _with(
    _DISTINCT_PAYMENT_DAYS,
    f"""SELECT payment_made, q.quarter, ({_WINDOW_QUARTER}) = q.quarter AS in_window
FROM valid_days, (VALUES ('Q1'), ('Q2'), ('Q3'), ('Q4')) AS q(quarter)""",
)

GRACE_PERIOD_PAYMENTS_SQL = _with(
    _TAGGED_PAYMENTS,
    """SELECT employee_code, payment_made, sgc_amount, payment_ref, calendar_year, calendar_quarter, year, quarter
FROM (
  SELECT t.*, CAST(year(d) AS BIGINT) AS calendar_year, 'Q' || CAST(quarter(d) AS VARCHAR) AS calendar_quarter
  FROM (SELECT *, CAST(substr(payment_made, 1, 10) AS DATE) AS d FROM tagged_payments) t
) WHERE calendar_quarter <> quarter""",
)

UNKNOWN_PAY_CODE_LINES_SQL = """SELECT code, count(*) AS lines,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,4)) AS total_amount,
       count(DISTINCT employee_code) AS employees
FROM payslips l
WHERE NOT EXISTS (SELECT 1 FROM pay_codes c WHERE c.pay_code IS NOT DISTINCT FROM l.code)
GROUP BY code"""

DUPLICATE_PAY_CODES_SQL = """SELECT pay_code, count(*) AS rows,
       count(*) FILTER (WHERE ote_treament = 'OTE') AS ote_rows,
       count(DISTINCT ote_treament) + max(CASE WHEN ote_treament IS NULL THEN 1 ELSE 0 END) AS treatments
FROM pay_codes GROUP BY pay_code HAVING count(*) > 1"""

DROPPED_NULL_EMPLOYEE_SQL = _with(
    _PAYABLE_LINES,
    """SELECT 'payslips' AS source, count(*) AS rows, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,4)) AS amount
FROM payable_lines WHERE employee_code IS NULL
UNION ALL
SELECT 'disbursements', count(*), CAST(coalesce(sum(sgc_amount), 0) AS DECIMAL(38,4))
FROM disbursements WHERE employee_code IS NULL""",
)

REPEATED_PAYSLIP_LINES_SQL = """SELECT employee_code, code, amount, "end", payslip_id, count(*) AS copies
FROM payslips GROUP BY ALL HAVING count(*) > 1"""

REPEATED_DISBURSEMENTS_SQL = """SELECT employee_code, payment_made, sgc_amount, payment_ref, count(*) AS copies
FROM disbursements GROUP BY ALL HAVING count(*) > 1"""

TREATMENT_BREAKDOWN_SQL = """SELECT c.ote_treament, count(*) AS lines,
       CAST(coalesce(sum(l.amount), 0) AS DECIMAL(38,4)) AS total_amount,
       coalesce(c.ote_treament = 'OTE', false) AS counts_as_ote
FROM payslips l JOIN pay_codes c ON l.code IS NOT DISTINCT FROM c.pay_code
GROUP BY c.ote_treament"""

INPUT_VALIDATION_SQL = _with(
    _DATED_LINES,
    f"""SELECT 'payslips' AS source, employee_code, "end" AS value,
       EXISTS (SELECT 1 FROM pay_codes c WHERE c.pay_code IS NOT DISTINCT FROM l.code
               AND c.ote_treament = 'OTE') AS blocking
FROM dated_lines l WHERE end_date IS NULL
UNION ALL
SELECT 'disbursements', employee_code, payment_made, true
FROM disbursements WHERE ({_PAYMENT_TIME}) IS NULL""",
)

# Amounts laid end to end: an amount counts as far as it lifts the running total above 0 and all earlier totals.
PAYMENT_ALLOCATION_SQL = _with(
    f"""{_QUARTERLY},
owed_totals AS (
  SELECT employee_code, year, quarter,
         sum(total_super_payable) OVER (PARTITION BY employee_code ORDER BY year, quarter) AS total
  FROM quarterly_payable
),
owed AS (
  SELECT *, greatest(0, max(total) OVER (PARTITION BY employee_code ORDER BY year, quarter)) AS high,
         greatest(0, coalesce(max(total) OVER (PARTITION BY employee_code ORDER BY year, quarter
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS low
  FROM owed_totals
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY employee_code ORDER BY substr(payment_made, 1, 10), sgc_amount NULLS FIRST,
                                                                    payment_made, payment_ref NULLS FIRST) AS place
  FROM tagged_payments WHERE employee_code IS NOT NULL
),
paid_totals AS (
  SELECT *, sum(CAST(coalesce(sgc_amount, 0) AS DECIMAL(38,8))) OVER (PARTITION BY employee_code ORDER BY place) AS total
  FROM placed
),
paid AS (
  SELECT *, greatest(0, max(total) OVER (PARTITION BY employee_code ORDER BY place)) AS high,
         greatest(0, coalesce(max(total) OVER (PARTITION BY employee_code ORDER BY place
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS low
  FROM paid_totals
),
most AS (SELECT employee_code, max(high) AS high FROM paid GROUP BY employee_code),
due AS (SELECT employee_code, max(high) AS high FROM owed GROUP BY employee_code)""",
    """SELECT employee_code, year, quarter, payment_made, sgc_amount, payment_ref, CAST(allocated AS DECIMAL(38,8)) AS allocated
FROM (
  SELECT p.employee_code, o.year, o.quarter, payment_made, sgc_amount, payment_ref,
         least(p.high, o.high) - greatest(p.low, o.low) AS allocated
  FROM paid p JOIN owed o ON p.employee_code = o.employee_code AND p.low < o.high AND o.low < p.high
  UNION ALL
  SELECT p.employee_code, NULL, NULL, payment_made, sgc_amount, payment_ref, p.high - greatest(p.low, coalesce(d.high, 0))
  FROM paid p LEFT JOIN due d ON p.employee_code = d.employee_code
  UNION ALL
  SELECT o.employee_code, year, quarter, NULL, NULL, NULL, o.high - greatest(o.low, coalesce(m.high, 0))
  FROM owed o LEFT JOIN most m ON o.employee_code = m.employee_code
) WHERE allocated > 0""",
)

# Interest at 10% a year; a part is due on the 28th of the month after its quarter.
LATE_PAYMENT_INTEREST_SQL = f"""WITH parts AS (
  SELECT *, make_date(year + CASE quarter WHEN 'Q4' THEN 1 ELSE 0 END,
                      CASE quarter WHEN 'Q1' THEN 4 WHEN 'Q2' THEN 7 WHEN 'Q3' THEN 10 ELSE 1 END, 28) AS due,
         CAST(substr(coalesce(payment_made, (SELECT max(payment_made) FROM disbursements)), 1, 10) AS DATE) AS settled
  FROM ({PAYMENT_ALLOCATION_SQL}) WHERE year IS NOT NULL
),
sums AS (
  SELECT employee_code, year, quarter, sum(allocated) AS late_amount,
         coalesce(sum(allocated) FILTER (payment_made IS NULL), 0) AS still_owed,
         -- in units of a hundred-millionth, at a tenth a year
         sum(CAST(allocated * 100000000 AS HUGEINT) * (settled - due)) AS units
  FROM parts WHERE settled > due GROUP BY ALL
),
cents AS (SELECT *, CAST(units // 3650000000 AS HUGEINT) AS whole, CAST(units % 3650000000 AS HUGEINT) AS rest FROM sums)
SELECT employee_code, year, quarter,
       CAST(round_even(late_amount, 2) AS DECIMAL(38,2)) AS late_amount,
       CAST(round_even(still_owed, 2) AS DECIMAL(38,2)) AS still_owed,
       CAST((whole + CASE WHEN 2 * rest > 3650000000 OR (2 * rest = 3650000000 AND whole % 2 = 1) THEN 1 ELSE 0 END)
            AS DECIMAL(36,0)) * 0.01 AS interest
FROM cents"""

UNUSUAL_AMOUNTS_SQL = """WITH placed AS (
  SELECT code, abs(amount) AS size, row_number() OVER (PARTITION BY code ORDER BY abs(amount)) AS place,
         count(*) OVER (PARTITION BY code) AS lines
  FROM payslips WHERE code IS NOT NULL AND amount <> 0
),
usual AS (
  SELECT code, CAST((min(size) + max(size)) * 0.5 AS DECIMAL(38,5)) AS usual_amount
  FROM placed WHERE place IN ((lines + 1) // 2, lines // 2 + 1) GROUP BY code
)
SELECT p.*, usual_amount, p.code IN (SELECT pay_code FROM pay_codes WHERE pay_code IS NOT NULL AND ote_treament = 'OTE') AS ote
FROM payslips p JOIN usual u ON p.code = u.code WHERE abs(amount) > 10 * usual_amount"""

PROBABLE_DOUBLE_PAYMENTS_SQL = """WITH made AS (
  SELECT DISTINCT employee_code, payment_made, sgc_amount, payment_ref, CAST(substr(payment_made, 1, 10) AS DATE) AS d
  FROM disbursements WHERE employee_code IS NOT NULL AND sgc_amount > 0
)
SELECT b.employee_code, b.payment_made, b.sgc_amount, b.payment_ref,
       count(*) AS earlier_payments, min(a.payment_made) AS first_made
FROM made a JOIN made b ON a.employee_code = b.employee_code AND a.sgc_amount = b.sgc_amount AND b.d - a.d BETWEEN 0 AND 7
WHERE coalesce(a.payment_ref <> b.payment_ref, true)
  AND (a.payment_made < b.payment_made
       OR (a.payment_made = b.payment_made AND b.payment_ref IS NOT NULL AND (a.payment_ref IS NULL OR a.payment_ref < b.payment_ref)))
GROUP BY b.employee_code, b.payment_made, b.sgc_amount, b.payment_ref"""

PAY_BREAKS_SQL = _with(
    f"""{_QUARTERLY},
numbered AS (SELECT employee_code, year * 4 + CAST(substr(quarter, 2) AS BIGINT) - 1 AS n FROM quarterly_payable),
firsts AS (SELECT * FROM numbered a WHERE NOT EXISTS (FROM numbered b WHERE b.employee_code = a.employee_code AND b.n = a.n - 1)),
lasts AS (SELECT * FROM numbered a WHERE NOT EXISTS (FROM numbered b WHERE b.employee_code = a.employee_code AND b.n = a.n + 1)),
runs AS (
  SELECT f.employee_code, f.n AS a, min(l.n) AS z
  FROM firsts f JOIN lasts l ON f.employee_code = l.employee_code AND l.n >= f.n GROUP BY f.employee_code, f.n
)""",
    """SELECT employee_code, a // 4 AS from_year, 'Q' || (a % 4 + 1) AS from_quarter, z // 4 AS to_year, 'Q' || (z % 4 + 1) AS to_quarter,
       z - a + 1 AS quarters, (SELECT min(n.a) FROM runs n WHERE n.employee_code = r.employee_code AND n.a > r.z) - z - 1 AS gap_quarters
FROM runs r""",
)

EMPLOYEES_BY_SPAN_SQL = _with(
    f"""{_PAYABLE_LINES},
numbered AS (
  SELECT DISTINCT employee_code, year, quarter, year * 4 + CAST(substr(quarter, 2) AS BIGINT) AS n
  FROM payable_lines WHERE employee_code IS NOT NULL
),
quarters AS (SELECT DISTINCT year, quarter, n FROM numbered)""",
    """SELECT a.year AS from_year, a.quarter AS from_quarter, z.year AS to_year, z.quarter AS to_quarter,
       CAST(count(DISTINCT e.employee_code) AS DOUBLE) AS employees
FROM quarters a JOIN quarters z ON a.n <= z.n JOIN numbered e ON e.n BETWEEN a.n AND z.n
GROUP BY ALL""",
)

_TOTALS = "count(*) AS periods, " + ", ".join(
    f"{_round2(f'sum({c})')} AS {c}" for c in ("total_ote", "total_super_payable", "total_disbursed", "variance")
)
REPORT_TOTALS_SQL = _with(
    _QUARTERLY,
    f"""SELECT 'employee' AS level, employee_code, NULL AS year, NULL AS quarter, {_TOTALS} FROM variance GROUP BY employee_code
UNION ALL SELECT 'quarter', NULL, year, quarter, {_TOTALS} FROM variance GROUP BY year, quarter
UNION ALL SELECT 'year', NULL, year, NULL, {_TOTALS} FROM variance GROUP BY year
UNION ALL SELECT 'overall', NULL, NULL, NULL, {_TOTALS} FROM variance HAVING count(*) > 0""",
)

UNPAID_QUARTERS_SQL = _with(
    f"""{_QUARTERLY},
closing AS (
  SELECT *, CAST(make_date(CAST(year AS INTEGER), CAST(substr(quarter, 2) AS INTEGER) * 3 - 2, 28) + INTERVAL 3 MONTH AS DATE) AS closed_on
  FROM filled WHERE total_super_payable > 0 AND total_disbursed <= 0
)""",
    f"""SELECT employee_code, year, quarter, closed_on, {_round2("total_super_payable")} AS total_super_payable
FROM closing WHERE closed_on < (SELECT max(d) FROM payment_days)""",
)
