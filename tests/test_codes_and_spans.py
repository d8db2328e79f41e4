"""Pay codes that don't fit, payments one by one and spans of quarters, against brute-force versions."""

import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from statistics import median

from quarterwise.operators import audits, codes, payments, spans
from quarterwise.operators import reconcile as rc
from quarterwise.plans import jobs, reference_sql, reports
from quarterwise.sources.tables import load_payroll
from tests.helpers import assert_same_rows, duck, rows_of

D = Decimal


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def upper(text: str) -> str:
    return "".join(c.upper() if "a" <= c <= "z" else c for c in text)


def test_suggestions_equal_all_pairs(spark):
    rng = random.Random(5)
    known = ["ORD", "ord", "", "A", "é𝄞x", " ORD", "x" * 13, *("".join(rng.choice("abAB ") for _ in range(n)) for n in range(1, 40))]
    used = [None, "zzzzzzzz", "", "long note " * 60]
    for code in known:
        for _ in range(6):
            changed = list(code)
            for _ in range(rng.randint(0, 3)):
                at = rng.randint(0, len(changed))
                changed[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "B", "é", "𝄞"])
            used += ["".join(changed)] * rng.randint(1, 2)
    lines = spark.createDataFrame([(c,) for c in used], "code string")
    mappings = spark.createDataFrame([(c, "OTE" if i % 3 else None) for i, c in enumerate([*known, None, *known[:5]])], "pay_code string, ote_treament string")
    ote = {r["pay_code"] for r in mappings.collect() if r["ote_treament"]}
    counts = Counter(c for c in used if c is not None and c not in known)
    expected = Counter(
        (code, k, edits(upper(code), upper(k)), n, k in ote)
        for code, n in counts.items() for k in set(known) if edits(upper(code), upper(k)) <= 2
    )
    assert len(expected) > 100
    assert_same_rows(rows_of(codes.pay_code_suggestions(lines, mappings)), expected)


def test_suggestions_over_the_tables(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        t = load_payroll(spark, f"{data_dir}/{folder}")
        known = {r["pay_code"] for r in t.pay_codes.collect()} - {None}
        ote = {r["pay_code"] for r in t.pay_codes.where("ote_treament = 'OTE'").collect()}
        used = {r["code"]: r["count"] for r in t.payslips.groupBy("code").count().collect()}
        expected = Counter(
            (c, k, edits(upper(c), upper(k)), n, k in ote) for c, n in used.items() if c is not None and c not in known
            for k in known if abs(len(c) - len(k)) <= 2 and edits(upper(c), upper(k)) <= 2
        )
        assert_same_rows(rows_of(reports.pay_code_suggestions(spark, f"{data_dir}/{folder}")), expected)


def _payroll(spark, lines, paid):
    return (
        spark.createDataFrame(lines, "employee_code long, code string, amount decimal(18,4), end string"),
        spark.createDataFrame([("A", "OTE")], "pay_code string, ote_treament string"),
        spark.createDataFrame(paid, "employee_code long, payment_made string, sgc_amount decimal(18,4), payment_ref string"),
    )


def test_payments_and_debts_are_allocated_in_full(spark):
    """One employee has most payments; without negative amounts every part adds up on both sides."""
    rng = random.Random(6)
    lines = [(e, "A", D(rng.randint(0, 9999)), f"202{rng.randint(0, 3)}-0{rng.randint(1, 9)}-01") for e in [1] * 60 + [2] * 5 + [3]]
    paid = [(e, f"202{rng.randint(0, 3)}-0{rng.randint(1, 9)}-11T00:00:00", D(rng.randint(0, 300)), f"r{i}") for i, e in enumerate([1] * 400 + [2, 4])]
    tables = _payroll(spark, lines, paid)
    found = payments.payment_allocation(*tables).collect()
    by_payment, by_quarter, over = Counter(), Counter(), Counter()
    for r in found:
        assert r["allocated"] > 0
        if r["payment_ref"] is not None:
            by_payment[r["payment_ref"]] += r["allocated"]
        if r["quarter"] is not None:
            by_quarter[r["employee_code"], r["year"], r["quarter"]] += r["allocated"]
        if r["quarter"] is None or r["payment_ref"] is None:
            over[r["employee_code"], r["quarter"] is None] += 1
    assert by_payment == Counter({ref: amount for _, _, amount, ref in paid if amount})
    owed = {(r["employee_code"], r["year"], r["quarter"]): r["total_super_payable"] for r in rc.quarterly_payable(*tables[:2]).collect()}
    assert by_quarter == Counter({k: v for k, v in owed.items() if v})
    assert len({e for e, _ in over}) == len(over)


def test_refunds_are_made_up_for_first(spark):
    lines = [(1, "A", D(1000), "2024-01-31")]  # 95 owed
    paid = [(1, "2024-02-01T00:00:00", D(50), "a"), (1, "2024-02-02T00:00:00", D(-30), "b"), (1, "2024-02-03T00:00:00", D(40), "c"), (1, "2024-02-04T00:00:00", None, "d")]
    found = payments.payment_allocation(*_payroll(spark, lines, paid)).collect()
    assert {(r["quarter"], r["payment_ref"], r["allocated"]) for r in found} == {("Q1", "a", 50), ("Q1", "c", 10), ("Q1", None, 35)}


def test_interest_runs_from_the_last_day_of_the_window(spark):
    """95 owed for Q1 2024, due on 28 April: 40 in time, 30 ten days late, 25 never paid."""
    lines = [(1, "A", D(1000), "2024-01-31"), (2, "A", D(1000), "2024-01-31"), (3, "A", D("7.3"), "2024-01-31")]
    paid = [
        (1, "2024-04-28T23:59:59", D(40), "a"), (1, "2024-05-08T00:00:00", D(30), "b"), (2, "2024-03-01T00:00:00", D(95), "c"),
        (None, "2024-08-06T00:00:00", D(1), "d"),
    ]
    tables = _payroll(spark, lines, paid)
    found = {r["employee_code"]: r for r in payments.late_payment_interest(*tables).collect()}
    assert found.keys() == {1, 3}
    assert tuple(found[1])[3:] == (55, 25, round(D(30 * 10 + 25 * 100) / 3650, 2))
    assert found[3]["interest"] == D("0.02")
    # 10.4025 for 100 days is 0.285 exactly, which goes to the even cent; a little more does not.
    lines = [(1, "A", D("109.5"), "2024-01-31"), (2, "A", D("109.5001"), "2024-01-31")]
    close = payments.late_payment_interest(*_payroll(spark, lines, paid[3:]))
    assert {r["employee_code"]: r["interest"] for r in close.collect()} == {1: D("0.28"), 2: D("0.29")}


def test_unusual_amounts_equal_plain_medians(spark):
    """One code has most lines; the sign of amounts and the order of lines change nothing."""
    rng = random.Random(8)
    amounts = [None, D(0), D("0.0001"), *(D(rng.randint(-300, 300)) / 4 for _ in range(40)), D(5000), D(-90000)]
    lines = [(i, rng.choice(["A", "A", "A", "B", "b ", None]), rng.choice(amounts), None) for i in range(1500)]
    lines += [(1, "one", D(7), "x")] * 2 + [(1, "pair", D(1), "x"), (1, "pair", D(30), "x"), (1, "nil", D(0), "x")]
    sizes = {}
    for _, code, amount, _ in lines:
        if code is not None and amount:
            sizes.setdefault(code, []).append(abs(amount))
    usual = {code: median(found) for code, found in sizes.items()}
    expected = Counter(
        (*line, usual[line[1]], line[1] == "A") for line in lines
        if line[1] in usual and line[2] is not None and abs(line[2]) > 10 * usual[line[1]]
    )
    assert len(expected) > 10
    tables = _payroll(spark, lines, [])[:2]
    assert_same_rows(rows_of(audits.unusual_amounts(*tables)), expected)
    turned = tables[0].withColumn("amount", (-tables[0]["amount"] * 2).cast("decimal(18,4)")).orderBy("amount")
    assert audits.unusual_amounts(turned, tables[1]).count() == sum(expected.values())


def test_double_payments_equal_all_pairs(spark):
    rng = random.Random(7)
    first = date(2024, 1, 1)
    paid = [
        (rng.choice([1, 1, 1, 2, None]), f"{first + timedelta(rng.randint(0, 40))}T{rng.choice(['00', '23'])}:00:00", rng.choice([D(10), D(20), D(-5), None]), rng.choice(["a", "b", "c", None]))
        for _ in range(500)
    ]
    rows = sorted({r for r in paid if r[0] and r[2] and r[2] > 0}, key=lambda r: (r[1], r[3] is not None, r[3] or ""))
    expected = Counter()
    for i, r in enumerate(rows):
        earlier = [
            a for a in rows[:i]
            if (a[0], a[2]) == (r[0], r[2]) and (date.fromisoformat(r[1][:10]) - date.fromisoformat(a[1][:10])).days <= 7
            and (a[3] != r[3] or r[3] is None)
        ]
        if earlier:
            expected[(*r, len(earlier), earlier[0][1])] += 1
    assert len(expected) > 50
    assert_same_rows(rows_of(payments.probable_double_payments(_payroll(spark, [], paid)[2])), expected)


def test_double_payments_sort_once_per_order(spark, capsys):
    """A task keeps the rows of all its sorts at once: forwards, backwards and by reference are enough."""
    payments.probable_double_payments(_payroll(spark, [], [])[2]).explain()
    plan = capsys.readouterr().out
    assert plan.count(" Sort [") == 3 and "Aggregate" not in plan


def test_spans_are_within_two_percent(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    exact = {tuple(r[:4]): r[4] for r in duck(base).sql(reference_sql.EMPLOYEES_BY_SPAN_SQL).fetchall()}
    found = {tuple(r)[:4]: r["employees"] for r in jobs.employees_by_span(spark, base).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.02 * n for k, n in exact.items())


def test_empty_tables(spark):
    lines, mappings, paid = _payroll(spark, [], [])
    ledger = rc.reconciliation_ledger(lines, mappings, paid)
    for found in (
        payments.payment_allocation(lines, mappings, paid), payments.late_payment_interest(lines, mappings, paid),
        audits.unusual_amounts(lines, mappings), payments.probable_double_payments(paid), codes.pay_code_suggestions(lines, mappings),
        spans.pay_breaks(rc.quarterly_payable(lines, mappings)), spans.report_totals(ledger),
    ):
        assert found.collect() == []


def _mappings(spark, rows):
    return spark.createDataFrame(
        [(code, treatment, since and date.fromisoformat(since), until and date.fromisoformat(until)) for code, treatment, since, until in rows],
        "pay_code string, ote_treament string, valid_from date, valid_to date",
    )


def test_lines_take_the_mapping_valid_on_their_end(spark):
    lines = [(1, "A", D(100), e) for e in ("2023-01-31", "2023-02-01", "2023-12-31", "2024-01-01", None, "soon")] + [(1, None, D(1), "2023-02-01"), (1, "B", D(7), "2023-02-01")]
    tables = _payroll(spark, lines, [])
    dated = [("A", "OTE", "2023-02-01", "2023-12-31"), ("A", "OTE", "2023-12-31", "2023-12-31"), ("A", "Not OTE", "2024-01-01", None), (None, "OTE", None, None)]
    split = [("A", "OTE", "2023-02-01", "2023-06-30"), ("A", "OTE", "2023-07-01", "2023-12-31"), *dated[:0:-1]]
    for mappings in (dated, split):
        table = f"set_aside_{random.Random(str(mappings)).getrandbits(40)}"
        report = jobs.reconcile_by_dated_codes(tables[0], _mappings(spark, mappings), tables[2], table)
        assert [(r["year"], r["quarter"], r["total_ote"]) for r in report.collect()] == [(2023, "Q1", 100), (2023, "Q4", 200)]
        assert_same_rows(Counter(r["end"] for r in spark.table(table).collect()), Counter(["2023-01-31", None, "soon"]))


def test_undated_mappings_give_the_report(spark, small_dir):
    t = load_payroll(spark, small_dir)
    always = t.pay_codes.where("pay_code is not null").selectExpr("pay_code", "ote_treament", "null::date valid_from", "null::date valid_to")
    plain = reports.reconciliation_from_tables(spark, small_dir)
    coded = rc.reconcile(t.payslips.where("code is not null"), t.pay_codes, t.disbursements)
    found = jobs.reconcile_by_dated_codes(t.payslips, always, t.disbursements)
    assert_same_rows(rows_of(found), rows_of(coded))
    assert found.columns == plain.columns
