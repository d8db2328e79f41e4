"""Workbooks built here, cell by cell, decoded and reconciled per file like a plain-Python reading."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile
from collections import Counter
from decimal import Decimal
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import functions as F

from quarterwise.plans import jobs
from quarterwise.sources import workbooks as wb
from quarterwise.sources import xlsx
from tests import brute
from tests.helpers import assert_same_rows, rows_of

D = Decimal
_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


class Date:
    """A cell holding an Excel date serial with a date number format."""

    def __init__(self, moment):
        self.moment = moment

    def serial(self) -> str:
        if isinstance(self.moment, dt.datetime):
            delta = self.moment - dt.datetime(1899, 12, 30)
            return repr(delta.days + delta.seconds / 86400)
        return str((self.moment - dt.date(1899, 12, 30)).days)


def build_xlsx(sheets: list[tuple[str, list[list]]], properties: str = "") -> bytes:
    """A minimal workbook: strings shared (every other one inline), numbers plain, dates styled."""
    strings: list[str] = []
    parts = {}
    for n, (_, rows) in enumerate(sheets, start=1):
        xml_rows = []
        for r, row in enumerate(rows, start=1):
            cells = []
            for c, v in enumerate(row):
                ref = f"{chr(65 + c)}{r}"
                if v is None:
                    continue
                if isinstance(v, Date):
                    cells.append(f'<c r="{ref}" s="1"><v>{v.serial()}</v></c>')
                elif isinstance(v, str) and len(strings) % 2:
                    strings.append(v)
                    cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
                elif isinstance(v, str):
                    strings.append(v)
                    cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
                else:
                    cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
        parts[f"xl/worksheets/sheet{n}.xml"] = (
            f'<worksheet xmlns="{_MAIN}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
        )
    shared = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings)
    parts["xl/sharedStrings.xml"] = f'<sst xmlns="{_MAIN}">{shared}</sst>'
    parts["xl/styles.xml"] = (
        f'<styleSheet xmlns="{_MAIN}"><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>'
    )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}">{properties}<sheets>'
        + "".join(f'<sheet name="{escape(name)}" sheetId="{n}" r:id="rId{n}"/>' for n, (name, _) in enumerate(sheets, 1))
        + "</sheets></workbook>"
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        + "".join(
            f'<Relationship Id="rId{n}" Type="{_REL}/worksheet" Target="worksheets/sheet{n}.xml"/>'
            for n in range(1, len(sheets) + 1)
        )
        + "</Relationships>"
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, xml in parts.items():
            z.writestr(name, xml)
    return buf.getvalue()


# Two made-up employer uploads.  The first has a notes column, a Notes sheet, date-styled cells
# and sheets out of order; the second repeats employee codes of the first, which must not mix.
FIRST = {
    "Payslips": [
        ["employee_code", "code", "amount", "end", "notes"],
        [1, "ORD", 1000, "2024-03-31", "ok"],
        [1, "ORD", 1000, "2024-03-31", None],
        [1, "ORD", 250.5, Date(dt.date(2024, 4, 1)), None],
        [1, "ord", 999, "2024-03-31", None],
        [None, "ORD", 5, "2024-01-01", None],
        [2, "ALLOW", 40, "TBC", "not OTE"],
        [2, "ORD", None, "2024-7-9", None],
    ],
    "Disbursements": [
        ["employee_code", "payment_made", "sgc_amount"],
        [1, "2024-01-28T23:59:59", 10],
        [1, Date(dt.datetime(2024, 4, 28, 0, 0)), 95.5],
        [3, "2024-10-29T00:00:00", 7.25],
    ],
    "Notes": [["anything"], ["at all"]],
    "PayCodes": [
        ["pay_code", "ote_treament"],
        ["ORD", "OTE"],
        ["ALLOW", "NON-OTE"],
        ["ord", "Not OTE"],
    ],
}
SECOND = {
    "PayCodes": [["ote_treament", "pay_code"], ["OTE", "ORD"], ["OTE", "ORD"]],
    "Payslips": [["end", "amount", "code", "employee_code"], ["2024-12-31", 100, "ORD", 1]],
    "Disbursements": [["employee_code", "sgc_amount", "payment_made"], [1, 19, "2025-01-28T00:00:00"]],
}


def _expected(path: str, book: dict) -> list[tuple]:
    def table(sheet, cols):
        header, *rows = book[sheet]
        out = []
        for row in rows:
            cells = dict(zip(header, row))
            out.append(tuple(_as_text(cells.get(c)) for c in cols))
        return out

    def number(v):
        return None if v is None else D(v)

    lines = [(e and int(e), c, number(a), end) for e, c, a, end in table("Payslips", wb.SHEET_COLUMNS["Payslips"])]
    codes = table("PayCodes", wb.SHEET_COLUMNS["PayCodes"])
    paid = [(e and int(e), m, number(a)) for e, m, a in table("Disbursements", wb.SHEET_COLUMNS["Disbursements"])]
    return [(path, *r) for r in brute.reconcile(lines, codes, paid)]


def _as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, Date):
        m = v.moment
        return m.strftime("%Y-%m-%dT%H:%M:%S") if isinstance(m, dt.datetime) else m.isoformat()
    return str(v)


@pytest.fixture()
def uploads(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "uploads")
    os.makedirs(folder)
    books = {}
    for name, book in (("first.xlsx", FIRST), ("second.xlsx", SECOND)):
        path = os.path.join(folder, name)
        with open(path, "wb") as f:
            f.write(build_xlsx(list(book.items())))
        books[name] = book
    files = wb.read_workbook_files(spark, folder)
    by_name = {os.path.basename(r.path): r.path for r in files.select("path").collect()}
    return files, {by_name[n]: b for n, b in books.items()}


def test_job_reconciles_each_workbook_alone(spark, uploads, scratch_dir):
    files, books = uploads
    report = jobs.reconcile_workbooks(spark, files, os.path.join(scratch_dir, "out"))
    expected = Counter(r for path, book in books.items() for r in _expected(path, book))
    assert_same_rows(rows_of(report), expected)
    # The CSV report reads back to the same rows.
    csv_back = spark.read.option("header", "true").csv(os.path.join(scratch_dir, "out", "report_csv"))
    assert csv_back.count() == sum(expected.values())


def test_scan_and_inventory(spark, uploads):
    files, books = uploads
    scanned = jobs.wb.scan_sheet(files, "Payslips")
    assert scanned.count() == sum(len(b["Payslips"]) - 1 for b in books.values())
    dated = scanned.where(F.col("amount") == "250.5").select("end").first()[0]
    assert dated == "2024-04-01"
    inventory = {(os.path.basename(r.path), r.sheet): r for r in wb.sheet_inventory(files).collect()}
    assert inventory[("first.xlsx", "Notes")].required is False
    assert inventory[("first.xlsx", "Payslips")].data_rows == 7
    assert inventory[("second.xlsx", "PayCodes")].missing_required == []


def test_missing_sheet_fails_the_job(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "short")
    os.makedirs(folder)
    with open(os.path.join(folder, "no_payments.xlsx"), "wb") as f:
        f.write(build_xlsx([("Payslips", FIRST["Payslips"]), ("PayCodes", FIRST["PayCodes"])]))
    files = wb.read_workbook_files(spark, folder)
    with pytest.raises(Exception, match="Disbursements"):
        jobs.reconcile_workbooks(spark, files, os.path.join(scratch_dir, "out"))


def test_missing_column_fails_the_job(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "nocol")
    os.makedirs(folder)
    book = dict(FIRST, PayCodes=[["pay_code"], ["ORD"]])
    with open(os.path.join(folder, "no_treatment.xlsx"), "wb") as f:
        f.write(build_xlsx(list(book.items())))
    files = wb.read_workbook_files(spark, folder)
    with pytest.raises(Exception, match="ote_treament"):
        jobs.reconcile_workbooks(spark, files, os.path.join(scratch_dir, "out"))


def test_awkward_workbooks_reconcile_exactly(spark, scratch_dir):
    """Made-up uploads: headers that repeat, break or differ in case, noon dates, fine amounts, text codes, 1904 dates."""
    header = ["employee_code", "code", "amount", "end", "notes", "Notes", "line\nbreak", "notes", "zz"]
    codes = ["PayCodes", [["pay_code", "ote_treament"], ["A", "OTE"]]]
    paid = ["Disbursements", [["employee_code", "payment_made", "sgc_amount"], ["E1", "2024-03-01T00:00:00", 1]]]
    noon = Date(dt.datetime(2024, 3, 31, 12))
    lines = ["Payslips", [header, ["E1", "A", 0.01499, noon, "a", "b", "c", "d", "e"]]]
    early = ["Payslips", [header[:4], ["7", "A", 100, Date(dt.date(2024, 3, 31) - dt.timedelta(days=1462))]]]
    folder = os.path.join(scratch_dir, "uploads")
    os.makedirs(folder)
    for name, book in (("a.xlsx", build_xlsx([lines, codes, paid])), ("b.xlsx", build_xlsx([early, codes, paid], '<workbookPr date1904="1"/>'))):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(book)
    files = wb.read_workbook_files(spark, folder)
    out = os.path.join(scratch_dir, "out")
    report = jobs.reconcile_workbooks(spark, files, out, employee_type="string")
    found = sorted((os.path.basename(r["path"]), *tuple(r)[1:6]) for r in report.collect())
    assert found == [
        ("a.xlsx", "E1", 2024, "Q1", D("0.01"), D("0.00")),
        ("b.xlsx", "7", 2024, "Q1", D("100.00"), D("9.50")),
        ("b.xlsx", "E1", 2024, "Q1", D("0.00"), D("0.00")),
    ]
    cells = wb.staged_rows(files).where("sheet = 'Payslips' and cells['code'] = 'A' and cells['zz'] = 'e'").first()["cells"]
    assert (cells["notes"], cells["Notes"], cells["notes (2)"], cells["end"]) == ("a", "b", "d", "2024-03-31")
    staged = spark.read.csv(f"{out}/staged/Payslips", header=True)
    assert staged.count() == 2 and "line break" in staged.columns
    again = jobs.reconcile_workbooks(spark, files.limit(0), out, mode="skip", employee_type="string")
    assert_same_rows(rows_of(again), rows_of(report))


def test_large_workbooks_are_decoded_by_several_tasks(spark):
    files = spark.createDataFrame([(f"report_{i}.xlsx", 8 << 20) for i in range(6)], "path string, length bigint")
    assert wb.spread_by_size(files).rdd.getNumPartitions() >= 6


def _sheet_rows(xml: str) -> list:
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as z:
        z.writestr("sheet.xml", xml)
    with zipfile.ZipFile(file) as z:
        return list(xlsx.iter_sheet_rows(z, "sheet.xml", ["shared"], {2}))


def test_rows_are_the_same_whichever_way_a_sheet_is_read(monkeypatch):
    rows = (
        '<row r="1"><c r="A1" t="inlineStr"><is><t>end</t></is></c><c r="B1" t="s"><v>0</v></c></row>\n'
        '<row r="2" spans="1:4"><c r="A2" s="2"><v>45000.5</v></c><c r="D2" s="1"><v>-0.00</v></c></row>'
        '<row r="4"/><row><c><v>007</v></c><c t="b"><v>1</v></c><c t="str"><f>A1</f><v>a&amp;b</v></c></row>'
        '<row r="9"><c r="A9" t="inlineStr"><is><t xml:space="preserve"> é </t></is></c><c r="B9"><v>12.50</v></c>'
        '<c r="C9" t="inlineStr"><is><t></t></is></c><c r="D9"><v>1E-3</v></c><c r="E9"><v></v></c></row>'
        '<row r="10"></row><row r="11"><c r="A11"><v>12345678901234567890</v></c></row><row r="12"/>'
    )
    expected = [
        (1, ["end", "shared"]), (2, ["2023-03-15", None, None, "0"]), (5, ["7", "TRUE", "a&b"]), (9, [" é ", "12.5", "", "0.001"]),
        (11, ["12345678901234567000"]),
    ]
    sheet = f'<worksheet xmlns="{_MAIN}"><sheetData>{rows}</sheetData><pageMargins left="1"/></worksheet>'
    prefixed = sheet.replace("</", "</x:").replace("<", "<x:").replace("<x:/x:", "</x:").replace("xmlns=", "xmlns:x=")
    commented = sheet.replace("</sheetData>", "<!-- </row> --></sheetData>")
    for chunk in (1 << 20, 150):
        monkeypatch.setattr(xlsx, "_CHUNK", chunk)
        for xml in (sheet, f'<?xml version="1.0" encoding="UTF-8"?>\n{sheet}', prefixed, commented):
            assert _sheet_rows(xml) == expected
        for damaged in (sheet[:-20], sheet.replace("</sheetData>", ""), sheet.replace("</c></row>", "</row>", 1)):
            with pytest.raises(xlsx.ET.ParseError):
                _sheet_rows(damaged)
