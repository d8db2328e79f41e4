"""Reading and writing the cells of one ``.xlsx`` file.

An ``.xlsx`` file is a zip of XML parts.  This module turns one file's
worksheets into rows of cell texts and writes one sheet of rows back.  It
is a per-file helper that Spark calls inside ``mapInPandas``: everything
after the cells are read - binding headers, typing, reconciling - happens
in Spark.

Cell text follows what a user sees in the sheet:

* shared and inline strings keep their exact text, blanks and case;
* numbers give their shortest decimal text (``1200``, ``577.25``);
* booleans give ``TRUE`` / ``FALSE``;
* numbers with a date style (1900 date system) give ``YYYY-MM-DD``, or
  ``YYYY-MM-DDTHH:MM:SS`` when they carry a time of day or sit in a
  column whose header names a time (``payment_made``);
* absent cells are ``None``.
"""

from __future__ import annotations

import codecs
import datetime as dt
import functools
import io
import itertools
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

# Built-in number formats that display a date or time (ECMA-376 Part 1, 18.8.30).
DATE_FORMAT_IDS = frozenset({14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47})

# Headers whose date cells are shown with their time of day.
TIME_HEADERS = frozenset({"payment_made"})
# Header of the column that holds days, whatever time a date cell has.
DAY_HEADER = "end"

_EPOCH = dt.datetime(1899, 12, 30)
_EARLY_EPOCH = dt.datetime(1899, 12, 31)
_REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
# Numbers that a double keeps digit by digit.
_SHORT_NUMBER = re.compile(r"(?=.{1,15}\Z)-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?")
# A cell as most programs write it: reference, style, type and value, with nothing escaped.
_PLAIN_CELL = re.compile(
    r'<c r="([A-Z]+)[0-9]+"(?: s="([0-9]+)")?(?: t="([A-Za-z]+)")?>'
    r'(?:<v>([^<&\r]*)</v>|<is><t(?: xml:space="preserve")?>([^<&\r]*)</t></is>)</c>'
)
_PLAIN_ROW = re.compile(r'\s*<row r="([0-9]+)"(?: [A-Za-z0-9:]+="[^"<&>]*")*>')
_CHUNK = 1 << 20
_QUOTED = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')


class WorkbookError(ValueError):
    """A workbook lacks a sheet or cannot be read."""


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


@functools.cache
def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def _column_letters(index: int) -> str:
    letters = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        letters = chr(65 + rem) + letters
    return letters


def number_text(v: str) -> str:
    """Shortest decimal text of a stored number, without exponent or trailing ``.0``."""
    if _SHORT_NUMBER.fullmatch(v):
        text = v.rstrip("0").rstrip(".") if "." in v else v
        return "0" if text == "-0" else text
    f = float(v)
    if f.is_integer() and abs(f) < 2**53:
        return str(int(f))
    text = format(Decimal(repr(f)), "f")
    return text.rstrip("0").rstrip(".") if "." in text else text


def serial_to_datetime(serial: float) -> dt.datetime:
    """Wall-clock time of a 1900-system serial, to the nearest second."""
    base = _EPOCH if serial >= 61 else _EARLY_EPOCH
    return base + dt.timedelta(seconds=round(serial * 86400))


def _serial_shift(z: zipfile.ZipFile) -> int:
    """Days between the workbook's date system and the one of 1900: 1462 where it counts from 1904."""
    for el in ET.fromstring(z.read("xl/workbook.xml")).iter():
        if _local(el.tag) == "workbookPr" and el.get("date1904", "0") in ("1", "true"):
            return 1462
    return 0


def _is_date_format(code: str) -> bool:
    stripped = _QUOTED.sub("", code).lower()
    return any(ch in stripped for ch in "dmyhs") and "general" not in stripped


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indices of cell styles whose number format shows a date."""
    try:
        root = ET.fromstring(z.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    for el in root.iter():
        if _local(el.tag) == "numFmt":
            custom[int(el.get("numFmtId", "0"))] = el.get("formatCode", "")
    styles = set()
    for el in root:
        if _local(el.tag) != "cellXfs":
            continue
        for i, xf in enumerate(x for x in el if _local(x.tag) == "xf"):
            fid = int(xf.get("numFmtId", "0"))
            if fid in DATE_FORMAT_IDS or (fid in custom and _is_date_format(custom[fid])):
                styles.add(i)
    return styles


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    try:
        data = z.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    out = []
    for el in ET.fromstring(data):
        if _local(el.tag) == "si":
            out.append(_string_item(el))
    return out


def _string_item(el: ET.Element) -> str:
    """Text of a string item: its ``t`` or its runs' ``t``, phonetic runs left out."""
    parts = []
    for child in el:
        name = _local(child.tag)
        if name == "t":
            parts.append(child.text or "")
        elif name == "r":
            parts.extend(t.text or "" for t in child if _local(t.tag) == "t")
    return "".join(parts)


def sheet_parts(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """``(sheet name, part path)`` of every worksheet, in workbook order."""
    rels = {}
    for el in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")):
        target = el.get("Target", "")
        target = target.lstrip("/") if target.startswith("/") else "xl/" + target
        rels[el.get("Id")] = target
    out = []
    for el in ET.fromstring(z.read("xl/workbook.xml")).iter():
        if _local(el.tag) == "sheet":
            out.append((el.get("name"), rels.get(el.get(_REL_ID), "")))
    return out


def _cell_text(kind, style, v, inline, strings: list[str], date_styles: set[int], column: str | None, days: int):
    if kind == "inlineStr":
        return inline
    if v is None:
        return None
    if kind == "n" and not (style and date_styles and int(style) in date_styles):
        return number_text(v)
    if kind == "s":
        return strings[int(v)]
    if kind in ("str", "e", "d"):
        return v
    if kind == "b":
        return "TRUE" if v.strip() == "1" else "FALSE"
    if int(style or 0) in date_styles:
        moment = serial_to_datetime(float(v) + days)
        if column in TIME_HEADERS or column != DAY_HEADER and moment.time() != dt.time(0):
            return moment.strftime("%Y-%m-%dT%H:%M:%S")
        return moment.strftime("%Y-%m-%d")
    return number_text(v)


def _row_cells(row: ET.Element) -> Iterator[tuple]:
    """Column letters, style, type, value and inline text of each cell of a ``row`` element."""
    for c in row:
        if _local(c.tag) != "c":
            continue
        v = inline = None
        for child in c:
            name = _local(child.tag)
            if name == "v":
                v = child.text
            elif name == "is":
                inline = _string_item(child)
        ref = _CELL_REF.match(c.get("r", ""))
        yield ref and ref.group(1), c.get("s"), c.get("t", "n"), v, inline


def _xml_rows(f) -> Iterator[tuple]:
    """``(row number or None, cells)`` of every row, whatever form the XML has."""
    for _, el in ET.iterparse(f, events=("end",)):
        if _local(el.tag) == "row":
            yield el.get("r"), _row_cells(el)
            el.clear()


def _is_plain(f) -> bool:
    """True for UTF-8 without prefixed rows, comments, CDATA or instructions, where ``</row>`` can only end a row."""
    head = f.read(_CHUNK)
    declared = re.match(rb"""(?:\xef\xbb\xbf)?(?:<\?xml[^>]*?(?:encoding=["']([^"']*)["'][^>]*)?\?>)?\s*<worksheet[\s>]""", head)
    if not declared or (declared.group(1) or b"utf-8").lower() != b"utf-8" or b"<sheetData>" not in head:
        return False
    chunk = head[declared.end():]
    while chunk:
        if b"<!" in chunk or b"<?" in chunk:
            return False
        more = f.read(_CHUNK)
        chunk = chunk[-1:] + more if more else b""
    return True


def _plain_rows(f) -> Iterator[tuple]:
    """What ``_xml_rows`` gives for a plain sheet; only rows with unusual cells go through the XML parser."""
    decode = codecs.getincrementaldecoder("utf-8-sig")().decode
    text = ""
    while "<sheetData>" not in text:
        text += decode(f.read(_CHUNK))
    head, start, text = text.partition("<sheetData>")
    while True:
        *rows, text = text.split("</row>")
        for row in rows:
            start_tag = _PLAIN_ROW.match(row)
            # What lies between the cells found, and then the five groups of each.
            found = _PLAIN_CELL.split(row[start_tag.end():]) if start_tag else []
            if start_tag and not any(found[::6]):
                kinds = [kind or "n" for kind in found[3::6]]
                values = [v or None for v in found[4::6]]
                yield start_tag.group(1), zip(found[1::6], found[2::6], kinds, values, found[5::6])
            else:
                yield from _xml_rows(io.BytesIO(f"{head}{start}{row}</row></sheetData></worksheet>".encode()))
        more = f.read(_CHUNK)
        if not more:
            break
        text += decode(more)
    # What follows the last row has no cells, but a damaged end must not pass for a whole sheet.
    ET.fromstring(f"{head}{start}{text}")


def iter_sheet_rows(
    z: zipfile.ZipFile, part: str, strings: list[str], date_styles: set[int], days: int = 0
) -> Iterator[tuple[int, list]]:
    """``(worksheet row number, cell texts by column)`` for every row with a cell.

    The first row yielded is taken as the header, and date cells in later
    rows of a column headed by a time name keep their time of day.  ``days``
    is added to every date serial.
    """
    header: list | None = None
    next_row = 1
    with z.open(part) as f:
        read = _plain_rows if _is_plain(f) else _xml_rows
    with z.open(part) as f:
        for number, row in read(f):
            row_no = int(number or next_row)
            next_row = row_no + 1
            cells: dict[int, str | None] = {}
            col = 0
            for letters, style, kind, v, inline in row:
                if letters:
                    col = _column_index(letters)
                name = header[col] if header is not None and col < len(header) else None
                text = _cell_text(kind, style, v, inline, strings, date_styles, name, days)
                if text is not None:
                    cells[col] = text
                col += 1
            if not cells:
                continue
            values = [cells.get(i) for i in range(max(cells) + 1)]
            if header is None:
                header = values
            yield row_no, values


def read_workbook(content: bytes, sheets: tuple[str, ...] | None = None, require: bool = False):
    """Yield ``(sheet name, row rows)`` for the named sheets, or all sheets.

    With ``require`` a named sheet the workbook lacks raises ``WorkbookError``.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        parts = sheet_parts(z)
        names = [n for n, _ in parts]
        if sheets is not None and require:
            missing = sorted(set(sheets) - set(names))
            if missing:
                raise WorkbookError(f"workbook lacks sheets {missing}; has {names}")
        strings = _shared_strings(z)
        date_styles, days = _date_styles(z), _serial_shift(z)
        for name, part in parts:
            if sheets is not None and name not in sheets:
                continue
            yield name, iter_sheet_rows(z, part, strings, date_styles, days)


# ---------------------------------------------------------------------------
# Writing
# ---------------------------------------------------------------------------

_CONTENT_TYPES = """<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">
<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
<Default Extension="xml" ContentType="application/xml"/>
<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>
<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>
<Override PartName="/xl/styles.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>
</Types>"""

_ROOT_RELS = """<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>
</Relationships>"""

_WORKBOOK_RELS = """<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>
<Relationship Id="rId2" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles" Target="styles.xml"/>
</Relationships>"""

_WORKBOOK = """<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="{name}" sheetId="1" r:id="rId1"/></sheets>
</workbook>"""

# Style 0 is General; style 1 shows a number with two decimals (built-in format 2, "0.00").
_STYLES = """<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>
<fills count="1"><fill><patternFill patternType="none"/></fill></fills>
<borders count="1"><border/></borders>
<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>
<cellXfs count="2"><xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/><xf numFmtId="2" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/></cellXfs>
</styleSheet>"""

# Data rows one sheet holds below its header row.
MAX_DATA_ROWS = 1_048_575
_ROWS_A_WRITE = 1000


def _cell_xml(ref: str, value, money: bool) -> str:
    if value is None:
        return ""
    if isinstance(value, str) and not money:
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
    style = ' s="1"' if money else ""
    return f'<c r="{ref}"{style}><v>{value}</v></c>'


def write_sheet(f, sheet: str, header: list[str], rows, money_columns: set[str]) -> None:
    """Write one sheet, header row first, into the binary file object ``f``.

    Strings are inline, numbers are numeric cells and money columns, whose
    numbers may come as text, carry a two-decimal format.
    """
    letters = [_column_letters(i) for i in range(len(header))]
    money = [h in money_columns for h in header]
    with zipfile.ZipFile(f, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", _CONTENT_TYPES)
        z.writestr("_rels/.rels", _ROOT_RELS)
        z.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        z.writestr("xl/workbook.xml", _WORKBOOK.format(name=escape(sheet, {'"': "&quot;"})))
        z.writestr("xl/styles.xml", _STYLES)
        with z.open("xl/worksheets/sheet1.xml", "w") as out:
            out.write(
                b'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
                b'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                b"<sheetData>"
            )
            head = "".join(_cell_xml(f"{letters[i]}1", h, False) for i, h in enumerate(header))
            out.write(f'<row r="1">{head}</row>'.encode())
            numbered = enumerate(rows, start=2)
            while some := list(itertools.islice(numbered, _ROWS_A_WRITE)):
                out.write("".join(
                    f'<row r="{n}">{"".join([_cell_xml(f"{at}{n}", v, m) for at, v, m in zip(letters, row, money)])}</row>'
                    for n, row in some
                ).encode())
            out.write(b"</sheetData></worksheet>")
