"""The xlsx decoder on small workbooks built in the test."""

import io
import os
import tempfile
import zipfile

from pasarlytics.sources.workbooks import decode_workbook, scan_workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def build(date1904=False) -> bytes:
    """A two-sheet workbook with shared strings, a date style and sparse cells."""
    path = tempfile.mktemp(suffix=".xlsx")
    pr = '<workbookPr date1904="1"/>' if date1904 else ""
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook {MAIN} {REL}>{pr}<sheets>'
                   '<sheet name="Summary" sheetId="1" r:id="rId1"/>'
                   '<sheet name="Income" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships"><Relationship Id="rId1" Target="worksheets/a.xml"/>'
                   '<Relationship Id="rId2" Target="/xl/worksheets/b.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml",
                   f'<sst {MAIN}><si><t>No. Pesanan</t></si><si><r><t>Total </t></r>'
                   '<r><t>Penghasilan</t></r><rPh sb="0" eb="1"><t>ignored</t></rPh></si>'
                   '<si><t>P1</t><rPh sb="0" eb="1"><t>also ignored</t></rPh></si></sst>')
        z.writestr("xl/styles.xml",
                   f'<styleSheet {MAIN}><numFmts count="1"><numFmt numFmtId="164" '
                   'formatCode="yyyy/mm/dd hh:mm"/></numFmts><cellXfs count="3">'
                   '<xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/a.xml", f'<worksheet {MAIN}><sheetData><row r="1">'
                   '<c r="A1" t="inlineStr"><is><t>note</t></is></c></row></sheetData></worksheet>')
        z.writestr("xl/worksheets/b.xml", f'<worksheet {MAIN}><sheetData>'
                   '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="C2" t="s"><v>1</v></c></row>'
                   '<row r="4"><c r="A4" t="s"><v>2</v></c><c r="B4" s="1"><v>45352</v></c>'
                   '<c r="C4"><v>1500.5</v></c><c r="D4" t="b"><v>1</v></c>'
                   '<c r="E4" s="2"><v>45352.5</v></c></row>'
                   '</sheetData></worksheet>')
    with open(path, "rb") as fh:
        return fh.read()


def test_decode_cells_dates_and_gaps():
    rows = list(decode_workbook("f.xlsx", build(), ("Income",)))
    assert [(r["row_no"], r["cells"]) for r in rows] == [
        (2, ["No. Pesanan", None, "Total Penghasilan"]),
        (4, ["P1", "2024-03-01", "1500.5", "TRUE", "2024-03-01 12:00:00"]),
    ]


def test_1904_date_system():
    rows = list(decode_workbook("f.xlsx", build(date1904=True), ("Income",)))
    assert rows[1]["cells"][1] == "2028-03-02"


def test_bad_archive_and_size_cap_give_error_rows():
    # Made-up bytes that are not a zip archive.
    bad = list(decode_workbook("bad.xlsx", b"not a workbook", None))
    assert bad == [{"path": "bad.xlsx", "sheet": None, "row_no": None, "cells": None,
                    "error": "not a valid xlsx archive"}]
    none = list(decode_workbook("other.xlsx", build(), ("No such sheet",)))
    assert none == [{"path": "other.xlsx", "sheet": None, "row_no": None, "cells": None, "error": None}]


def test_rows_before_a_damaged_place_are_kept():
    # A workbook damaged for the test: its second sheet breaks off within the last row.
    whole, cut = zipfile.ZipFile(io.BytesIO(build())), io.BytesIO()
    with zipfile.ZipFile(cut, "w") as z:
        for name in whole.namelist():
            content = whole.read(name)
            z.writestr(name, content[:content.index(b"1500.5")] if name.endswith("b.xml") else content)
    first, last = decode_workbook("f.xlsx", cut.getvalue(), ("Income",))
    assert (first["row_no"], first["error"]) == (2, None)
    assert last["row_no"] is None and last["error"].startswith("ParseError")


def test_scan_folder_in_parallel(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    os.makedirs(os.path.join(folder, "a"))
    with open(os.path.join(folder, "a", "one.xlsx"), "wb") as fh:
        fh.write(build())
    with open(os.path.join(folder, "two.xlsx"), "wb") as fh:
        fh.write(b"corrupt")
    rows = scan_workbooks(spark, folder, sheets=("Income",), relative_to=folder).collect()
    got = sorted((r.path, r.sheet, r.row_no, r.error) for r in rows)
    assert got == [("a/one.xlsx", "Income", 2, None), ("a/one.xlsx", "Income", 4, None),
                   ("two.xlsx", None, None, "not a valid xlsx archive")]


def _shopee_book(rows) -> bytes:
    """A made-up Shopee settlement workbook: title, blank row, header, data rows."""
    path = tempfile.mktemp(suffix=".xlsx")
    cells = [(1, ["Laporan Penghasilan"]), (3, ["No. Pesanan", "Tanggal Dana Dilepaskan",
                                                 "Total Penghasilan"])]
    cells += [(4 + i, list(r)) for i, r in enumerate(rows)]

    def col(i):
        return chr(65 + i)

    sheet = "".join(
        f'<row r="{n}">' + "".join(
            f'<c r="{col(j)}{n}" t="inlineStr"><is><t>{v}</t></is></c>'
            for j, v in enumerate(vals) if v is not None) + "</row>" for n, vals in cells)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} {REL}><sheets>'
                   '<sheet name="Income" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships"><Relationship Id="rId1" Target="worksheets/s.xml"/>'
                   '</Relationships>')
        z.writestr("xl/worksheets/s.xml",
                   f"<worksheet {MAIN}><sheetData>{sheet}</sheetData></worksheet>")
    with open(path, "rb") as fh:
        return fh.read()


def test_workbook_folder_loads_into_income(spark):
    import datetime as dt
    from decimal import Decimal

    from pasarlytics import schemas
    from pasarlytics.plans.ingest import load_workbook_folder, write_income_table

    folder = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="work-")
    os.makedirs(os.path.join(folder, "u1"))
    # Made-up settlement rows: two orders on 1 March, one bad amount, one blank date.
    with open(os.path.join(folder, "u1", "march.xlsx"), "wb") as fh:
        fh.write(_shopee_book([("P1", "2024-03-01", "100000"), ("P2", "2024-03-01", "-5000"),
                               ("P3", "2024-03-02", "1,000"), ("P4", None, "700")]))
    manifest = spark.createDataFrame(
        [("u1/march.xlsx", 1, "u1", "Shopee_a", dt.datetime(2024, 3, 5))], schemas.MANIFEST)
    stores = spark.createDataFrame(
        [("s1", "u1", "Shopee", "a", dt.date(2024, 1, 1), "Shopee_a")], schemas.STORES)
    income = spark.createDataFrame(
        [("i1", "u1", dt.date(2024, 3, 1), "Shopee_a", "Shopee", "a", Decimal("1.00"))],
        schemas.INCOME)
    write_income_table(income, os.path.join(work, "income"))
    out = load_workbook_folder(spark, folder, manifest, stores, os.path.join(work, "income"),
                               os.path.join(work, "batch"))
    got = sorted((r.uniqueid == "i1", r.date.isoformat(), float(r.net_income))
                 for r in out.collect())
    assert got == [(False, "2024-03-02", 0.0), (True, "2024-03-01", 95000.0)]
