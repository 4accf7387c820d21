"""Decode a folder of xlsx settlement workbooks into sheet rows.

Spark lists and reads the files (``binaryFile``), and each task decodes its
workbooks with the standard library's ``zipfile`` and XML parser inside
``mapInPandas``. A workbook cannot be split, so parallelism comes from the
number of files; one xlsx sheet is capped at 1,048,576 rows, which bounds the
work of a single task. Output has one row per sheet row:
``path, sheet, row_no, cells, error``. A file that cannot be decoded yields a
single row with ``error`` set and the other fields null, so a bad file never
stops the scan.

Cell values are returned as text: shared and inline strings as written,
numbers as their shortest decimal text, booleans as ``TRUE``/``FALSE``, and
numbers formatted as dates as ``yyyy-MM-dd`` (with `` HH:mm:ss`` when the
time is not midnight), in the workbook's 1900 or 1904 date system.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import sys
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHEET_ROW = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _string_item(node) -> str:
    """Text of a shared or inline string: its own ``t``, or the ``t`` of its rich-text runs.

    Phonetic runs (``rPh``) also hold ``t`` elements but are not part of the value.
    """
    own = node.find(f"{_MAIN}t")
    if own is not None:
        return own.text or ""
    return "".join(t.text or "" for r in node.findall(f"{_MAIN}r") for t in r.findall(f"{_MAIN}t"))


def _elements(file, name: str) -> Iterator[ET.Element]:
    """Each element called ``name`` once it has ended, while the file is still being read."""
    builder, ended, wrong = ET.TreeBuilder(), [], None

    class Target:
        start, data, close = builder.start, builder.data, builder.close

        def end(self, tag: str) -> None:
            element = builder.end(tag)
            if tag == name:
                ended.append(element)

    parser = ET.XMLParser(target=Target())
    while not wrong and (chunk := file.read(1 << 16)):
        try:
            parser.feed(chunk)
        except ET.ParseError as error:
            wrong = error
        yield from ended
        ended.clear()
    if wrong:
        raise wrong
    parser.close()


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _number_text(raw: str) -> str:
    value = float(raw)
    if value.is_integer() and abs(value) < 1e15:
        return str(int(value))
    return repr(value)


def _serial_to_text(raw: str, date1904: bool) -> str:
    base = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    moment = base + dt.timedelta(days=float(raw))
    moment = moment.replace(microsecond=0) + dt.timedelta(seconds=round(moment.microsecond / 1e6))
    if moment.time() == dt.time(0, 0):
        return moment.strftime("%Y-%m-%d")
    return moment.strftime("%Y-%m-%d %H:%M:%S")


class Workbook:
    """A read-only view of one xlsx archive."""

    def __init__(self, content: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        self.shared = self._shared_strings()
        self.date_styles, self.date1904 = self._date_styles()
        self.sheets = self._sheet_paths()

    def _xml(self, name: str):
        return ET.fromstring(self.zip.read(name))

    def _shared_strings(self) -> list[str]:
        if "xl/sharedStrings.xml" not in self.zip.namelist():
            return []
        return [_string_item(si) for si in self._xml("xl/sharedStrings.xml").iter(f"{_MAIN}si")]

    def _date_styles(self) -> tuple[set[int], bool]:
        date1904 = False
        wb = self._xml("xl/workbook.xml")
        pr = wb.find(f"{_MAIN}workbookPr")
        if pr is not None and pr.get("date1904") in ("1", "true"):
            date1904 = True
        if "xl/styles.xml" not in self.zip.namelist():
            return set(), date1904
        styles = self._xml("xl/styles.xml")
        custom = {}
        fmts = styles.find(f"{_MAIN}numFmts")
        if fmts is not None:
            for f in fmts:
                code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", f.get("formatCode", "")).lower()
                custom[int(f.get("numFmtId"))] = any(ch in code for ch in "ymd")
        date_styles = set()
        xfs = styles.find(f"{_MAIN}cellXfs")
        if xfs is not None:
            for i, xf in enumerate(xfs):
                fid = int(xf.get("numFmtId", "0"))
                if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
                    date_styles.add(i)
        return date_styles, date1904

    def _sheet_paths(self) -> dict[str, str]:
        rels = self._xml("xl/_rels/workbook.xml.rels")
        targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
        out = {}
        for s in self._xml("xl/workbook.xml").iter(f"{_MAIN}sheet"):
            target = targets[s.get(f"{_REL}id")]
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                posixpath.join("xl", target))
            out[s.get("name")] = path
        return out

    def _cell_text(self, c) -> str | None:
        kind = c.get("t")
        if kind == "inlineStr":
            node = c.find(f"{_MAIN}is")
            return None if node is None else _string_item(node)
        v = c.find(f"{_MAIN}v")
        if v is None or v.text is None:
            return None
        if kind == "s":
            return self.shared[int(v.text)]
        if kind in ("str", "e"):
            return v.text
        if kind == "b":
            return "TRUE" if v.text == "1" else "FALSE"
        if kind == "d":  # an ISO date, with or without a time
            return re.sub(r"(\.\d+)?Z?$", "", v.text).replace("T", " ")
        if int(c.get("s", "0")) in self.date_styles:
            return _serial_to_text(v.text, self.date1904)
        return _number_text(v.text)

    def rows(self, sheet: str) -> Iterator[tuple[int, list[str | None]]]:
        """Rows of ``sheet`` as (row number, cells), streamed from the archive.

        The sheet XML is parsed incrementally and each row element is cleared
        once read, so memory stays bounded by one row, not by the sheet. A row
        without a number follows the previous one.
        """
        last, columns = 0, {}
        with self.zip.open(self.sheets[sheet]) as fh:
            for el in _elements(fh, f"{_MAIN}row"):
                row_no = int(el.get("r")) if el.get("r") else last + 1
                last = row_no
                cells: list[str | None] = []
                for c in el.iter(f"{_MAIN}c"):
                    ref = c.get("r")
                    idx = len(cells)
                    if ref:
                        letters = _CELL_REF.match(ref).group(1)
                        if letters not in columns:
                            columns[letters] = _column_index(letters)
                        idx = columns[letters]
                    while len(cells) < idx:
                        cells.append(None)
                    cells.append(self._cell_text(c))
                while cells and cells[-1] is None:
                    cells.pop()
                el.clear()
                yield row_no, cells


def decode_workbook(path: str, content: bytes, sheets: tuple[str, ...] | None) -> Iterator[dict]:
    """Rows of the wanted sheets of one workbook, one at a time.

    If it turns out to be damaged, a last row holds the error; jobs leave out
    every file that has one. A workbook without rows in these sheets yields one
    row with its path alone, so that the file is known.
    """
    def row(sheet=None, row_no=None, cells=None, error=None) -> dict:
        return {"path": path, "sheet": sheet, "row_no": row_no, "cells": cells, "error": error}

    found = False
    try:
        book = Workbook(content)
        for name in book.sheets:
            if sheets is None or name in sheets:
                for row_no, cells in book.rows(name):
                    found = True
                    yield row(name, row_no, cells)
        if not found:
            yield row()
    except zipfile.BadZipFile:
        yield row(error="not a valid xlsx archive")
    except Exception as exc:
        yield row(error=f"{type(exc).__name__}: {exc}")


def _frame(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame({
        "path": pd.Series([r["path"] for r in rows], dtype=object),
        "sheet": pd.Series([r["sheet"] for r in rows], dtype=object),
        "row_no": pd.array([r["row_no"] for r in rows], dtype="Int32"),
        "cells": pd.Series([r["cells"] for r in rows], dtype=object),
        "error": pd.Series([r["error"] for r in rows], dtype=object),
    })


def _decoder(sheets: tuple[str, ...] | None, strip_prefix: str,
             chunk_rows: int = 10_000):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[dict] = []
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                local = re.sub(r"^file:/*", "/", path)
                name = (local[len(strip_prefix):]
                        if strip_prefix and local.startswith(strip_prefix) else path)
                for row in decode_workbook(name, bytes(content), sheets):
                    rows.append(row)
                    if len(rows) >= chunk_rows:
                        yield _frame(rows)
                        rows = []
        if rows:
            yield _frame(rows)
    return decode


# Decoding runs in Python workers; shipping this module's code with the task
# means workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def scan_workbooks(spark: SparkSession, folder: str, sheets: tuple[str, ...] | None = None,
                   relative_to: str | None = None) -> DataFrame:
    """Decode every ``*.xlsx`` under ``folder``; keep only ``sheets`` when given.

    ``relative_to`` (a folder) is stripped from the front of each file's path
    so that paths match the manifest's landing paths. Each file is decoded by one task; files are spread over
    tasks by Spark's file listing.
    """
    files = (spark.read.format("binaryFile")
             .option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true")
             .load(folder)
             .select("path", "content"))
    prefix = ""
    if relative_to:
        prefix = re.sub(r"^file:/*", "/", relative_to).rstrip("/") + "/"
    return files.mapInPandas(_decoder(tuple(sheets) if sheets else None, prefix),
                             SHEET_ROW)


def with_uploader(decoded: DataFrame, manifest: DataFrame) -> DataFrame:
    """Attach the uploader from the manifest, giving the stored sheet-row layout."""
    return (decoded.join(manifest.select("path", "username"), "path", "left")
            .select("path", "username", "sheet", "row_no", "cells", "error")
            .withColumn("row_no", F.col("row_no").cast("int")))
