"""Guest-list files (CSV and XLSX) read into header-keyed rows.

Every file has its own layout, so files are never read through one shared
header: each file is parsed on its own, inside ``mapInPandas`` over a
``binaryFile`` listing, and files are spread over executors. Cells stay text
(identity numbers keep their leading zeros). A workbook is read from its first
sheet with a streaming XML parser, so a large sheet is never held whole in
memory; rows are emitted in chunks.

Output rows have the ``sheet_rows`` layout: file_id, row_no (data rows with a
non-empty cell, from 1), header, cells (empty cells omitted).
"""

from __future__ import annotations

import codecs
import csv
import io
import re
import sys
import zipfile
import zlib
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.ids import row_id
from rosterflow.session import write_once
from rosterflow.operators.ingest import ACCEPTED_EXTENSIONS, UNSUPPORTED_EXTENSIONS, file_extension

ROW_SCHEMA = "file_id string, row_no long, header array<string>, cells map<string,string>"
CHUNK = 5000
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder`` with a stable file_id: path, file_id, length, content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", row_id("file", "path").alias("file_id"), "length", "content")


def unique_headers(raw) -> list[str]:
    """Header names; a repeated one takes the first free suffix _1, _2, ..., a missing one becomes __EMPTY."""
    out: list[str] = []
    for h in raw:
        name = base = "__EMPTY" if h is None or h == "" else str(h)
        n = 0
        while name in out:
            n += 1
            name = f"{base}_{n}"
        out.append(name)
    return out


def decode_csv(content: bytes) -> str:
    """Text of a CSV file: by its byte-order mark, else UTF-8 if wholly valid, else Windows-1252."""
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return content.decode("utf-16")
    if content.startswith(codecs.BOM_UTF8):
        return content.decode("utf-8-sig")
    try:
        return content.decode("utf-8")
    except UnicodeDecodeError:
        return content.decode("cp1252", errors="replace")


def separator(text: str) -> str:
    """The most frequent of comma, semicolon and tab outside quotes in the first line with other text."""
    counts, other, quoted = {",": 0, ";": 0, "\t": 0}, False, False
    for c in text:
        if c == '"':
            quoted = not quoted
        elif quoted or c not in ",;\t\r\n":
            other = True
        elif c in counts:
            counts[c] += 1
        elif other:
            break
        else:
            counts = dict.fromkeys(counts, 0)
    return max(counts, key=counts.get)


def csv_records(content: bytes):
    """Every record of a CSV file as texts by column number."""
    csv.field_size_limit(sys.maxsize)
    text = decode_csv(content)
    for values in csv.reader(io.StringIO(text, newline=""), delimiter=separator(text)):
        yield {i: v for i, v in enumerate(values) if v != ""}


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _number_text(v: str) -> str:
    """A number cell as text: whole numbers as plain digits."""
    try:
        number = Decimal(v)
        return f"{number.to_integral_value():f}" if number == number.to_integral_value() else v
    except InvalidOperation:
        return v


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rid = first.get(_REL)
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("first sheet not found")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out = []
    with z.open("xl/sharedStrings.xml") as f:
        for _, el in ET.iterparse(f):
            if el.tag.endswith("}si"):
                out.append("".join(t.text or "" for t in el.iter() if t.tag.endswith("}t")))
                el.clear()
    return out


def xlsx_records(content: bytes):
    """Every row of the first sheet of a workbook as texts by column number."""
    z = zipfile.ZipFile(io.BytesIO(content))
    strings = _shared_strings(z)
    with z.open(_first_sheet_path(z)) as f:
        for _, el in ET.iterparse(f):
            if not el.tag.endswith("}row"):
                continue
            values, at = {}, -1
            for c in el:
                if not c.tag.endswith("}c"):
                    continue
                at = _col_index(c.get("r")) if c.get("r") else at + 1
                kind = c.get("t")
                if kind == "inlineStr":
                    v = "".join(t.text or "" for t in c.iter() if t.tag.endswith("}t"))
                else:
                    ve = c.find("m:v", _NS)
                    v = "" if ve is None else ve.text or ""
                    if v and kind == "s":
                        v = strings[int(v)]
                    elif v and kind in (None, "n"):
                        v = _number_text(v)
                    elif v and kind == "b":
                        v = "TRUE" if v == "1" else "FALSE"
                if v:
                    values[at] = v
            el.clear()
            yield values


def check_workbook(content: bytes) -> None:
    """Raises an error if any part of a workbook is damaged, also one that isn't read."""
    z = zipfile.ZipFile(io.BytesIO(content))
    for name in z.namelist():
        with z.open(name) as f:
            if name.endswith((".xml", ".rels")):
                for _, el in ET.iterparse(f):
                    el.clear()
            else:
                while f.read(1 << 20):
                    pass


def parse_file(path: str, content: bytes | None):
    """(row_no, header, cells) of each data row with a non-empty cell, numbered from 1.

    The file is read twice: first whole, to find damage and the columns in use, so a damaged file gives no row.
    """
    if not content:
        raise ValueError("missing content")
    workbook = path.lower().endswith(".xlsx")
    if workbook:
        check_workbook(content)
    read = xlsx_records if workbook else csv_records
    records = read(content)
    names = next((r for r in records if r), {})
    columns = set(names)
    for r in records:
        columns.update(r)
    order = sorted(columns)
    header = unique_headers([names.get(c) for c in order])
    by_column = dict(zip(order, header))
    rows = (r for r in read(content) if r)
    next(rows, None)
    for row_no, r in enumerate(rows, 1):
        yield row_no, header, {by_column[c]: v for c, v in r.items()}


_DAMAGE = (zipfile.BadZipFile, zlib.error, ET.ParseError, csv.Error, UnicodeError, EOFError, OSError, LookupError, ValueError, TypeError, AttributeError, NotImplementedError, RuntimeError)


def _parse(pdf_iter):
    columns = ["file_id", "row_no", "header", "cells", "reason"]
    for pdf in pdf_iter:
        for file_id, path, content in zip(pdf["file_id"], pdf["path"], pdf["content"]):
            buf, seen = [], False
            try:
                for row in parse_file(path, content and bytes(content)):
                    seen = True
                    buf.append((file_id, *row, None))
                    if len(buf) >= CHUNK:
                        yield pd.DataFrame(buf, columns=columns)
                        buf = []
                if not seen:
                    buf.append((file_id, None, None, None, "no data rows"))
            except _DAMAGE as e:
                buf = [(file_id, None, None, None, str(e) if content is None or not len(content) else f"damaged: {e}")]
            if buf:
                yield pd.DataFrame(buf, columns=columns)


def parse_files(files: DataFrame) -> DataFrame:
    """Data rows of every CSV and XLSX file (file_id, path, content), and one row with a ``reason`` for each file without any.

    A damaged file stops no other. The result is a written table, so that rows
    and reasons come from one reading.
    """
    wanted = files.where(F.lower("path").rlike(r"\.(csv|xlsx)$")).select("file_id", "path", "content")
    return write_once(wanted.mapInPandas(_parse, f"{ROW_SCHEMA}, reason string"))


def read_sheet_rows(files: DataFrame) -> DataFrame:
    """Header-keyed data rows of every CSV and XLSX file of a ``list_files`` frame."""
    return parse_files(files).where("reason is null").drop("reason")


def _with_extension(files: DataFrame, ext: str) -> DataFrame:
    return files.where(file_extension(F.col("path")) == ext)


def roster_read_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Header-keyed rows of every CSV guest list under ``folder``, each file with its own header."""
    return read_sheet_rows(_with_extension(list_files(spark, folder), "csv"))


def roster_read_xlsx(spark: SparkSession, folder: str) -> DataFrame:
    """Header-keyed rows of the first sheet of every XLSX workbook under ``folder``."""
    return read_sheet_rows(_with_extension(list_files(spark, folder), "xlsx"))


def roster_file_gate(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Status of every file of a manifest (file_id, path, length) before column inference.

    A ``list_files`` frame is such a manifest; zero-byte files are not listed
    by Spark, so an upload manifest must report them.

    invalid_type, unsupported_format (legacy .xls is not decoded),
    missing_content (no bytes), empty (no data row), else readable.
    Output: file_id, path, status.
    """
    has_rows = rows.select("file_id").distinct().withColumn("_rows", F.lit(True))
    ext = file_extension(F.col("path"))
    status = (
        F.when(ext.isNull() | ~ext.isin(*ACCEPTED_EXTENSIONS), F.lit("invalid_type"))
        .when(ext.isin(*UNSUPPORTED_EXTENSIONS), F.lit("unsupported_format"))
        .when(F.coalesce(F.col("length"), F.lit(0)) == 0, F.lit("missing_content"))
        .when(F.col("_rows").isNull(), F.lit("empty"))
        .otherwise(F.lit("readable"))
    )
    return files.select("file_id", "path", "length").join(has_rows, "file_id", "left").select(
        "file_id", "path", status.alias("status"))
