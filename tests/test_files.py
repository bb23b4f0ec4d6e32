"""Guest-list files written here, read back through the file readers."""

import csv
import io
import os
import zipfile

from rosterflow.operators.ingest import column_mapping
from rosterflow.sources.files import (
    list_files, parse_files, read_sheet_rows, roster_file_gate, roster_read_csv, roster_read_xlsx, unique_headers,
)


def write_csv(path, rows, bom=False):
    buf = io.StringIO(newline="")
    csv.writer(buf).writerows(rows)
    data = buf.getvalue().encode("utf-8")
    with open(path, "wb") as f:
        f.write((b"\xef\xbb\xbf" if bom else b"") + data)


def _col(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def write_xlsx(path, sheets):
    """A minimal workbook: shared strings for text, numbers as numbers, sheets in order."""
    strings, index = [], {}

    def sref(v):
        if v not in index:
            index[v] = len(strings)
            strings.append(v)
        return index[v]

    sheet_xml = []
    for rows in sheets:
        out = []
        for r, row in enumerate(rows, 1):
            cells = []
            for c, v in enumerate(row):
                if v is None:
                    continue
                ref = f"{_col(c)}{r}"
                if isinstance(v, (int, float)):
                    cells.append(f'<c r="{ref}"><v>{v}</v></c>')
                else:
                    esc = v.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
                    cells.append(f'<c r="{ref}" t="s"><v>{sref(esc)}</v></c>')
            if cells:
                out.append(f'<row r="{r}">{"".join(cells)}</row>')
        sheet_xml.append(
            '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
            f'<sheetData>{"".join(out)}</sheetData></worksheet>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" ' \
         'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    wb = f'<workbook {ns}><sheets>' + "".join(
        f'<sheet name="S{i}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i in range(len(sheets))) + "</sheets></workbook>"
    rels = '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
        f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml" '
        'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"/>'
        for i in range(len(sheets))) + "</Relationships>"
    sst = '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">' + "".join(
        f"<si><t>{s}</t></si>" for s in strings) + "</sst>"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", sst)
        for i, x in enumerate(sheet_xml):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", x)


SPANISH = [["Cédula", "Nombre Completo", "Correo", "Área"],
           ["00123456", "Ana Pérez", "ana@example.com", "Ventas"],
           ["00999999", "Luis, Jr.", "luis@example.com", "Línea\nnueva"]]


def test_unique_headers():
    assert unique_headers(["Name", "Name", "", "Name_1"]) == ["Name", "Name_1", "__EMPTY", "Name_1_1"]


def test_files_round_trip(spark, scratch):
    d = os.path.join(scratch, "uploads")
    os.makedirs(d)
    write_csv(os.path.join(d, "spanish.csv"), SPANISH)
    write_csv(os.path.join(d, "awkward.CSV"), [["Name", "Name", "Email"], ["A", "B", "a@x.io"], ["", "", ""],
                                                ["C", "", "c@x.io"]], bom=True)
    write_csv(os.path.join(d, "repeat.csv"), [["Name", "Name"], ["x", "y"]])
    write_xlsx(os.path.join(d, "spanish.xlsx"), [SPANISH])
    write_xlsx(os.path.join(d, "two_sheets.XLSX"),
               [[["Participant"], ["First Sheet Person"]], [["Participant"], ["Second Sheet Person"]]])
    write_xlsx(os.path.join(d, "numbers.xlsx"), [[["c1", "c2"], ["x@y.org", 12345678], [None, 7.5]]])
    write_csv(os.path.join(d, "header_only.csv"), [["Name", "Email"]])
    with open(os.path.join(d, "notes.txt"), "w") as f:
        f.write("not a list")
    with open(os.path.join(d, "old.xls"), "wb") as f:
        f.write(b"\xd0\xcf\x11\xe0")
    open(os.path.join(d, "nothing.csv"), "wb").close()

    files = list_files(spark, d)
    rows = read_sheet_rows(files)
    got = {}
    for r in rows.join(files.select("file_id", "path"), "file_id").collect():
        got.setdefault(os.path.basename(r["path"]), []).append((r["row_no"], list(r["header"]), dict(r["cells"])))
    for v in got.values():
        v.sort()
    expected_spanish = [
        (1, SPANISH[0], dict(zip(SPANISH[0], SPANISH[1]))),
        (2, SPANISH[0], dict(zip(SPANISH[0], SPANISH[2]))),
    ]
    assert got["spanish.csv"] == expected_spanish
    assert got["spanish.xlsx"] == expected_spanish
    assert got["awkward.CSV"] == [
        (1, ["Name", "Name_1", "Email"], {"Name": "A", "Name_1": "B", "Email": "a@x.io"}),
        (2, ["Name", "Name_1", "Email"], {"Name": "C", "Email": "c@x.io"}),
    ]
    assert got["repeat.csv"] == [(1, ["Name", "Name_1"], {"Name": "x", "Name_1": "y"})]
    assert got["two_sheets.XLSX"] == [(1, ["Participant"], {"Participant": "First Sheet Person"})]
    assert got["numbers.xlsx"] == [(1, ["c1", "c2"], {"c1": "x@y.org", "c2": "12345678"}), (2, ["c1", "c2"], {"c2": "7.5"})]
    assert "header_only.csv" not in got

    # Zero-byte files are not listed by Spark; their manifest row still reaches the gate.
    manifest = files.select("file_id", "path", "length").unionByName(
        spark.createDataFrame([("f-empty", os.path.join(d, "nothing.csv"), 0)], "file_id string, path string, length long"))
    gate = {os.path.basename(r["path"]): r["status"] for r in roster_file_gate(manifest, rows).collect()}
    assert gate["notes.txt"] == "invalid_type"
    assert gate["old.xls"] == "unsupported_format"
    assert gate["nothing.csv"] == "missing_content"
    assert gate["header_only.csv"] == "empty"
    assert gate["spanish.csv"] == "readable"

    manifest = files.select("file_id", "path").withColumn("override_mapping", __import__(
        "pyspark.sql.functions", fromlist=["lit"]).lit(None).cast("map<string,string>"))
    m = {r["file_id"]: r for r in column_mapping(rows, manifest).collect()}
    paths = {r["file_id"]: os.path.basename(r["path"]) for r in files.collect()}
    by_name = {paths[k]: v for k, v in m.items()}
    sp = by_name["spanish.xlsx"]
    assert (sp["dni"], sp["full_name"], sp["email"], sp["area"], sp["identifier_type"]) == (
        "Cédula", "Nombre Completo", "Correo", "Área", "dni")
    assert by_name["numbers.xlsx"]["email"] == "c1"
    assert by_name["awkward.CSV"]["full_name"] == "Name"
    assert by_name["awkward.CSV"]["identifier_type"] == "email"


def test_readers_by_format(spark, scratch):
    d = os.path.join(scratch, "mixed")
    os.makedirs(d)
    write_csv(os.path.join(d, "a.csv"), SPANISH)
    write_xlsx(os.path.join(d, "b.xlsx"), [SPANISH])
    assert roster_read_csv(spark, d).count() == 2
    assert roster_read_xlsx(spark, d).count() == 2
    ids_csv = {r["file_id"] for r in roster_read_csv(spark, d).collect()}
    ids_xlsx = {r["file_id"] for r in roster_read_xlsx(spark, d).collect()}
    assert len(ids_csv) == 1 and len(ids_xlsx) == 1 and ids_csv != ids_xlsx


def test_separators_encodings_and_damage(spark, scratch):
    # Rows made up for the test.
    book = os.path.join(scratch, "book.xlsx")
    write_xlsx(book, [[["Name", "Id"]] + [[f"Person {i}", i] for i in range(3000)], [["Other"], ["x"]]])
    whole = open(book, "rb").read()
    half = len(whole) // 2
    files = {
        "semicolons.csv": "\n;;\nNombre;\"Correo, 2\"\r\nJosé;a@x.io\r\n\r\nAna;\"b;\"\"c\nd\"".encode("cp1252"),
        "tabs.CSV": "Name\tName\t\nA\t\t7\n".encode("utf-16"),
        "long.csv": b"Note\n" + b"n" * 200_000,
        "whole.xlsx": whole,
        "cut.xlsx": whole[:-200],
        "changed.xlsx": whole[:half] + bytes(64) + whole[half + 64 :],
        "none.csv": None,
        "header.csv": b"Name,Email\n",
        "notes.txt": b"no list",
    }
    frame = spark.createDataFrame([(k, f"/in/{k}", v) for k, v in files.items()], "file_id string, path string, content binary")
    parsed = parse_files(frame)
    got = {}
    for r in parsed.where("reason is null").orderBy("row_no").collect():
        got.setdefault(r.file_id, []).append((r.row_no, r.header, r.cells))
    assert set(got) == {"semicolons.csv", "tabs.CSV", "long.csv", "whole.xlsx"} and len(got["whole.xlsx"]) == 3000
    assert got["semicolons.csv"] == [(1, ["Nombre", "Correo, 2"], {"Nombre": "José", "Correo, 2": "a@x.io"}), (2, ["Nombre", "Correo, 2"], {"Nombre": "Ana", "Correo, 2": 'b;"c\nd'})]
    assert got["tabs.CSV"] == [(1, ["Name", "Name_1", "__EMPTY"], {"Name": "A", "__EMPTY": "7"})]
    reasons = {r.file_id: r.reason for r in parsed.where("reason is not null").collect()}
    assert set(reasons) == {"cut.xlsx", "changed.xlsx", "none.csv", "header.csv"}
    assert reasons["none.csv"] == "missing content" and reasons["header.csv"] == "no data rows" and reasons["cut.xlsx"].startswith("damaged")
