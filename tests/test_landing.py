"""From real CSV, workbook and ZIP files to clean rows and reports. All file contents are made up for the test."""

import datetime as dt
import glob
import io
import json
import os
import zipfile

from feedsmith.plans.processing import process_raw_files_job
from feedsmith.sources.landing import decode_landing

HEADER = "INDEX_DATE,ITEM_ID,ITEM_DESC,ALL_GM_INDEX"
MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"


def _zip(members: dict[str, str | bytes]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        for name, content in members.items():
            zf.writestr(name, content)
    return out.getvalue()


def _workbook(rows: list[list[str | None]]) -> bytes:
    """A workbook with inline strings that leaves out empty cells."""
    cells = "".join(
        f'<row r="{n}">' + "".join(f'<c r="{"ABCDEFG"[i]}{n}" t="inlineStr"><is><t>{v}</t></is></c>'
                                   for i, v in enumerate(row) if v is not None) + "</row>"
        for n, row in enumerate(rows, start=1))
    return _zip({
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets><sheet name="a" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PACKAGE}"><Relationship Id="r1" Target="worksheets/s.xml"/></Relationships>',
        "xl/worksheets/s.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{cells}</sheetData></worksheet>',
    })


def _lines(*lines: str) -> str:
    return "\r\n".join([HEADER, *lines, ""])


def _report(pattern: str) -> list[dict]:
    return [json.loads(line) for path in glob.glob(f"{pattern}/part-*") for line in open(path)]


def test_raw_files_to_clean_rows_and_reports(spark, scratch):
    archive = _zip({"sub/good.csv": _lines("202402,7,pear,103"), "bad.csv": _lines("202402,8,plum,104")})
    files = {
        "/raw/a.csv": "\ufeff".encode() + _lines('202401,1,"tea, ""green""\nloose",101.5', "202401,2,,102").encode(),
        "/raw/_held/B.XLSX": _workbook([HEADER.split(","), ["202401", "3", "milk", "99"], ["202401", "4", "rice", None]]),
        "/raw/c.zip": archive.replace(b"202402,8,plum", b"202402,8,PLUM"),  # its checksum no longer fits
        "/raw/d.zip": b"not an archive",
        "/raw/e.csv": _lines("202401,5,café,100").encode("latin-1"),
        "/raw/notes.txt": b"text",
    }
    now = dt.datetime(2024, 3, 1)
    frame = spark.createDataFrame([(p, bytearray(c), now) for p, c in files.items()],
                                  "path string, content binary, modified_at timestamp")
    out = f"{scratch}/out"
    result = process_raw_files_job(frame, out)

    clean = {(str(r.date), r.item_id, r.item_desc, r.item_index, r.source_file, r.row_num) for r in result.clean.collect()}
    assert clean == {
        ("2024-01-01", "1", 'tea, "green"\nloose', 101.5, "/raw/a.csv", 1),
        ("2024-01-01", "3", "milk", 99.0, "/raw/_held/B.XLSX", 1),
        ("2024-02-01", "7", "pear", 103.0, "/raw/c.zip!/sub/good.csv", 1),
    }
    rejected = {r["row"]["item_id"]: r for r in _report(f"{out}/validation_problems_*")}
    assert set(rejected) == {"2", "4"}
    assert rejected["2"]["row"]["item_desc"] is None
    assert rejected["4"]["row"]["item_index"] is None and rejected["4"]["reason"] != "Malformed row"
    errors = {r["path"]: r["error"] for r in _report(f"{out}/file_errors_*")}
    assert set(errors) == {"/raw/c.zip!/bad.csv", "/raw/d.zip", "/raw/e.csv"}
    assert "CRC" in errors["/raw/c.zip!/bad.csv"] and "can't decode" in errors["/raw/e.csv"]
    [summary] = _report(f"{out}/processing_summary_*")
    assert (summary["rows_read"], summary["rows_retained"], summary["rows_quarantined"]) == (5, 3, 2)


def test_hidden_folders_and_names_are_read(spark, scratch):
    for path in ("plain.csv", "_held/x.csv", ".kept/deep/y.csv", "_z.csv"):
        os.makedirs(os.path.dirname(f"{scratch}/{path}"), exist_ok=True)
        with open(f"{scratch}/{path}", "w") as fh:
            fh.write(_lines("202401,1,tea,100"))
    lines = decode_landing(spark, f"file:{scratch}").where("kind = 'row'").select("path").collect()
    assert sorted(r.path.removeprefix(f"{scratch}/") for r in lines) == [".kept/deep/y.csv", "_held/x.csv", "_z.csv", "plain.csv"]


def test_local_files_are_read_in_pieces_whatever_their_size(spark, scratch):
    with open(f"{scratch}/long.csv", "w") as fh:
        fh.write(_lines(*[f"202401,{i},tea,100" for i in range(500)]))
    with zipfile.ZipFile(f"{scratch}/long.zip", "w") as archive:
        archive.write(f"{scratch}/long.csv", "inner.csv")
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 1000)  # longer files are refused as single values
    try:
        lines = decode_landing(spark, f"file:{scratch}").where("kind = 'row'").groupBy("file_name").count().collect()
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert sorted(map(tuple, lines)) == [("inner.csv", 500), ("long.csv", 500)]
