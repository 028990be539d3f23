"""Landing: raw CSV, XLSX and ZIP files -> the `landed_files` and `file_rows` tables.

Files are listed with Spark's `binaryFile` source and decoded on the executors
with `mapInArrow`: file bytes never cross a shuffle.  Where tasks see the folder
as local, they read files piece by piece, whatever their size; from other
storage Spark hands each file over as one value.  A
ZIP archive yields one landed row per member (directory entries included,
with an empty name) and the lines of its CSV and XLSX members; nested
archives are listed but not opened.  The first line (or first sheet row) is
the header; each later line becomes a `file_rows` row with its cells.  A file
that cannot be decoded in full is still landed, with a null header and the
error, and gives no lines.

Workbooks: the first sheet is found through the workbook relationships;
shared strings, inline strings, booleans and sparse cells are handled, and
whole numbers are printed without a decimal part.
"""

from __future__ import annotations

import csv
import io
import os
import posixpath
import zipfile
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice
from typing import BinaryIO
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.sources.storage import Storage

DATA_SUFFIXES = (".csv", ".xlsx")
DEFAULT_ENCODING = "utf-8-sig"  # UTF-8, with or without a byte-order mark
LINES_PER_BATCH = 10_000

DECODED_SCHEMA = pa.schema([
    ("kind", pa.string()),
    ("path", pa.string()),
    ("file_name", pa.string()),
    ("archive_path", pa.string()),
    ("member_pos", pa.int32()),
    ("size_bytes", pa.int64()),
    ("modified_at", pa.timestamp("us", tz="UTC")),
    ("header", pa.list_(pa.string())),
    ("row_num", pa.int64()),
    ("cells", pa.list_(pa.string())),
    ("error", pa.string()),
])
DECODED_DDL = ("kind string, path string, file_name string, archive_path string, member_pos int, "
               "size_bytes bigint, modified_at timestamp, header array<string>, row_num bigint, "
               "cells array<string>, error string")

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _number_text(v: str) -> str:
    """Print a numeric cell; whole numbers lose their decimal part."""
    try:
        f = float(v)
    except ValueError:
        return v
    if f.is_integer() and abs(f) < 1e16:
        return str(int(f))
    return v


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def workbook_rows(source: BinaryIO) -> Iterator[list[str | None]]:
    """Rows of the first sheet of a workbook, cells as text (None when empty).

    Rows missing from the sheet come as empty lists, and each row ends with its last stored cell.
    """
    with source, zipfile.ZipFile(source) as zf:
        wb = ET.fromstring(zf.read("xl/workbook.xml"))
        first = wb.find(f"{_NS}sheets/{_NS}sheet")
        rid = first.get(f"{_REL_NS}id")
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship") if r.get("Id") == rid)
        sheet_path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iter(f"{_NS}si"):
                shared.append("".join(t.text or "" for t in si.iter(f"{_NS}t")))
        n_rows = 0
        with zf.open(sheet_path) as fh:
            for event, el in ET.iterparse(fh, events=("start", "end")):
                if event == "start":
                    if el.tag == f"{_NS}sheetData":
                        sheet = el
                    continue
                if el.tag != f"{_NS}row":
                    continue
                place = int(el.get("r") or n_rows + 1)
                while n_rows < place - 1:
                    n_rows += 1
                    yield []
                n_rows += 1
                yield _row_cells(el, shared)
                sheet.clear()


def _row_cells(row: ET.Element, shared: list[str]) -> list[str | None]:
    cells: dict[int, str | None] = {}
    for i, c in enumerate(row.iter(f"{_NS}c")):
        ref = c.get("r")
        kind = c.get("t", "n")
        v = c.find(f"{_NS}v")
        if kind == "inlineStr":
            text = "".join(x.text or "" for x in c.iter(f"{_NS}t"))
        elif v is None or v.text is None:
            text = None
        elif kind == "s":
            text = shared[int(v.text)]
        elif kind == "b":
            text = "TRUE" if v.text == "1" else "FALSE"
        elif kind in ("str", "e"):
            text = v.text
        else:
            text = _number_text(v.text)
        cells[_column_index(ref) if ref else i] = text or None
    return [cells.get(i) for i in range(max(cells) + 1)] if cells else []


def csv_rows(source: BinaryIO, encoding: str = DEFAULT_ENCODING) -> Iterator[list[str | None]]:
    """Rows of a CSV file, empty fields as None; bytes outside the encoding raise an error."""
    csv.field_size_limit((1 << 31) - 1)
    with io.TextIOWrapper(source, encoding=encoding, newline="") as text:
        for row in csv.reader(text):
            yield [c or None for c in row]


def _data_records(path: str, open_rows: Callable[[], Iterator[list[str | None]]], pad: bool,
                  landed: dict) -> Iterator[dict]:
    """One landed record, then one per data line; a file that fails anywhere gives no lines.

    The file is read once to see that all of it decodes, and again to pass its
    lines on, so memory does not grow with their number.
    """
    try:
        header = next(rows := open_rows(), [])
        for _ in rows:
            pass
    except Exception as error:  # whatever is wrong with one file is reported, and the others go on
        yield landed | {"error": f"{type(error).__name__}: {error}"}
        return
    yield landed | {"header": [c or "" for c in header]}
    rows = open_rows()
    next(rows, None)
    for n, cells in enumerate(rows, start=1):
        if cells:
            if pad:
                while len(cells) > len(header) and cells[-1] is None:
                    cells.pop()
                cells += [None] * (len(header) - len(cells))
            yield {"kind": "row", "path": path, "file_name": landed["file_name"],
                   "archive_path": landed["archive_path"], "member_pos": landed["member_pos"],
                   "row_num": n, "cells": cells}


def decode_file(path: str, data: bytes | None, modified, chosen: set[str] | None = None,
                encoding: str = DEFAULT_ENCODING) -> Iterator[dict]:
    """Landed records and data lines of one file, or of the members of a ZIP.

    Without `data` the file is read from `path`, in pieces.
    For an archive, `chosen` limits which data members are decoded (by base
    name); None decodes them all.  Every member is still listed.
    """
    def landed(path: str, name: str, size: int, archive: str | None = None, pos: int | None = None) -> dict:
        return {"kind": "file", "path": path, "file_name": name, "archive_path": archive, "member_pos": pos,
                "size_bytes": size, "modified_at": modified}

    def open_file() -> BinaryIO:
        return open(path, "rb") if data is None else io.BytesIO(data)

    def open_book(open_bytes: Callable[[], BinaryIO]) -> BinaryIO:
        # a workbook is itself an archive and needs random access, which members of archives don't give quickly
        return open_file() if open_bytes is open_file else io.BytesIO(open_bytes().read())

    def records(record: dict, open_bytes: Callable[[], BinaryIO]) -> Iterator[dict]:
        name = record["file_name"].lower()
        if name.endswith(".csv"):
            yield from _data_records(record["path"], lambda: csv_rows(open_bytes(), encoding), False, record)
        elif name.endswith(".xlsx"):
            yield from _data_records(record["path"], lambda: workbook_rows(open_book(open_bytes)), True, record)
        else:
            yield record

    top = landed(path, path.rsplit("/", 1)[-1], os.path.getsize(path) if data is None else len(data))
    if not path.lower().endswith(".zip"):
        yield from records(top, open_file)
        return
    try:
        zf = zipfile.ZipFile(archive := open_file())
    except Exception as error:
        yield top | {"error": f"{type(error).__name__}: {error}"}
        return
    yield top
    with archive, zf:
        for pos, info in enumerate(zf.infolist()):
            name = "" if info.is_dir() else info.filename.rsplit("/", 1)[-1]
            member = landed(f"{path}!/{info.filename}", name, info.file_size, path, pos)
            if chosen is not None and name not in chosen:
                yield member
            else:
                yield from records(member, lambda: zf.open(info))


def _record_batches(records: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    while block := list(islice(records, LINES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(block, schema=DECODED_SCHEMA)


def decode_files(files: DataFrame, encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """Decode files given as rows (path, content, modified_at and, if wanted, chosen).

    A file whose content is null is read from its path, which must be local to the tasks.
    `chosen` holds the base names of the archive members to decode, null for all.
    The result has one record per landed file, archive member or data line; the
    record of a file that could not be decoded in full carries the error.
    """
    from feedsmith.session import ship_package

    ship_package(files.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                chosen = row.get("chosen")
                yield from _record_batches(decode_file(row["path"], row["content"], row["modified_at"],
                                                       None if chosen is None else set(chosen), encoding))

    return files.mapInArrow(decode, DECODED_DDL)


def decode_landing(spark: SparkSession, root: str, chosen: DataFrame | None = None,
                   encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """Decode every file under `root`; one record per landed file or data line.

    `chosen` (archive_path, member_name) names the archive members to decode;
    it is grouped per archive.
    """
    storage = Storage(spark)
    local = storage.is_local(root)
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    # File listing hides names of files and folders starting with '_' or '.';
    # such data files are listed here and read by explicit path.
    hidden = [p for p in storage.list_files(root)
              if _is_hidden(p, root) and p.lower().endswith(DATA_SUFFIXES + (".zip",))]
    content = F.lit(None).cast("binary").alias("content") if local else F.col("content")
    raw = raw.select("path", content, F.col("modificationTime").alias("modified_at"))
    if hidden:
        names = spark.createDataFrame([(p,) for p in hidden], "uri string")
        raw = raw.unionByName(names.mapInArrow(partial(_read_hidden, local=local), "path string, content binary, modified_at timestamp"))
    raw = raw.withColumn("path", F.regexp_replace("path", "^file:(//)?(?=/)", ""))
    if chosen is not None:
        per_archive = chosen.groupBy(F.col("archive_path").alias("path")).agg(
            F.collect_set("member_name").alias("chosen"))
        raw = raw.join(per_archive, "path", "left")
    return decode_files(raw, encoding)


def _is_hidden(path: str, root: str) -> bool:
    """Whether a file or folder name below `root` starts with '_' or '.'."""
    below = path.split(root.split(":", 1)[-1].strip("/") + "/", 1)[-1]
    return any(part[:1] in ("_", ".") for part in below.split("/"))


def _read_hidden(batches: Iterator[pa.RecordBatch], local: bool) -> Iterator[pa.RecordBatch]:
    """Find files by uri with pyarrow's file systems (local, HDFS, S3); the content only of those that aren't local."""
    from pyarrow import fs as pafs

    schema = pa.schema([("path", pa.string()), ("content", pa.binary()), ("modified_at", pa.timestamp("us", tz="UTC"))])
    for batch in batches:
        for uri in batch.column("uri").to_pylist():
            filesystem, path = pafs.FileSystem.from_uri(uri if "://" in uri else uri.replace("file:", "file://", 1))
            data = None
            if not local:
                with filesystem.open_input_stream(path) as fh:
                    data = fh.read()
            row = {"path": uri, "content": data, "modified_at": filesystem.get_file_info(path).mtime}
            yield pa.RecordBatch.from_pylist([row], schema=schema)


def landed_tables(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded records into `landed_files` and `file_rows`; ids hash the path."""
    files = decoded.filter(F.col("kind") == "file").select(
        F.xxhash64("path").alias("file_id"), "path", "file_name", "archive_path", "member_pos", "size_bytes",
        "modified_at", "header", "error")
    rows = decoded.filter(F.col("kind") == "row").select(
        F.xxhash64("path").alias("file_id"), "row_num", "cells")
    return files, rows
