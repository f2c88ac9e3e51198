"""A folder of ``.xlsx`` workbooks read into one cell table.

A workbook is a zip of XML parts. One pass takes the workbooks apart into sheets, still
packed; the sheets are then dealt over the tasks, and each is read as a stream of XML events, a
row at a time. So neither a workbook with many sheets nor a sheet with many rows takes more
memory than its packed bytes and its shared strings. Empty cells are absent from the output, as
in the landed cell table.
"""

from __future__ import annotations

import gzip
import io
import re
import shutil
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercalake.operators.sheets import newest_files
from mercalake.sources.downloads import described, exact_path, list_downloads

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
PACKAGE_RELATION = "{http://schemas.openxmlformats.org/package/2006/relationships}Relationship"
SHARED_STRINGS = "xl/sharedStrings.xml"
SHEET_SCHEMA = "file STRING, modified_at TIMESTAMP, sheet STRING, xml BINARY, strings BINARY"
CELL_SCHEMA = "file STRING, sheet STRING, row_no INT, col_no INT, text STRING, modified_at TIMESTAMP"
CELLS_AT_ONCE = 10_000


def _pack(book: zipfile.ZipFile, part: str) -> bytes:
    """One part of a workbook, packed again piece by piece."""
    out = io.BytesIO()
    with book.open(part) as source, gzip.open(out, "wb", 1) as target:
        shutil.copyfileobj(source, target)
    return out.getvalue()


def packed_sheets(content: bytes) -> Iterator[tuple[str, bytes, bytes | None]]:
    """The name, the XML and the shared strings of each sheet of a workbook, both packed."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        strings = _pack(book, SHARED_STRINGS) if SHARED_STRINGS in book.namelist() else None
        relations = ET.fromstring(book.read("xl/_rels/workbook.xml.rels")).iter(PACKAGE_RELATION)
        targets = {r.get("Id"): r.get("Target").lstrip("/") for r in relations}
        for sheet in ET.fromstring(book.read("xl/workbook.xml")).iter(f"{MAIN}sheet"):
            target = targets[sheet.get(RELATION)]
            yield sheet.get("name"), _pack(book, target if target.startswith("xl/") else f"xl/{target}"), strings


def _elements(packed: bytes, tag: str) -> Iterator[ET.Element]:
    """The elements of one tag as they end; each is dropped from its parent before the next is read."""
    parents: list[ET.Element] = []
    with gzip.open(io.BytesIO(packed)) as source:
        for event, node in ET.iterparse(source, ("start", "end")):
            if event == "start":
                parents.append(node)
                continue
            parents.pop()
            if node.tag == MAIN + tag:
                yield node
                parents[-1].remove(node)


def _text(node: ET.Element) -> str:
    return "".join(t.text or "" for t in node.iter(f"{MAIN}t"))


def _column(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - 64
    return number - 1


def sheet_cells(xml: bytes, strings: bytes | None) -> Iterator[tuple[int, int, str]]:
    """(row_no, col_no, text) of every non-empty cell of a packed sheet."""
    shared = [_text(item) for item in _elements(strings, "si")] if strings else []
    for row in _elements(xml, "row"):
        for cell in row.iter(f"{MAIN}c"):
            place = re.fullmatch(r"([A-Z]+)(\d+)", cell.get("r", ""))
            inline, value = cell.find(f"{MAIN}is"), cell.findtext(f"{MAIN}v")
            if inline is not None:
                value = _text(inline)
            elif value and cell.get("t") == "s":
                value = shared[int(value)]
            if place and value:
                yield int(place[2]) - 1, _column(place[1]), value


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, content in enumerate(batch["content"]):
            for name, xml, strings in packed_sheets(content.as_py()):
                columns = [pa.array([name]), pa.array([xml], pa.binary()), pa.array([strings], pa.binary())]
                yield pa.RecordBatch.from_arrays(
                    [batch["file"].slice(at, 1), batch["modified_at"].slice(at, 1), *columns],
                    ["file", "modified_at", "sheet", "xml", "strings"],
                )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sheet in batch.to_pylist():
            cells = sheet_cells(sheet["xml"], sheet["strings"])
            while some := list(islice(cells, CELLS_AT_ONCE)):
                rows, columns, texts = zip(*some, strict=True)
                yield pa.RecordBatch.from_pydict({
                    "file": [sheet["file"]] * len(some), "sheet": [sheet["sheet"]] * len(some),
                    "row_no": pa.array(rows, pa.int32()), "col_no": pa.array(columns, pa.int32()), "text": texts,
                    "modified_at": pa.array([sheet["modified_at"]] * len(some), batch.schema.field("modified_at").type),
                })


def scan_workbooks(spark: SparkSession, folder: str, newest_only: bool = False) -> DataFrame:
    """Every ``.xlsx`` under ``folder`` as (file, sheet, row_no, col_no, text, modified_at).

    ``file`` is the path below ``folder``. With ``newest_only`` just the newest workbook of each
    feed is opened; it is chosen by name and time, so older ones may even be unreadable.
    """
    files = list_downloads(spark, folder, "*.xlsx")
    if newest_only:
        files = files.join(newest_files(files).select("file", "modified_at"), ["file", "modified_at"], "left_semi")
        # One path per feed; the folders of the feeds are fixed by what the warehouse reads.
        paths = [exact_path(r["path"]) for r in files.select("path").collect()]
    else:
        paths = [folder]
    if not paths:
        return spark.createDataFrame([], CELL_SCHEMA)
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", True)
    books = reader.load(paths).select(*described(folder), "content")
    return books.mapInArrow(_unpack, SHEET_SCHEMA).repartition("file", "modified_at", "sheet").mapInArrow(_read, CELL_SCHEMA)
