"""Folders of downloads: choosing files unopened, splitting large ones, and the refresh from them."""

import datetime as dt
import gzip
import os
import tracemalloc

import pytest
from pyspark.sql import functions as F
from mercalake.sources.csv_bodies import csv_lines
from mercalake.sources.downloads import list_downloads, scan_csv, time_folder
from mercalake.sources.workbooks import MAIN, scan_workbooks, sheet_cells
from tests.test_workbooks import write_workbook

# Made-up downloads: quotes, CRLF, a blank line, a broken-off end, a header only, padding.
BODIES = {
    "a/first.csv": 'A,B,C\n1,"x, y",3\n\n4,5,"say ""hi"""\n6,7',
    "a/second one.csv": "C;D\r\n1;2\r\n",
    "b/header+only.csv": "A,B",
    "b/large.csv": "N,TEXT\n" + "".join(f"{i},text {i}\n" for i in range(5000)),
}


def write_texts(folder):
    for name, body in BODIES.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(body)


@pytest.mark.parametrize("split", ["128m", "1k"])
def test_split_files_give_the_lines_of_whole_ones(spark, scratch, split):
    write_texts(scratch)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", "64")
    try:
        lines = scan_csv(spark, scratch)
        found = sorted((r.path, r.names, r.fields, r.fits) for r in lines.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    whole = csv_lines(spark.createDataFrame(list(BODIES.items()), "path STRING, body STRING"))
    assert found == sorted((r.path, r.names, r.fields, r.fits) for r in whole.collect())
    assert len(found) == 5004


def test_a_folder_named_for_a_time_outranks_the_modification_time(spark, scratch):
    time = dt.datetime(2026, 9, 12, 10, 30, 0, 250_001, dt.timezone.utc)
    name = spark.range(1).select(time_folder(F.lit(time))).first()[0]
    assert name == "at=20260912T103000.250001"
    for path in (f"{name}/freight/new.xlsx", "freight/old.xlsx"):
        os.makedirs(os.path.dirname(f"{scratch}/{path}"), exist_ok=True)
        with open(f"{scratch}/{path}", "w") as file:
            file.write("made up")
    os.utime(f"{scratch}/freight/old.xlsx", (0, 0))
    times = {r.file: r.modified_at for r in list_downloads(spark, scratch, "*.xlsx").collect()}
    assert times == {"freight/new.xlsx": time.replace(tzinfo=None), "freight/old.xlsx": dt.datetime(1970, 1, 1)}


def test_only_the_newest_workbook_of_each_feed_is_opened(spark, scratch):
    for feed in ("istat/gdp", "freight"):
        os.makedirs(f"{scratch}/{feed}")
        for day in range(10):
            with open(f"{scratch}/{feed}/old-{day}.xlsx", "w") as file:
                file.write("no workbook at all")
            os.utime(f"{scratch}/{feed}/old-{day}.xlsx", (day * 86400, day * 86400))
        write_workbook(f"{scratch}/{feed}/new [1].xlsx")
    cells = scan_workbooks(spark, scratch, newest_only=True)
    assert {r.file for r in cells.select("file").distinct().collect()} == {"istat/gdp/new [1].xlsx", "freight/new [1].xlsx"}
    assert cells.count() == 10
    with pytest.raises(Exception, match="zip"):
        scan_workbooks(spark, scratch).count()


def test_memory_stays_level_as_a_sheet_grows():
    def peak(rows):
        space = MAIN.strip("{}")
        body = "".join(f'<row r="{r}"><c r="A{r}"><v>{r}</v></c><c r="C{r}"><v>1.5</v></c></row>' for r in range(1, rows + 1))
        packed = gzip.compress(f'<worksheet xmlns="{space}"><sheetData>{body}</sheetData></worksheet>'.encode())
        tracemalloc.start()
        assert sum(1 for _ in sheet_cells(packed, None)) == 2 * rows
        top = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return top

    peak(100)
    assert peak(50_000) < 1.5 * peak(5_000)
