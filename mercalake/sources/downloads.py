"""Folders of downloaded files: what is there and when each file came, from the listing alone.

A download may lie in a folder named for its time, like ``at=20260912T103000.250000`` (UTC).
That time counts then: it is finer than a modification time and outlives a copy to another
store. No file is opened to list or choose it.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercalake.operators.joins import join_small
from mercalake.sources.csv_bodies import csv_fields

TIME_FORMAT = "yyyyMMdd'T'HHmmss.SSSSSS"


def time_folder(time: Column) -> Column:
    """The name of the folder for downloads of that time."""
    return F.date_format(F.to_utc_timestamp(time, F.current_timezone()), f"'at='{TIME_FORMAT}")


def arrived_at(path: Column, modified: Column) -> Column:
    """The time a file's folder is named for, else its modification time."""
    stamp = F.regexp_extract(path, r"/at=(\d{8}T\d{6}\.\d{6})/", 1)
    return F.coalesce(F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit(f"{TIME_FORMAT}X")), modified)


def name_below(path: Column, folder: str) -> Column:
    """The path from ``folder`` on, without a folder that only names the time."""
    bare = re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", folder).rstrip("/")
    return F.regexp_replace(F.substring_index(path, f"{bare}/", -1), r"^at=[^/]*/", "")


def exact_path(path: str) -> str:
    """A path as a pattern that matches nothing else, for readers that take patterns."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def described(folder: str) -> list[Column]:
    """``file`` and ``modified_at`` of files that were read whole from ``folder``."""
    path = F.col("path")
    return [name_below(path, folder).alias("file"), arrived_at(path, F.col("modificationTime")).alias("modified_at")]


def list_downloads(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Each file below ``folder`` whose name fits: (path, file, modified_at)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", pattern).load(folder)
    return files.select("path", *described(folder))


def if_delivered(scan: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``scan`` reads, or None if its folder doesn't exist; other failures propagate."""
    try:
        return scan()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def scan_csv(spark: SparkSession, folder: str, pattern: str = "*.{csv,txt}") -> DataFrame:
    """The data lines of all CSV files below ``folder``, as ``csv_lines`` gives them for bodies held in a table.

    Files are split like any text, so a large one is read by many tasks. Every line then finds
    the header of its file, the first line of the file's first block, by the file's path. Lines
    equal to their header are no data.
    """
    text = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", pattern).option("lineSep", "\n").text(folder)
    lines = text.select(
        F.regexp_replace("value", "\r$", "").alias("line"),
        F.col("_metadata.file_path").alias("location"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )
    # Ids rise in the order of the lines within a block.
    numbered = lines.withColumn("number", F.monotonically_increasing_id()).where("block = 0")
    headers = numbered.groupBy("location").agg(F.min_by("line", "number").alias("header"))
    named = headers.select("location", "header", csv_fields(F.col("header")).alias("names"))
    path = F.url_decode(F.replace("location", F.lit("+"), F.lit("%2B")))
    return (
        join_small(lines.where("line != ''"), named, ["location"])
        .where("line != header")
        .select(
            name_below(path, folder).alias("path"), arrived_at(path, F.col("modified")).alias("landed_at"),
            "names", csv_fields(F.col("line")).alias("fields"), "line",
        )
        .withColumn("fits", F.size("fields") == F.size("names"))
    )
