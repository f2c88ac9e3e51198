"""CSV downloads kept whole, one row per file, turned into rows without a fixed header.

Every file names its own columns, so each line stays an array of fields beside the array of
its file's column names, and columns are picked by name. All of it runs as Spark SQL
expressions: files are parsed where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercalake.functions.text import to_number
from mercalake.operators.merge import last_write_wins

# A comma and what follows it: a quoted field, with inner quotes doubled, or text up to the next comma.
_FIELD = r',("(?:[^"]++|"")*+"?[^,]*|[^,]*)'

PRICE_CODES = {
    "commodity_code": "indicator.id", "country_code": "country.id", "unit_code": "unit.id", "frequency_code": "frequency.id",
}
PRICE_KEY = [*PRICE_CODES, "time_period"]


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line, quotes removed."""
    parts = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))
    bare = lambda part: F.replace(F.regexp_replace(part, '^"|"$', ""), F.lit('""'), F.lit('"'))
    return F.transform(parts, lambda part: F.when(part.startswith('"'), bare(part)).otherwise(part))


def csv_lines(files: DataFrame) -> DataFrame:
    """One row per data line of every ``body``: its ``fields``, the file's ``names``, and the other columns.

    ``fits`` tells whether a line has as many fields as its header. Empty lines are no data.
    """
    others = [c for c in files.columns if c != "body"]
    # Split first: what a select holds beside explode() is worked out again for every exploded row.
    split = files.select(*others, F.split("body", r"\r?\n", -1).alias("lines"))
    headed = split.select(*others, csv_fields(F.get("lines", F.lit(0))).alias("names"), "lines")
    return (
        headed.select(*others, "names", F.posexplode("lines").alias("at", "line")).where("at > 0 AND line != ''")
        .select(*others, "names", csv_fields(F.col("line")).alias("fields"), "line")
        .withColumn("fits", F.size("fields") == F.size("names"))
    )


def named(name: str) -> Column:
    """The field in the column of that name; NULL if it is empty or there is no such column."""
    value = F.get("fields", (F.array_position("names", name) - 1).cast("int"))
    return F.when(value != "", value)


def sdmx_observations(lines: DataFrame) -> DataFrame:
    """The lines of SDMX-CSV files in the landed observation shape, with ``fits`` and the ``line`` for a quarantine.

    The dimensions stand between DATAFLOW and TIME_PERIOD; joined by dots they are the series key.
    """
    first, end = F.array_position("names", "DATAFLOW"), F.array_position("names", "TIME_PERIOD")
    flow = named("DATAFLOW")
    inner = F.regexp_extract(flow, r"^[^:]*:([^(]*)\(", 1)
    dimensions = F.slice("fields", (first + 1).cast("int"), F.greatest(end - first - 1, F.lit(0)).cast("int"))
    texts = ["FREQ", "TIME_PERIOD", "OBS_VALUE", "OBS_STATUS", "UNIT_MEAS", "UNIT_MULT", "TITLE"]
    return lines.where((first > 0) & (end > 0)).select(
        F.when(flow.rlike(r"^[^:]*:[^(]*\("), inner).otherwise(flow).alias("dataflow"),
        F.array_join(dimensions, ".").alias("series_key"), *[named(t).alias(t.lower()) for t in texts],
        F.col("path").alias("source_file"), "landed_at", "fits", "line",
    )


def commodity_prices(lines: DataFrame, file: str = "file_id") -> DataFrame:
    """The lines of commodity price files as one price per code, country, unit, frequency and period.

    Header names count in any case and padding. The newest file that has a key gives its
    price, even a missing one; within a file the greatest price counts. Of equally new files the
    one greatest in the column ``file`` is the newest.
    """
    lines = lines.where("fits").withColumn("names", F.transform("names", lambda n: F.lower(F.trim(n))))
    prices = lines.select(
        *[named(header).alias(name) for name, header in PRICE_CODES.items()], named("time_period").alias("time_period"),
        to_number(named("obs_value")).alias("obs_value"), "landed_at", file,
    )
    return last_write_wins(prices, PRICE_KEY, ["landed_at", file, "obs_value"]).select(*PRICE_KEY, "obs_value")
