"""Daily registration counts kept current while registry rows arrive.

The stream lets each registration through once, remembering those it has seen in its state
store, so a batch looks up its own registrations and never reads earlier batches. The
batch's counts are written as a delta. The current counts are the sum of all deltas, so a
row extracted months late simply adds to the count of its own day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercalake.operators import registrations as ops
from mercalake.plans.registry import REPORT_AS_OF
from mercalake.sources.registry import registers_from
from mercalake.sources.tables import read_table, schema_of, table_path
from mercalake.storage import file_glob, new_location
from mercalake.streaming.batches import batch_path, keep_keys_on_disk, read_batches, run_available

COUNT_KEY = ["register", "market_name", "fuel_name", "reg_date"]
DELTA_SCHEMA = "register STRING, market_name STRING, fuel_name STRING, reg_date DATE, n BIGINT"


def count_batch(fresh: DataFrame, batch_id: int, statics: dict[str, DataFrame], root: str) -> None:
    """Write the counts of a batch of registrations that no earlier batch held."""
    delta = ops.count_qualifying(fresh, statics["approvals"], statics["markets"], statics["fuels"])
    delta.write.mode("errorifexists").parquet(batch_path(f"{root}/deltas", batch_id))


def start_counting(
    spark: SparkSession,
    light_source: str,
    heavy_source: str,
    statics: dict[str, DataFrame],
    root: str,
    as_of: dt.date = REPORT_AS_OF,
    max_files_per_trigger: int | None = None,
):
    """Start counting over registry files landing under the two sources."""

    def stream(source: str) -> DataFrame:
        reader = spark.readStream.schema(schema_of("light_regs"))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(source)

    keep_keys_on_disk(spark)
    regs = registers_from(stream(light_source), stream(heavy_source))
    fresh = ops.qualifying_stream(regs, statics["cancel_reports"], *ops.reporting_window(as_of))
    return (
        fresh.writeStream.foreachBatch(lambda df, bid: count_batch(df, bid, statics, root))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    """The counts so far: all batch deltas added up per day, market and fuel."""
    deltas = read_batches(spark, f"{root}/deltas", DELTA_SCHEMA)
    if deltas is None:
        deltas = spark.createDataFrame([], DELTA_SCHEMA)
    summed = deltas.groupBy(*COUNT_KEY).agg(F.sum("n").cast("bigint").alias("n"))
    return ops.with_date_key(summed)


def registration_counts_streaming(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Run the counting stream over the landed registry and return the resulting counts."""
    statics = {name: read_table(spark, data_dir, name) for name in ("approvals", "markets", "fuels", "cancel_reports")}
    root = new_location(spark, "registration_stream")
    query = start_counting(
        spark,
        file_glob(table_path(data_dir, "light_regs")),
        file_glob(table_path(data_dir, "heavy_regs")),
        statics,
        root,
        as_of,
    )
    run_available(query)
    return current_counts(spark, root)
