"""Streaming refresh of the observation fact from landed statistics.

Each micro-batch reduces its configured-series rows to one value per key and merges them
into the series it touches; only those are read and rewritten, to a folder of the batch.
The batch's manifest then says, for every series ever touched, which folder holds its
rows, and the greatest id given out. The next batch starts from that manifest alone, so its
cost follows its own size, not the history. A replayed batch reads the same manifest and
writes the same rows again as a new attempt; old periods stay revisable because no
event-time expiry is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercalake.operators import latest, series
from mercalake.operators.merge import OBSERVATION_COLUMNS, max_id
from mercalake.sources.tables import SCHEMAS, read_table, schema_of, table_path
from mercalake.storage import VersionedTable, file_glob, new_location
from mercalake.streaming.batches import batch_path, last_batch, read_batch, run_available

SERIES = latest.OBSERVATION_SERIES
STATE_SCHEMA = SCHEMAS["warehouse_obs"]
MANIFEST_SCHEMA = "indicator_id INT, vehicle_type_id INT, path STRING, last_id BIGINT"

Homes = dict[tuple[int, int], str]


def initial_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, "initial", "indicator_id")


def initial_fact(spark: SparkSession, root: str) -> DataFrame:
    return initial_table(spark, root).current(STATE_SCHEMA)


def manifest_after(spark: SparkSession, root: str, batch_id: int) -> tuple[Homes, int]:
    """Where each touched series lies after a batch, and the greatest id; the start for a batch before the first."""
    if batch_id < 0:
        return {}, max_id(initial_fact(spark, root))
    rows = read_batch(spark, f"{root}/manifest", batch_id, MANIFEST_SCHEMA)
    if not rows:
        raise FileNotFoundError(f"batch {batch_id} left no manifest under {root}; the next one can't go on from it")
    return {(r.indicator_id, r.vehicle_type_id): r.path for r in rows if r.path}, rows[0].last_id


def is_series(wanted: list[tuple[int, int]]) -> F.Column:
    """Rows of these series; the indicators alone also narrow the folders that are read."""
    names = [f"{i}:{v}" for i, v in wanted]
    return F.col("indicator_id").isin([i for i, _ in wanted]) & F.concat_ws(":", *SERIES).isin(names)


def series_rows(spark: SparkSession, root: str, homes: Homes, wanted: list[tuple[int, int]]) -> DataFrame:
    """The current rows of some series, each read from the folder that holds it."""
    start = initial_table(spark, root).homes()
    by_path: dict[str, list[tuple[int, int]]] = {}
    for key in wanted:
        path = homes.get(key) or start.get(str(key[0]), (None, 0))[0]
        if path:
            by_path.setdefault(path, []).append(key)
    rows = spark.createDataFrame([], STATE_SCHEMA)
    for path, own in by_path.items():
        rows = rows.unionByName(spark.read.schema(STATE_SCHEMA).parquet(path).where(is_series(own)))
    return rows.select(*OBSERVATION_COLUMNS)


def refresh_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Merge one batch into the series it touches and write their new rows and the new manifest."""
    reduced = series.statistics_batch(batch).persist()
    touched = [tuple(r) for r in reduced.select(*SERIES).distinct().collect()]
    homes, last_id = manifest_after(spark, root, batch_id - 1)
    if touched:
        path = batch_path(f"{root}/states", batch_id)
        part = series_rows(spark, root, homes, touched)
        latest.upsert_and_flag(part, reduced, last_id).write.mode("errorifexists").partitionBy("indicator_id").parquet(path)
        last_id = max(last_id, max_id(spark.read.schema(STATE_SCHEMA).parquet(path)))
        homes = homes | dict.fromkeys(touched, path)
    kept = [(*key, path, last_id) for key, path in homes.items()] or [(None, None, None, last_id)]
    spark.createDataFrame(kept, MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
        batch_path(f"{root}/manifest", batch_id)
    )
    reduced.unpersist()


def prepare_initial(spark: SparkSession, initial: DataFrame, root: str) -> None:
    """Write the starting fact once, with its flags recomputed, unless a restart finds it whole.

    What a stopped write left behind was never committed, and doesn't count.
    """
    if not initial_table(spark, root).version():
        initial_table(spark, root).commit(latest.flag_latest_per_series(initial))


def start_refresh(spark: SparkSession, source: str, initial: DataFrame, root: str, max_files_per_trigger: int | None = None):
    prepare_initial(spark, initial, root)
    reader = spark.readStream.schema(schema_of("sdmx_obs"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda df, bid: refresh_batch(spark, df, bid, root))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def latest_state(spark: SparkSession, root: str) -> DataFrame:
    """The current observation fact after every committed batch."""
    last = last_batch(spark, f"{root}/manifest", MANIFEST_SCHEMA)
    homes, _ = manifest_after(spark, root, -1 if last is None else last)
    initial = initial_fact(spark, root).select(*OBSERVATION_COLUMNS)
    if not homes:
        return initial
    untouched = initial.where(~F.coalesce(is_series(list(homes)), F.lit(False)))
    return untouched.unionByName(series_rows(spark, root, homes, list(homes)))


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed statistics into the observation fact and return the final state."""
    initial = read_table(spark, data_dir, "warehouse_obs")
    root = new_location(spark, "observation_stream")
    run_available(start_refresh(spark, file_glob(table_path(data_dir, "sdmx_obs")), initial, root))
    return latest_state(spark, root)
