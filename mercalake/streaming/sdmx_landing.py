"""Continuous ingest of landed SDMX observations into the typed observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercalake.operators import series
from mercalake.sources.tables import SCHEMAS, schema_of, table_path
from mercalake.storage import file_glob, new_location
from mercalake.streaming.batches import batch_path, keep_keys_on_disk, read_batches, run_available

RAW_COLUMNS = [f.split()[0] for f in SCHEMAS["sdmx_obs"].split(", ")]


def row_digest() -> F.Column:
    """SHA-256 of every landed column, NULLs marked, identifying identical rows across batches.

    The landing time counts as an instant, so the session's time zone makes no difference.
    """
    texts = [F.unix_micros(c).cast("string") if c == "landed_at" else F.col(c) for c in RAW_COLUMNS]
    return F.sha2(F.concat_ws("\u0001", *[F.coalesce(t, F.lit("\u0000")) for t in texts]), 256)


def ingest_batch(batch: DataFrame, batch_id: int, table_dir: str, quarantine_dir: str) -> None:
    """Type and key a batch of rows that no earlier batch held; quarantine those with bad periods."""
    typed = series.type_observations(batch).persist()
    good = typed.where(F.col("date_key").isNotNull()).select(*series.LOADED_COLUMNS)
    bad = typed.where(F.col("date_key").isNull()).withColumn("reason", F.lit("bad_period"))
    good.write.mode("errorifexists").parquet(batch_path(table_dir, batch_id))
    bad.write.mode("errorifexists").parquet(batch_path(quarantine_dir, batch_id))
    typed.unpersist()


def start_landing_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Start the ingest over files landing under ``source`` (a folder or glob).

    The stream remembers the digest of every row it let through, so a repeated delivery is
    dropped without reading what was ingested before.
    """
    keep_keys_on_disk(spark)
    reader = spark.readStream.schema(schema_of("sdmx_obs"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fresh = reader.parquet(source).withColumn("row_digest", row_digest()).dropDuplicates(["row_digest"])
    return (
        fresh.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, table_dir, quarantine_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def observation_table(spark: SparkSession, table_dir: str) -> DataFrame:
    df = read_batches(spark, table_dir, series.LOADED_SCHEMA)
    if df is None:
        return spark.createDataFrame([], series.LOADED_SCHEMA)
    return df.select(*series.LOADED_COLUMNS)


def sdmx_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed observations as a stream and return the typed table it built."""
    root = new_location(spark, "sdmx_landing")
    table_dir, quarantine_dir = f"{root}/observations", f"{root}/quarantine"
    query = start_landing_stream(
        spark, file_glob(table_path(data_dir, "sdmx_obs")), table_dir, quarantine_dir, f"{root}/_checkpoint"
    )
    run_available(query)
    return observation_table(spark, table_dir)
