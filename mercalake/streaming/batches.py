"""What the streaming jobs share: folders of per-batch outputs, and where seen keys are kept.

Every attempt at a micro-batch writes a fresh ``batch_id=<b>/attempt=<a>`` folder and
nothing is ever deleted. Readers keep, per batch, only the latest attempt that holds
data: a replayed batch is deterministic, so its attempts hold the same rows, and an
attempt that died before committing left no data files behind.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id:012d}"


def batch_path(root: str, batch_id: int) -> str:
    """A new attempt folder for ``batch_id`` (attempt names sort by creation time)."""
    attempt = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    return f"{batch_folder(root, batch_id)}/attempt={attempt}"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema
    except AnalysisException as err:
        text = str(err)
        if "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return None
        raise
    return df


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame | None:
    """All committed batches under ``root`` with a ``batch_id`` column, or None if none yet."""
    df = _read(spark, root, f"{schema}, batch_id BIGINT, attempt STRING")
    if df is None:
        return None
    latest = df.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    # One row per batch. A shuffled join would gather each batch in one task.
    return df.join(F.broadcast(latest), ["batch_id", "attempt"], "left_semi").drop("attempt")


def read_batch(spark: SparkSession, root: str, batch_id: int, schema: str) -> list:
    """The rows of one batch's latest attempt, for small tables; no other batch is touched."""
    df = _read(spark, batch_folder(root, batch_id), f"{schema}, attempt STRING")
    rows = df.collect() if df is not None else []
    last = max((r["attempt"] for r in rows), default=None)
    return [r for r in rows if r["attempt"] == last]


def last_batch(spark: SparkSession, root: str, schema: str) -> int | None:
    df = _read(spark, root, f"{schema}, batch_id BIGINT")
    return None if df is None else df.agg(F.max("batch_id")).first()[0]


def keep_keys_on_disk(spark: SparkSession) -> None:
    """Hold the keys that streams have seen in RocksDB, unless the session names another store.

    A batch then looks up its own keys only, and seen keys need not fit in memory.
    """
    if spark.conf.get(STATE_STORE, None) is None or "HDFSBacked" in spark.conf.get(STATE_STORE):
        spark.conf.set(STATE_STORE, ROCKSDB)


def run_available(query) -> None:
    """Wait for an availableNow query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
