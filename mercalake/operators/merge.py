"""Keyed merges into plain Parquet facts, each returning the next table state.

Merges are set-based: one join of the batch with the stored rows instead of a lookup
per row. New keys get sequence ids that continue the stored sequence; the numbering
is deterministic and does not depend on how the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercalake.operators.joins import scalar
from mercalake.storage import publish

OBSERVATION_KEY = ["indicator_id", "date_key", "vehicle_type_id"]
REGISTRATION_KEY = ["date_key", "fuel_id", "market_id"]
OBSERVATION_COLUMNS = ["value_id", "indicator_id", "date_key", "vehicle_type_id", "value", "is_latest"]
REGISTRATION_COLUMNS = ["date_key", "fuel_id", "market_id", "value", "is_latest"]


def last_write_wins(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the one greatest in ``order`` (compared left to right, NULL lowest).

    A partial aggregate of ``max(struct(order..., payload...))``: each task reduces a hot key
    before the shuffle, so keep large texts out of the payload and join them to the winners.
    """
    payload = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + payload])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + payload]).select(
        *df.columns
    )


# Fixed number of hash buckets for id assignment, so ids never depend on session settings.
ID_BUCKETS = 4096


def assign_sequence_ids(new_rows: DataFrame, keys: list[str], after: int, id_col: str = "value_id") -> DataFrame:
    """Number ``new_rows`` (distinct on ``keys``) as ``after + 1`` ... ``after + k``.

    Rows are hashed into buckets; bucket sizes (one small row each) give every bucket an
    offset by a prefix sum, and rows are numbered by key within their bucket. No global
    sort and no single-task window; the same keys always get the same ids.
    """
    spark = new_rows.sparkSession
    n_buckets = ID_BUCKETS
    tagged = new_rows.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int"))
    sizes = sorted(
        (r["_bucket"], r["n"]) for r in tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, total = [], 0
    for bucket, n in sizes:
        offsets.append((bucket, total))
        total += n
    offset_df = F.broadcast(spark.createDataFrame(offsets, "_bucket INT, _offset BIGINT"))  # ID_BUCKETS rows at most
    numbered = tagged.join(offset_df, "_bucket").withColumn(
        id_col,
        (F.lit(after) + F.col("_offset") + F.row_number().over(Window.partitionBy("_bucket").orderBy(*keys))).cast(
            "bigint"
        ),
    )
    return numbered.drop("_bucket", "_offset")


def max_id(target: DataFrame, id_col: str = "value_id") -> int:
    return scalar(target.select(F.coalesce(F.max(id_col), F.lit(0)))) or 0


def stored_keys(target: DataFrame, batch: DataFrame) -> DataFrame:
    """The batch's keys that the target holds.

    The target is only probed: if the batch is small enough to broadcast, the fact isn't shuffled.
    So the batch should be a written table, whose size Spark knows.
    """
    return target.select(*OBSERVATION_KEY).join(batch.select(*OBSERVATION_KEY), OBSERVATION_KEY, "left_semi").distinct()


def new_observations(target: DataFrame, batch: DataFrame, after: int | None = None) -> DataFrame:
    """Batch rows whose key the target lacks, as fact rows with ids that continue the stored sequence.

    The new rows are found once and written: numbering reads them twice, but never goes back
    to the target or the batch. Of a repeated key the greatest value counts.
    """
    stored = publish(stored_keys(target, batch), "staging/stored_keys")
    missing = batch.select(*OBSERVATION_KEY, F.col("value").cast("double")).join(stored, OBSERVATION_KEY, "left_anti")
    new = publish(last_write_wins(missing, OBSERVATION_KEY, ["value"]), "staging/new_observations")
    numbered = assign_sequence_ids(new, OBSERVATION_KEY, max_id(target) if after is None else after)
    return numbered.withColumn("is_latest", F.lit(False)).select(*OBSERVATION_COLUMNS)


def new_observation_keys(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch keys the target lacks, with ids continuing the stored sequence."""
    return new_observations(target, batch).select(*OBSERVATION_KEY, "value_id")


def upsert_observations(target: DataFrame, batch: DataFrame, ids_after: int | None = None) -> DataFrame:
    """Merge a batch (one row per key) into the observation fact.

    Matched rows take the batch value, even NULL, and keep value_id and is_latest (all
    rows sharing a key are updated); new keys are added as not latest with fresh ids;
    nothing is deleted. The target's values are read once, by the join that updates them.
    ``ids_after`` gives the greatest id in use when ``target`` is only part of the fact.
    """
    b = batch.select(*OBSERVATION_KEY, F.col("value").cast("double").alias("_new_value"), F.lit(True).alias("_in_batch"))
    value = F.when(F.col("_in_batch"), F.col("_new_value")).otherwise(F.col("value")).alias("value")
    kept = target.select(*OBSERVATION_COLUMNS).join(b, OBSERVATION_KEY, "left").select(
        "value_id", *OBSERVATION_KEY, value, "is_latest"
    )
    return kept.unionByName(new_observations(target, batch, ids_after))


def insert_missing_observations(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Add batch rows only for keys the target lacks; stored rows always win."""
    return target.select(*OBSERVATION_COLUMNS).unionByName(new_observations(target, batch))


def upsert_registrations(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge per-key counts into the registration fact: replace, never add; keep the rest.

    Only stored rows inside the batch's date-key range can match, so the rest pass
    through without taking part in the join (and a target partitioned by date is pruned).
    """
    t = target.select(*REGISTRATION_COLUMNS)
    bounds = batch.agg(F.min("date_key"), F.max("date_key")).first()
    if bounds is None or bounds[0] is None:
        return t
    lo, hi = bounds
    inside = F.col("date_key").between(lo, hi)
    b = batch.select(*REGISTRATION_KEY, F.col("value").alias("_new_value"), F.lit(True).alias("_in_batch"))
    touched = (
        t.where(inside)
        .withColumn("_in_target", F.lit(True))
        .join(b, REGISTRATION_KEY, "full_outer")
        .select(
            *REGISTRATION_KEY,
            F.when(F.col("_in_batch"), F.col("_new_value")).otherwise(F.col("value")).cast("bigint").alias("value"),
            F.when(F.col("_in_target"), F.col("is_latest")).otherwise(F.lit(False)).alias("is_latest"),
        )
    )
    return t.where(~inside).unionByName(touched)


def sum_per_key(facts: DataFrame, keys: list[str] = REGISTRATION_KEY) -> DataFrame:
    """Registration facts of both registers added up per warehouse key."""
    return facts.groupBy(*keys).agg(F.sum("value").cast("bigint").alias("value"))


def apply_corrections(fact: DataFrame, fixes: DataFrame) -> DataFrame:
    """Overwrite values by value_id from a corrections table (value_id, value, corrected_at).

    When an id is corrected several times, the latest correction wins.
    """
    latest = last_write_wins(fixes.select("value_id", "corrected_at", "value"), ["value_id"], ["corrected_at"])
    fix = latest.select("value_id", F.col("value").alias("_fixed"), F.lit(True).alias("_has_fix"))
    return fact.join(fix, "value_id", "left").select(
        *[
            F.when(F.col("_has_fix"), F.col("_fixed")).otherwise(F.col("value")).alias("value")
            if c == "value"
            else F.col(c)
            for c in fact.columns
        ]
    )
