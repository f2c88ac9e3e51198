"""Reproducible shuffle into shards of equal row counts.

Every row gets a global number, a keyed permutation of all numbers gives it a place, and
the place alone says shard and slot: ``place % shards`` and ``place // shards``. Nothing
is moved to compute them, so a loader can also find any row's shard from its number, and
a row's number from its shard and slot.

The permutation is a Feistel network over the smallest near-square grid that holds all
numbers. Places beyond the last row are walked through the network again until they fall
inside, which keeps it a permutation of exactly the numbers in use.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercalake.llm.documents import read_documents

ROUNDS = 6
SHARDS = 16
NUMBERING_BUCKETS = 4096


def _scramble(half: np.ndarray, seed: int, step: int) -> np.ndarray:
    """A well-mixed 64-bit value of each half, different in every round."""
    x = half.astype(np.uint64) + np.uint64((seed * 1_000_003 + step + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _network(numbers: np.ndarray, side: int, seed: int, back: bool) -> np.ndarray:
    left, right = numbers // side, numbers % side
    for step in reversed(range(ROUNDS)) if back else range(ROUNDS):
        if back:
            left, right = (right - (_scramble(left, seed, step) % np.uint64(side)).astype(np.int64)) % side, left
        else:
            left, right = right, (left + (_scramble(right, seed, step) % np.uint64(side)).astype(np.int64)) % side
    return left * side + right


def permute(numbers: np.ndarray, total: int, seed: int = 0, back: bool = False) -> np.ndarray:
    """Where the shuffle puts each of ``numbers`` out of ``range(total)``; ``back`` inverts it."""
    side = max(1, math.isqrt(max(total - 1, 0)) + 1)
    placed = _network(np.asarray(numbers, dtype=np.int64), side, seed, back)
    while (outside := placed >= total).any():
        placed[outside] = _network(placed[outside], side, seed, back)
    return placed


def number_rows(rows: DataFrame, name: str = "row_number") -> tuple[DataFrame, int]:
    """Number all rows from 0 without gaps, and say how many there are.

    The number depends on the rows' values only, not on their order or partitions. Rows
    are spread over hash buckets; the bucket sizes, a table of fixed size, give each bucket
    its first number. Equal rows are counted before the shuffle and numbered in one go, so
    many copies of one row cost no more than one.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    copies = rows.select(whole.alias("row")).groupBy("row").agg(F.count("*").alias("n"))
    spread = copies.withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(NUMBERING_BUCKETS)))
    sizes = {r["bucket"]: r["n"] for r in spread.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}
    firsts = np.concatenate([[0], np.cumsum([sizes.get(b, 0) for b in range(NUMBERING_BUCKETS)])]).tolist()
    before = Window.partitionBy("bucket").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    first = F.element_at(F.from_json(F.lit(str(firsts[:-1])), "array<bigint>"), (F.col("bucket") + 1).cast("int"))
    numbered = spread.select(
        "row", "n", (first + F.coalesce(F.sum("n").over(before), F.lit(0))).alias("first")
    ).select("row", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("number"))
    kept = [F.col("row").getField(c).alias(c) for c in rows.columns if c != name]
    return numbered.select(*kept, F.col("number").alias(name)), firsts[-1]


def place_of(number: Column, total: int, seed: int = 0) -> Column:
    """The shuffled place of a row number, as a column."""

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), total, seed))

    return place(number)


def shard_rows(rows: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row: a shuffle into shards of equal counts.

    Shard sizes differ by one row at most and slots have no gaps. The same rows and seed
    always give the same result. All columns together identify a row, so pass only those
    that do; nulls count as values, and equal rows take places of their own that are
    interchangeable. Columns of the input called ``shard`` or ``slot`` are replaced. An
    empty table stays empty.
    """
    kept = rows.drop("shard", "slot")
    numbered, total = number_rows(kept, "_number")
    place = F.col("_place")
    return numbered.withColumn("_place", place_of(F.col("_number"), total, seed)).select(
        *[f"`{c}`" for c in kept.columns], (place % shards).cast("int").alias("shard"),
        F.floor(place / F.lit(shards)).alias("slot"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into 16 shards: id, size, text checksum, shard and slot."""
    text = F.coalesce("text", F.lit(""))
    listed = read_documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shard_rows(listed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
