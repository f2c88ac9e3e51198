"""Embeddings as whole numbers, which sum and compare exactly in any order."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STEPS = 256


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")


def whole_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``rows`` with the column ``x``, the vector's entries in 256ths, rounded down.

    Rows whose vector is null, or holds null, infinite or NaN entries, are dropped. So are those
    of any but the commonest length (the longest of equally common ones), as vectors of
    different lengths can't be compared. Entries beyond a long become the nearest long.
    """
    column = F.col(f"`{vector}`")
    usable = rows.where(
        F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    )
    lengths = usable.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 0
    return usable.where(F.size(column) == length).withColumn("x", F.transform(column, lambda c: F.floor(c.cast("double") * STEPS)))


def as_matrix(vectors: pd.Series) -> np.ndarray:
    """One row per vector, as 64-bit integers."""
    return np.stack(vectors.to_numpy()) if len(vectors) else np.zeros((0, 0), np.int64)


def exact_sums(rows: DataFrame, pick: Callable[[pd.DataFrame], tuple[np.ndarray, np.ndarray]]) -> dict[int, list[int]]:
    """Per group of vectors: how many there are, then the sum of each entry, all exact.

    ``pick`` gives the vectors of a batch of rows, one per matrix row, and the small whole
    number of each one's group. Entries are summed in halves of 32 bits, so that no partial sum
    overflows. A task sends one row per group and entry, whatever the number of its vectors.
    """

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            x, group = pick(batch)
            for place, column in enumerate([np.ones(len(x), np.int64), *x.T]):
                for half, numbers in enumerate((column >> 32, column & (2**32 - 1))):
                    found = np.bincount(group, numbers).astype(np.int64)
                    total = totals.setdefault((place, half), found[:0])
                    if len(total) < len(found):
                        total = np.pad(total, (0, len(found) - len(total)))
                    total[: len(found)] += found
                    totals[place, half] = total
        for place in sorted({place for place, _ in totals}):
            high, low = totals[place, 0], totals[place, 1]
            yield pd.DataFrame({"group": range(len(high)), "place": place, "high": high, "low": low})

    halves = [F.sum(F.col(half).cast("decimal(38,0)")).alias(half) for half in ("high", "low")]
    parts = rows.mapInPandas(partial, "group int, place int, high long, low long").groupBy("group", "place").agg(*halves)
    sums: dict[int, list[int]] = {}
    for r in parts.orderBy("group", "place").collect():
        sums.setdefault(r["group"], []).append(int(r["high"]) * 2**32 + int(r["low"]))
    return sums
