"""Joins with aggregates that are small in practice, but not by any law."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mercalake.storage import publish


def join_small(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join ``big`` to an aggregate that is written first, so that Spark knows its size in bytes.

    Spark then broadcasts it if it is below ``spark.sql.autoBroadcastJoinThreshold``, and else
    shuffles both sides. Either way the aggregate is worked out once and never passes through
    the driver's Python.
    """
    return big.join(publish(small, "staging/small_side"), on, how)


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate."""
    row = df.first()
    return None if row is None else row[0]
