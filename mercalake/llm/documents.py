"""What the corpus operators share: reading the tables, folds, and joins on a document's id."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from mercalake.storage import new_location

FOLDS = 5
FILTER_BITS = 1 << 24


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table with every column it has."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def fold_of(doc_id: Column) -> Column:
    """The fold, 0 to 4, that an id belongs to: CRC-32 of the id's text modulo five."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def write_once(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder that all executors share and return the table read from it.

    That also cuts the lineage: a lost executor costs a read of this table, not the work
    before it.
    """
    path = new_location(df.sparkSession, f"corpus/{name}")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key() -> Column:
    """Names a text in joins: a 64-bit hash of the whole text, null counting as empty."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def may_be_in(few: DataFrame) -> Column:
    """Whether a row's ``text_id`` may be one of ``few``: rows for which it can't need not move for a join.

    The answer comes from a bitmap of ``FILTER_BITS`` hash slots, whatever the size of ``few``.
    It is never wrong when false; when it is too full to help, the join does all the work.
    """
    slot = F.pmod(F.xxhash64("text_id", F.lit("slot")), F.lit(FILTER_BITS))
    taken = few.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 32).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 32 as int))")).alias("bits")
    )
    words = np.zeros(FILTER_BITS // 32, np.uint32)
    found = taken.toPandas()
    words[found["word"]] = found["bits"]
    bitmap = few.sparkSession.sparkContext.broadcast(words)

    @F.pandas_udf(BooleanType())
    def taken_slot(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy()
        return pd.Series((bitmap.value[at >> 5] >> (at & 31).astype(np.uint32)) & 1 == 1)

    return taken_slot(slot)
