"""The vehicle registry extract: the light and heavy registers read as one table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercalake.sources.tables import read_table

REGISTERS: dict[str, str] = {"light": "light_regs", "heavy": "heavy_regs"}
REGISTRY_COLUMNS = [
    "reg_id", "plate", "approval_code", "market_code", "is_new", "is_cancelled",
    "reg_date", "logbook_date", "extracted_at",
]


def read_registers(spark: SparkSession, data_dir: str, before: dt.date | None = None) -> DataFrame:
    """Both registers with a leading ``register`` column ('light' or 'heavy')."""
    parts = [
        read_table(spark, data_dir, table, before).select(F.lit(register).alias("register"), *REGISTRY_COLUMNS)
        for register, table in REGISTERS.items()
    ]
    return parts[0].unionByName(parts[1])


def registers_from(light: DataFrame, heavy: DataFrame) -> DataFrame:
    """Same as :func:`read_registers` for DataFrames already loaded (or streaming)."""
    return light.select(F.lit("light").alias("register"), *REGISTRY_COLUMNS).unionByName(
        heavy.select(F.lit("heavy").alias("register"), *REGISTRY_COLUMNS)
    )
