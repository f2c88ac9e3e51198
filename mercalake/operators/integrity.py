"""Integrity checks that stand in for the keys and references of a database.

Dimension membership is tested with expressions where the dimension is a fixed range
(indicators, vehicle types, calendar days), so the checks never join the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercalake import codes
from mercalake.functions.periods import in_calendar
from mercalake.operators.merge import OBSERVATION_KEY

N_INDICATORS = len(codes.INDICATORS)
VEHICLE_TYPE_IDS = [i for i, _ in codes.VEHICLE_TYPES]


def known_date() -> F.Column:
    return in_calendar("date_key", codes.CALENDAR_START, codes.CALENDAR_END)


def _with_reasons(df: DataFrame, checks: list[tuple[str, F.Column]]) -> DataFrame:
    reasons = F.filter(
        F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in checks]),
        lambda r: r.isNotNull(),
    )
    return df.withColumn("reason", F.explode(reasons))


def orphan_observation_keys(fact: DataFrame) -> DataFrame:
    """Rows whose indicator, vehicle type or date has no dimension member, one row per reason."""
    checks = [
        ("indicator", F.col("indicator_id").between(1, N_INDICATORS)),
        ("vehicle_type", F.col("vehicle_type_id").isin(*VEHICLE_TYPE_IDS)),
        ("date", known_date()),
    ]
    return _with_reasons(fact.select("value_id", *OBSERVATION_KEY), checks)


def orphan_registration_keys(fact: DataFrame, n_fuel_names: int) -> DataFrame:
    """Rows whose fuel id or date key has no dimension member; markets carry no reference."""
    fuel_ok = F.col("fuel_id").between(0, n_fuel_names - 1) | (F.col("fuel_id") == codes.UNKNOWN_ID)
    checks = [("fuel", fuel_ok), ("date", known_date())]
    return _with_reasons(fact.select("date_key", "fuel_id", "market_id"), checks)


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys held by more than one row, with the row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def duplicate_observation_keys(fact: DataFrame) -> DataFrame:
    """Repeated (indicator, date, vehicle type) keys and value ids used more than once."""
    by_key = (
        fact.groupBy(*OBSERVATION_KEY)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("value_id").alias("min_value_id"),
            F.max("value_id").alias("max_value_id"),
        )
        .where(F.col("n") > 1)
        .select(F.lit("key").alias("kind"), *OBSERVATION_KEY, "n", "min_value_id", "max_value_id")
    )
    agreed = [
        F.when(F.min(c) == F.max(c), F.min(c)).when(F.count(c) == 0, None).alias(c) for c in OBSERVATION_KEY
    ]
    by_id = (
        fact.groupBy("value_id")
        .agg(F.count(F.lit(1)).alias("n"), *[F.count(c).alias(f"_nn_{c}") for c in OBSERVATION_KEY], *agreed)
        .where(F.col("n") > 1)
        .select(
            F.lit("value_id").alias("kind"),
            *[F.when(F.col(f"_nn_{c}") == F.col("n"), F.col(c)).alias(c) for c in OBSERVATION_KEY],
            "n",
            F.col("value_id").alias("min_value_id"),
            F.col("value_id").alias("max_value_id"),
        )
    )
    return by_key.unionByName(by_id)
