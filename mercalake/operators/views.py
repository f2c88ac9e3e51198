"""Published views of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercalake import codes
from mercalake.functions.periods import in_calendar, key_date, quarter_label


def observation_view(fact: DataFrame) -> DataFrame:
    """Observation fact as published: single-precision values, flag named isLatest."""
    return fact.select(
        "value_id",
        "indicator_id",
        "date_key",
        "vehicle_type_id",
        F.col("value").cast("float").alias("value"),
        F.col("is_latest").alias("isLatest"),
    )


def registration_view(fact: DataFrame) -> DataFrame:
    """Registration fact as published, columns in publishing order, flag named latest."""
    return fact.select("date_key", "market_id", "fuel_id", "value", F.col("is_latest").alias("latest"))


def bi_wide_view(fact: DataFrame, indicators: DataFrame) -> DataFrame:
    """Each observation with its calendar parts and its indicator's source, name and unit.

    Calendar membership and parts are computed from the key itself, which is the same
    as an inner join with the calendar dimension but needs no join; the 39-row indicator
    dimension is broadcast. Rows of unknown indicators or days are dropped.
    """
    d = key_date("date_key")
    dated = fact.where(in_calendar("date_key", codes.CALENDAR_START, codes.CALENDAR_END)).withColumn("full_date", d)
    dims = indicators.select("indicator_id", "source_name", "source_desc", "indicator_name", "unit", "is_percent")
    return dated.join(dims, "indicator_id").select(
        "indicator_id",
        "date_key",
        "vehicle_type_id",
        "value",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
        quarter_label("full_date").alias("quarter"),
        "full_date",
        "source_name",
        "source_desc",
        "indicator_name",
        "unit",
        "is_percent",
        "is_latest",
    )


def define_star_views(tables: dict[str, DataFrame]) -> None:
    """Register the star tables and their published views, the wide one included."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    observation_view(tables["fact_observation"]).createOrReplaceTempView("observation_view")
    registration_view(tables["fact_registration"]).createOrReplaceTempView("registration_view")
    bi_wide_view(tables["fact_observation"], tables["dim_indicator"]).createOrReplaceTempView("bi_wide_view")
