"""Dimension tables of the star schema: code lists, indicators and the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercalake import codes
from mercalake.functions.periods import date_key, quarter_label

INDICATOR_SCHEMA = (
    "indicator_id INT, source_id INT, source_name STRING, source_desc STRING, event_id INT, "
    "indicator_name STRING, unit STRING, is_percent BOOLEAN"
)
MEMBER_SCHEMA = "dimension STRING, id INT, code STRING, name STRING"


def indicator_dimension(spark: SparkSession) -> DataFrame:
    """The 39 published indicators with their source, unit and percent flag."""
    rows = [
        (iid, sid, sname, codes.SOURCE_DESCRIPTIONS[sid], iid, name, unit, unit == codes.PERCENT_UNIT)
        for iid, sid, sname, name, unit in codes.INDICATORS
    ]
    return spark.createDataFrame(rows, INDICATOR_SCHEMA)


def vehicle_type_dimension(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(codes.VEHICLE_TYPES, "vehicle_type_id INT, vehicle_type_name STRING")


def calendar_dimension(
    spark: SparkSession, start: str = codes.CALENDAR_START, end: str = codes.CALENDAR_END
) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, generated on the executors."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("full_date")
    )
    return days.select(
        date_key("full_date").alias("date_key"),
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
        quarter_label("full_date").alias("quarter"),
        "full_date",
    )


def fuel_members(fuels: DataFrame) -> DataFrame:
    """Fuel dimension: one member per distinct name, id = its 0-based position in byte order.

    The code is the least fuel code carrying the name; the unknown member 99 ('ND') is added.
    A single-partition window is fine here: the input is a code list, not a fact.
    """
    names = fuels.groupBy("fuel_name").agg(F.min("fuel_code").alias("code"))
    ranked = names.select(
        F.lit("fuel").alias("dimension"),
        (F.row_number().over(Window.orderBy("fuel_name")) - 1).cast("int").alias("id"),
        "code",
        F.col("fuel_name").alias("name"),
    )
    unknown = fuels.sparkSession.createDataFrame(
        [("fuel", codes.UNKNOWN_ID, codes.UNKNOWN_FUEL_CODE, codes.UNKNOWN_FUEL_NAME)], MEMBER_SCHEMA
    )
    return ranked.unionByName(unknown)


def market_members(markets: DataFrame) -> DataFrame:
    """Market dimension: id = numeric market code, plus the unknown member 99."""
    known = markets.select(
        F.lit("market").alias("dimension"),
        F.col("market_code").try_cast("int").alias("id"),
        F.col("market_code").alias("code"),
        F.col("market_name").alias("name"),
    )
    unknown = markets.sparkSession.createDataFrame(
        [("market", codes.UNKNOWN_ID, None, codes.UNKNOWN_MARKET_NAME)], MEMBER_SCHEMA
    )
    return known.unionByName(unknown)


def vehicle_type_members(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [("vehicle_type", i, None, name) for i, name in codes.VEHICLE_TYPES], MEMBER_SCHEMA
    )


def code_list_members(fuels: DataFrame, markets: DataFrame) -> DataFrame:
    """Fuel, market and vehicle-type members with the ids the registration fact uses."""
    return (
        fuel_members(fuels)
        .unionByName(market_members(markets))
        .unionByName(vehicle_type_members(fuels.sparkSession))
    )


def fuel_table(fuels: DataFrame) -> DataFrame:
    """``dim_fuel``: fuel_id, fuel_code, fuel_name."""
    return fuel_members(fuels).select(
        F.col("id").alias("fuel_id"), F.col("code").alias("fuel_code"), F.col("name").alias("fuel_name")
    )


def market_table(markets: DataFrame) -> DataFrame:
    """``dim_market``: market_id, market_name."""
    return market_members(markets).select(F.col("id").alias("market_id"), F.col("name").alias("market_name"))
