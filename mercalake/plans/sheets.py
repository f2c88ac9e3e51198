"""Workbook sheet jobs over the cell table of downloaded workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercalake.operators import sheets
from mercalake.sources.tables import read_table


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_cells")


def sheet_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.sheet_headers(_cells(spark, data_dir))


def newest_sheet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.newest_files(_cells(spark, data_dir))


def freight_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.freight_series(_cells(spark, data_dir))


def price_delta_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.price_delta_series(_cells(spark, data_dir))


def rolling_effect_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.rolling_effect_series(_cells(spark, data_dir))


def calendar_effect_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.calendar_effect_series(_cells(spark, data_dir))


def sheet_label_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.sheet_label_rejects(_cells(spark, data_dir))


def wide_quarterly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.wide_quarterly_series(_cells(spark, data_dir))


def wide_unemployment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.wide_unemployment_series(_cells(spark, data_dir))


def long_confidence_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.long_confidence_series(_cells(spark, data_dir))


def wide_energy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.wide_energy_series(_cells(spark, data_dir))


def wide_yearly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.wide_yearly_series(_cells(spark, data_dir))


def statistical_sheet_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which statistical sheets carry the label of their indicator, and how many values they give."""
    return sheets.statistical_sheet_check(_cells(spark, data_dir))
