"""Declared schemas of the landed input tables and a reader that enforces them.

Inputs are read with the schema below rather than inferred, so a column whose type
drifts in a new delivery fails loudly instead of silently changing the results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "light_regs": (
        "reg_id BIGINT, plate STRING, approval_code STRING, market_code STRING, is_new INT, "
        "is_cancelled INT, reg_date DATE, logbook_date DATE, extracted_at TIMESTAMP"
    ),
    "heavy_regs": (
        "reg_id BIGINT, plate STRING, approval_code STRING, market_code STRING, is_new INT, "
        "is_cancelled INT, reg_date DATE, logbook_date DATE, extracted_at TIMESTAMP"
    ),
    "approvals": (
        "approval_code STRING, heavy_fuel_code STRING, light_fuel_code STRING, maker STRING, "
        "model_desc STRING, approved_on DATE"
    ),
    "markets": "market_code STRING, market_name STRING",
    "fuels": "fuel_code STRING, fuel_name STRING",
    "cancel_reports": "reg_id BIGINT, register STRING, reported_at TIMESTAMP",
    "sdmx_obs": (
        "dataflow STRING, series_key STRING, freq STRING, time_period STRING, obs_value STRING, "
        "obs_status STRING, unit_meas STRING, unit_mult STRING, title STRING, source_file STRING, "
        "landed_at TIMESTAMP"
    ),
    "commodity_prices": (
        "commodity_code STRING, country_code STRING, unit_code STRING, frequency_code STRING, "
        "time_period STRING, obs_value DOUBLE"
    ),
    "sdmx_csv": "file_id BIGINT, path STRING, landed_at TIMESTAMP, body STRING",
    "commodity_csv": "file_id BIGINT, path STRING, landed_at TIMESTAMP, body STRING",
    "sheet_cells": (
        "file STRING, sheet STRING, row_no INT, col_no INT, text STRING, modified_at TIMESTAMP"
    ),
    "catalog_xml": (
        "doc_id BIGINT, url STRING, kind STRING, http_status INT, error STRING, body STRING, "
        "fetched_at TIMESTAMP"
    ),
    "warehouse_obs": (
        "value_id BIGINT, indicator_id INT, date_key INT, vehicle_type_id INT, value DOUBLE, "
        "is_latest BOOLEAN"
    ),
    "warehouse_regs": (
        "date_key INT, fuel_id INT, market_id INT, value BIGINT, is_latest BOOLEAN"
    ),
}


#: When a row of a landed table arrived; tables without such a column always count as a whole.
ARRIVED = {
    "light_regs": "extracted_at", "heavy_regs": "extracted_at", "cancel_reports": "reported_at",
    "sdmx_obs": "landed_at", "sheet_cells": "modified_at",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, before: dt.date | None = None) -> DataFrame:
    """Read one landed table with its declared schema; with ``before``, only what had arrived by then (UTC)."""
    table = spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))
    if before is None or name not in ARRIVED:
        return table
    return table.where(F.col(ARRIVED[name]) < F.lit(dt.datetime.combine(before, dt.time(), dt.timezone.utc)))


def read_optional(spark: SparkSession, data_dir: str, name: str, before: dt.date | None = None) -> DataFrame:
    """Read a table that may not have been delivered; a missing one reads as empty.

    Only a missing path is tolerated; any other failure propagates.
    """
    from pyspark.errors import AnalysisException

    try:
        df = read_table(spark, data_dir, name, before)
        df.schema  # resolves the path
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema_of(name))
