"""Warehouse creation and exports: bootstrap, star views, text export."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mercalake.functions.text import latin1_only
from mercalake.operators import views
from mercalake.operators.dimensions import (
    calendar_dimension,
    fuel_table,
    indicator_dimension,
    market_table,
    vehicle_type_dimension,
)
from mercalake.sources.tables import SCHEMAS, read_table
from mercalake.storage import VersionedTable, new_location, write_counted

log = logging.getLogger("mercalake")

STATUS_SCHEMA = "table_name STRING, n_rows BIGINT"
EXPORT_SCHEMA = "view_name STRING, written BOOLEAN, n_rows BIGINT"

FACT_SCHEMAS = {"fact_observation": SCHEMAS["warehouse_obs"], "fact_registration": SCHEMAS["warehouse_regs"]}
#: Observations are kept by indicator, registrations by month.
FACT_PARTS = {"fact_observation": "indicator_id", "fact_registration": "date_key DIV 100"}
DIMENSION_KEYS = {
    "dim_indicator": ["indicator_id"],
    "dim_vehicle_type": ["vehicle_type_id"],
    "dim_date": ["date_key"],
    "dim_fuel": ["fuel_id"],
    "dim_market": ["market_id"],
}


def fact_table(spark: SparkSession, root: str, name: str) -> VersionedTable:
    """A stored fact, cut into the parts that a refresh changes or leaves."""
    return VersionedTable(spark, root, name, FACT_PARTS[name])


def seeded_dimensions(spark: SparkSession, fuels: DataFrame, markets: DataFrame) -> dict[str, DataFrame]:
    return {
        "dim_indicator": indicator_dimension(spark),
        "dim_vehicle_type": vehicle_type_dimension(spark),
        "dim_date": calendar_dimension(spark),
        "dim_fuel": fuel_table(fuels),
        "dim_market": market_table(markets),
    }


def bootstrap(spark: SparkSession, fuels: DataFrame, markets: DataFrame, root: str) -> DataFrame:
    """Create (or complete) the warehouse under ``root``; returns rows per table.

    Dimension rows are inserted only where their key is absent, facts are created
    empty with their declared schema; existing rows are never changed, so a rerun
    adds nothing. Each table is committed to its own location.
    """
    tables = {}
    for name, seed in seeded_dimensions(spark, fuels, markets).items():
        table = VersionedTable(spark, root, name)
        existing = table.current(seed.schema)
        if existing is None:
            table.commit(seed)
        else:
            missing = seed.join(existing.select(*DIMENSION_KEYS[name]), DIMENSION_KEYS[name], "left_anti")
            if not missing.isEmpty():
                table.commit(existing.unionByName(missing))
        tables[name] = table, seed.schema
    for name, ddl in FACT_SCHEMAS.items():
        table, schema = fact_table(spark, root, name), StructType.fromDDL(ddl)
        if not table.version():
            table.commit(spark.createDataFrame([], schema))
        tables[name] = table, schema
    views.define_star_views({name: table.current(schema) for name, (table, schema) in tables.items()})
    status = [(name, sum(n for _, n in table.homes().values())) for name, (table, _) in tables.items()]
    return spark.createDataFrame(status, STATUS_SCHEMA)


def bootstrap_warehouse(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Create an empty warehouse (facts, seeded dimensions, calendar); safe to run again."""
    root = root or new_location(spark, "warehouse")
    return bootstrap(spark, read_table(spark, data_dir, "fuels"), read_table(spark, data_dir, "markets"), root)


def star_views(spark: SparkSession, obs: DataFrame, regs: DataFrame, fuels: DataFrame, markets: DataFrame) -> dict[str, DataFrame]:
    """The seven exported views (the wide dashboard view is not exported)."""
    return {
        "observation_view": views.observation_view(obs),
        "registration_view": views.registration_view(regs),
        "dim_date": calendar_dimension(spark),
        "dim_indicator": indicator_dimension(spark),
        "dim_vehicle_type": vehicle_type_dimension(spark),
        "dim_fuel": fuel_table(fuels),
        "dim_market": market_table(markets),
    }


def export_views(spark: SparkSession, frames: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each view to its own folder; a failed view is reported and the rest go on."""
    status = []
    for name, df in frames.items():
        path = f"{root.rstrip('/')}/{name}"
        try:
            status.append((name, True, write_counted(df, path)))
        except Exception as err:
            log.error("export of %s failed: %s", name, err)
            status.append((name, False, None))
    return spark.createDataFrame(status, EXPORT_SCHEMA)


def export_star(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Export the seven star views as typed columnar files, one folder each."""
    frames = star_views(
        spark,
        read_table(spark, data_dir, "warehouse_obs"),
        read_table(spark, data_dir, "warehouse_regs"),
        read_table(spark, data_dir, "fuels"),
        read_table(spark, data_dir, "markets"),
    )
    return export_views(spark, frames, root or new_location(spark, "export"))


def as_latin1_text(df: DataFrame) -> DataFrame:
    """Every column as text, characters above U+00FF deleted; NULL stays NULL.

    Timestamps are written ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC.
    """
    tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        kind = field.dataType.typeName()
        if kind == "timestamp":
            text = F.date_format(F.to_utc_timestamp(c, tz), "yyyy-MM-dd HH:mm:ss.SSSSSS")
        elif kind == "string":
            text = c
        else:
            text = c.cast("string")
        cols.append(latin1_only(text).alias(field.name))
    return df.select(*cols)


def write_latin1_csv(df: DataFrame, path: str) -> None:
    """Header line and rows as ISO-8859-1 text; leading and trailing spaces are kept."""
    df.write.mode("errorifexists").options(
        header=True, encoding="ISO-8859-1", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)


def latin1_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The workbook cell table as ISO-8859-1 text with a header line."""
    text = as_latin1_text(read_table(spark, data_dir, "sheet_cells"))
    write_latin1_csv(text, new_location(spark, "latin1_export"))
    return text
