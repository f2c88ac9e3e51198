"""Statistical feed jobs: SDMX observations and commodity prices."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercalake.operators import analytics, series
from mercalake.sources import csv_bodies
from mercalake.sources.tables import read_table
from mercalake.storage import publish, publish_split

log = logging.getLogger("mercalake")


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sdmx_obs")


def macro_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven configured national statistics series as keyed values."""
    return series.macro_series(_obs(spark, data_dir))


def policy_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main refinancing rate on the days it changed."""
    return series.policy_rate_series(_obs(spark, data_dir))


def commodity_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly prices of the configured commodities."""
    return series.commodity_series(read_table(spark, data_dir, "commodity_prices"))


def commodity_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which configured commodity codes the extract holds, and over which months."""
    return series.commodity_coverage(read_table(spark, data_dir, "commodity_prices"))


def period_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period text with its day key, unkeyable ones exposed as NULL."""
    return series.period_keys(_obs(spark, data_dir))


def sdmx_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured-series observations with an unkeyable period or a non-numeric value."""
    return series.sdmx_rejects(_obs(spark, data_dir))


def series_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue of landed series with their coverage and last landing."""
    return series.series_inventory(_obs(spark, data_dir))


def observation_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revision history of every landed observation."""
    return series.observation_revisions(_obs(spark, data_dir))


def empty_sdmx_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute columns that carry nothing within a dataflow."""
    return series.empty_columns(_obs(spark, data_dir))


def load_sdmx_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed observations typed and keyed by day; unkeyable rows quarantined.

    Reads with the declared all-text schema, writes keyed and quarantined rows in one
    pass to a new location, and returns the typed table.
    """
    typed = series.type_observations(_obs(spark, data_dir).distinct())
    table, quarantine = publish_split(typed.withColumn("keyed", F.col("date_key").isNotNull()), "keyed", "sdmx_observations")
    quarantined = quarantine.count()
    log.info("quarantined %d observations with an unkeyable period", quarantined)
    return table.select(*series.LOADED_COLUMNS).withMetadata("date_key", {"quarantined_bad_period": quarantined})


def sdmx_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw SDMX-CSV downloads as landed observations, which the statistics jobs read.

    Lines that don't fit their file's header are quarantined as delivered.
    """
    parsed = csv_bodies.sdmx_observations(csv_bodies.csv_lines(read_table(spark, data_dir, "sdmx_csv")))
    parsed = parsed.withColumn("line", F.when(~F.col("fits"), F.col("line")))
    table, quarantine = publish_split(parsed, "fits", "sdmx_csv_observations")
    log.info("quarantined %d lines that don't fit their header", quarantine.count())
    return table.drop("line")


def commodity_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commodity price downloads merged into one price extract, newer files revising older ones."""
    lines = csv_bodies.csv_lines(read_table(spark, data_dir, "commodity_csv"))
    return publish(csv_bodies.commodity_prices(lines), "commodity_prices")


def edition_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How national-accounts figures change from edition to edition."""
    return series.edition_revisions(_obs(spark, data_dir))


def indicator_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of every indicator with its time of validity, to restate the dashboard as of any moment."""
    return series.value_history(_obs(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holes in every landed series: periods never delivered or delivered without a value."""
    return series.series_gaps(_obs(spark, data_dir))


def leading_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed monthly statistics that move with vehicle registrations, or up to a year ahead of them."""
    return analytics.leading_indicators(_obs(spark, data_dir), read_table(spark, data_dir, "warehouse_regs"))
