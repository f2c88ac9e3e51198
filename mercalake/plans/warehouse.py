"""Warehouse jobs over the stored facts: flags, merges, checks, views and dashboard queries."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercalake.operators import analytics, integrity, latest, merge, views
from mercalake.operators.conform import stage_batch
from mercalake.operators.dimensions import code_list_members, indicator_dimension
from mercalake.operators.series import statistics_batch
from mercalake.plans.registry import REPORT_AS_OF, facts_for
from mercalake.sources.tables import read_table
from mercalake.storage import publish

log = logging.getLogger("mercalake")

ROLLBACK_OBSERVATIONS_AFTER = 20260331
ROLLBACK_REGISTRATIONS_AFTER = 20260630
# Panel columns of the registrations dashboard: output column -> indicator id.
MACRO_PANEL = {"unemployment": 3, "confidence": 5, "fuel_price": 8}


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_obs")


def _regs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_regs")


# Flags


def flag_latest_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation flag rewritten: true at each (indicator, vehicle type)'s newest date."""
    return latest.flag_latest_per_series(_obs(spark, data_dir))


def flag_latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration flag rewritten: true on every day of the newest month of the table."""
    return latest.flag_latest_month(_regs(spark, data_dir))


def flag_latest_registration_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older registration flag: true on the newest day of each (fuel, market)."""
    return latest.flag_latest_registration_day(_regs(spark, data_dir))


def rollback_observations_after(spark: SparkSession, data_dir: str, cutoff: int = ROLLBACK_OBSERVATIONS_AFTER) -> DataFrame:
    """Drop observations dated after ``cutoff`` and reflag what remains."""
    return latest.flag_latest_per_series(_obs(spark, data_dir).where(F.col("date_key") <= cutoff))


def rollback_registrations_after(spark: SparkSession, data_dir: str, cutoff: int = ROLLBACK_REGISTRATIONS_AFTER) -> DataFrame:
    """Drop registration rows dated after ``cutoff`` and reflag the newest month."""
    return latest.flag_latest_month(_regs(spark, data_dir).where(F.col("date_key") <= cutoff))


# Checks


def orphan_observation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation rows whose indicator, vehicle type or date has no dimension member."""
    return integrity.orphan_observation_keys(_obs(spark, data_dir))


def n_fuel_names(spark: SparkSession, data_dir: str) -> int:
    return read_table(spark, data_dir, "fuels").select("fuel_name").distinct().count()


def orphan_registration_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration rows whose fuel id or date key has no dimension member."""
    return integrity.orphan_registration_keys(_regs(spark, data_dir), n_fuel_names(spark, data_dir))


def duplicate_observation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation keys held by several rows and value ids used twice."""
    return integrity.duplicate_observation_keys(_obs(spark, data_dir))


# Dashboard queries


def latest_date_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last stored date per indicator series, with row and missing-value counts."""
    return analytics.latest_series_dates(_obs(spark, data_dir))


def latest_registration_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest year and month of the registration fact."""
    return analytics.latest_month_summary(_regs(spark, data_dir))


def monthly_registration_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly registration totals per market."""
    return analytics.monthly_market_totals(_regs(spark, data_dir))


def fuel_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel mix of new passenger cars (market 7) per month."""
    return analytics.fuel_share_by_month(_regs(spark, data_dir), market_id=7)


def registrations_vs_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly registrations beside unemployment, business confidence and fuel prices."""
    return analytics.registrations_vs_macro(_regs(spark, data_dir), _obs(spark, data_dir), MACRO_PANEL)


def reconcile_registrations(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Fresh registration counts against the stored fact, per month, fuel and market."""
    last = as_of.replace(day=1) - dt.timedelta(days=1)
    return analytics.reconcile_counts(facts_for(spark, data_dir, as_of), _regs(spark, data_dir), "2023-01", f"{last:%Y-%m}")


# Views


def observation_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.observation_view(_obs(spark, data_dir))


def registration_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.registration_view(_regs(spark, data_dir))


def bi_wide_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.bi_wide_view(_obs(spark, data_dir), indicator_dimension(spark))


def seed_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel, market and vehicle-type members with the ids the registration fact uses."""
    return code_list_members(read_table(spark, data_dir, "fuels"), read_table(spark, data_dir, "markets"))


# Merges


def registration_batch(
    spark: SparkSession, data_dir: str, as_of: dt.date, before: dt.date | None = None
) -> DataFrame:
    """The month's registration facts summed per key, written once so that later steps
    (date bounds, merge, newest month) read the small result instead of recounting."""
    facts = merge.sum_per_key(facts_for(spark, data_dir, as_of, before))
    return stage_batch(facts, "date_key INT, fuel_id INT, market_id INT, value BIGINT", "registration_batch")


def check_registrations(spark: SparkSession, data_dir: str, state: DataFrame) -> None:
    """Fail on repeated keys; warn about unknown fuels."""
    _require_unique(state, merge.REGISTRATION_KEY)
    orphans = integrity.orphan_registration_keys(state, n_fuel_names(spark, data_dir))
    n_unknown = orphans.where(F.col("reason") == "fuel").count()
    if n_unknown:
        log.warning("registration fact holds %d rows with an unknown fuel id", n_unknown)


def upsert_registrations(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """A month's registration facts merged into the stored fact; written to a new location."""
    batch = registration_batch(spark, data_dir, as_of)
    merged = publish(merge.upsert_registrations(_regs(spark, data_dir), batch), "fact_registration")
    _require_unique(merged, merge.REGISTRATION_KEY)
    return merged


def refresh_registrations(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Registration refresh: merge the month's counts, reflag the newest month, export the view."""
    batch = registration_batch(spark, data_dir, as_of)
    state = publish(latest.upsert_and_flag_month(_regs(spark, data_dir), batch), "fact_registration")
    check_registrations(spark, data_dir, state)
    publish(views.registration_view(state), "export/registration_view")
    return state


def _require_unique(df: DataFrame, keys: list[str]) -> None:
    dups = integrity.duplicate_keys(df, keys).limit(1).count()
    if dups:
        raise ValueError(f"keys {keys} are not unique after the merge")


def last_write_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed statistics reduced to one value per warehouse key, the latest landing winning."""
    return statistics_batch(read_table(spark, data_dir, "sdmx_obs"))


def _statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed statistics as a written batch, which merges read several times."""
    return publish(last_write_per_key(spark, data_dir), "staging/observation_batch")


def upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed statistics merged into the observation fact; written to a new location."""
    return publish(merge.upsert_observations(_obs(spark, data_dir), _statistics(spark, data_dir)), "fact_observation")


def insert_missing_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed statistics added only for keys the observation fact lacks."""
    return merge.insert_missing_observations(_obs(spark, data_dir), _statistics(spark, data_dir))


def assign_value_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence ids for the observation keys the landed statistics add."""
    return merge.new_observation_keys(_obs(spark, data_dir), _statistics(spark, data_dir))


def registration_yoy_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly registrations per market against the same month of the year before."""
    return analytics.year_over_year(analytics.monthly_market_totals(_regs(spark, data_dir)), ["market_id"])


def latest_indicator_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest stored value of every indicator series, for the dashboard's headline tiles."""
    return analytics.latest_values(_obs(spark, data_dir))
