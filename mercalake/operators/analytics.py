"""Dashboard and reconciliation queries over the stored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercalake import codes
from mercalake.functions.periods import key_date, year_month
from mercalake.functions.text import to_number
from mercalake.operators.joins import join_small
from mercalake.operators.merge import last_write_wins


def with_real_day(fact: DataFrame) -> DataFrame:
    """Keep rows whose date key names a real day, adding that day as ``_day``."""
    return fact.withColumn("_day", key_date("date_key")).where(F.col("_day").isNotNull())


def latest_series_dates(fact: DataFrame) -> DataFrame:
    """Per (indicator, vehicle type): first and last date key, rows and NULL values."""
    return fact.groupBy("indicator_id", "vehicle_type_id").agg(
        F.min("date_key").alias("first_date_key"),
        F.max("date_key").alias("last_date_key"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null_values"),
    )


def latest_month_summary(fact: DataFrame) -> DataFrame:
    """Newest (year, month) of the registration fact with its distinct days and rows."""
    days = with_real_day(fact).withColumn("_ym", F.year("_day") * 100 + F.month("_day"))
    per_month = days.groupBy("_ym").agg(
        F.count_distinct("date_key").alias("n_days"), F.count(F.lit(1)).alias("n_rows")
    )
    newest = per_month.agg(F.max("_ym").alias("_ym"))
    return per_month.join(newest, "_ym").select(
        (F.col("_ym") / 100).cast("int").alias("year"),
        (F.col("_ym") % 100).cast("int").alias("month"),
        "n_days",
        "n_rows",
    )


def monthly_market_totals(fact: DataFrame) -> DataFrame:
    """Per market and ``yyyy-MM``: summed counts (NULLs ignored) and distinct days."""
    days = with_real_day(fact)
    return days.groupBy("market_id", year_month("_day").alias("year_month")).agg(
        F.sum("value").cast("bigint").alias("total"), F.count_distinct("date_key").alias("n_days")
    )


def fuel_share_by_month(fact: DataFrame, market_id: int = 7) -> DataFrame:
    """Each fuel's monthly count in one market and its share of that month's total."""
    days = with_real_day(fact.where((F.col("market_id") == market_id) & F.col("value").isNotNull()))
    per_fuel = days.groupBy(year_month("_day").alias("year_month"), "fuel_id").agg(
        F.sum("value").cast("bigint").alias("n")
    )
    month_total = per_fuel.groupBy("year_month").agg(F.sum("n").alias("_total"))
    joined = join_small(per_fuel, month_total, ["year_month"], "inner")
    share = F.when(F.col("_total") != 0, F.col("n") / F.col("_total"))
    return joined.select("year_month", "fuel_id", "n", share.cast("double").alias("share"))


def registrations_vs_macro(regs_fact: DataFrame, obs_fact: DataFrame, indicators: dict[str, int]) -> DataFrame:
    """Monthly registration totals beside chosen monthly indicators of the same month.

    ``indicators`` maps an output column to an indicator id; the value is taken at the
    month's first day for the not-applicable vehicle type, the greatest value_id winning.
    """
    monthly = (
        with_real_day(regs_fact)
        .groupBy(year_month("_day").alias("year_month"))
        .agg(F.sum("value").cast("bigint").alias("registrations"))
    )
    ids = list(indicators.values())
    first_days = obs_fact.where(
        F.col("indicator_id").isin(*ids)
        & (F.col("vehicle_type_id") == codes.NOT_APPLICABLE_VEHICLE)
        & (F.col("date_key") % 100 == 1)
    )
    picked = last_write_wins(
        first_days.select("indicator_id", "date_key", "value_id", "value"), ["indicator_id", "date_key"], ["value_id"]
    )
    month_text = F.concat_ws(
        "-", (F.col("date_key") / 10000).cast("int").cast("string"),
        F.lpad(((F.col("date_key") / 100).cast("int") % 100).cast("string"), 2, "0"),
    )
    wide = picked.groupBy(month_text.alias("year_month")).agg(
        *[F.max(F.when(F.col("indicator_id") == i, F.col("value"))).alias(name) for name, i in indicators.items()]
    )
    return monthly.join(wide, "year_month", "left").select("year_month", "registrations", *indicators)


def reconcile_counts(fresh_facts: DataFrame, stored: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Per (yyyy-MM, fuel, market): stored and fresh sums where they differ or one is absent.

    Missing values don't count: a group that holds nothing else is absent.
    """
    def monthly(df: DataFrame, name: str) -> DataFrame:
        return (
            with_real_day(df.where(F.col("value").isNotNull()))
            .withColumn("year_month", year_month("_day"))
            .where(F.col("year_month").between(first_month, last_month))
            .groupBy("year_month", "fuel_id", "market_id")
            .agg(F.sum("value").cast("bigint").alias(name), F.lit(True).alias(f"_has_{name}"))
        )

    joined = monthly(stored, "stored").join(
        monthly(fresh_facts, "fresh"), ["year_month", "fuel_id", "market_id"], "full_outer"
    )
    diff = F.coalesce(F.col("fresh"), F.lit(0)) - F.coalesce(F.col("stored"), F.lit(0))
    differs = (
        F.col("_has_stored").isNull()
        | F.col("_has_fresh").isNull()
        | ~F.col("stored").eqNullSafe(F.col("fresh"))
    )
    return joined.where(differs).select(
        "year_month", "fuel_id", "market_id", "stored", "fresh", diff.cast("bigint").alias("diff")
    )



def year_over_year(monthly: DataFrame, keys: list[str], value: str = "total") -> DataFrame:
    """Each month's value beside the same month one year earlier, and the relative change.

    An equi-join of the monthly aggregate with itself shifted by twelve months: no window,
    so a large group never concentrates in one task.
    """
    prior = monthly.select(
        *keys,
        F.date_format(F.add_months(F.to_date(F.concat(F.col("year_month"), F.lit("-01"))), 12), "yyyy-MM").alias("year_month"),
        F.col(value).alias("prior_year_total"),
    )
    joined = monthly.select(*keys, "year_month", value).join(prior, [*keys, "year_month"], "left")
    change = F.when(F.col("prior_year_total") != 0, F.col(value) / F.col("prior_year_total") - 1)
    return joined.select(*keys, "year_month", value, "prior_year_total", change.cast("double").alias("yoy_change"))


def latest_values(fact: DataFrame) -> DataFrame:
    """The newest value of each (indicator, vehicle type) series, with its date.

    On a repeated key at the newest date the greatest value_id wins. A partial
    aggregate per series: no window, so a large series is not gathered in one task.
    """
    best = fact.groupBy("indicator_id", "vehicle_type_id").agg(
        F.max(F.struct("date_key", "value_id", "value")).alias("_newest")
    )
    return best.select(
        "indicator_id",
        "vehicle_type_id",
        F.col("_newest.date_key").alias("date_key"),
        F.col("_newest.value_id").alias("value_id"),
        F.col("_newest.value").alias("value"),
    )


def yearly_change(monthly: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys, month, change): each month's value over that of a year earlier, minus 1; months are counted on."""
    before = monthly.select(*keys, (F.col("month") + 12).alias("month"), F.col(value).alias("_before"))
    change = F.col(value) / F.col("_before") - 1
    return monthly.join(before, [*keys, "month"]).where(f"_before != 0 AND {value} IS NOT NULL").select(*keys, "month", change.alias("change"))


def leading_indicators(obs: DataFrame, regs_fact: DataFrame, lags: int = 12, least_pairs: int = 24) -> DataFrame:
    """How closely each landed monthly statistic moves with registrations ``lag`` months later.

    Both sides are compared as yearly change. The registrations, one row a month, are
    broadcast; the statistics are reduced to one row per series and month before they are
    multiplied by the lags.
    """
    form = r"^(\d{4})-M?(0[1-9]|1[0-2])$"
    part = lambda n: F.regexp_extract("time_period", form, n).cast("int")
    series = ["dataflow", "series_key"]
    values = last_write_wins(
        obs.where(F.col("time_period").rlike(form)).select(*series, (part(1) * 12 + part(2)).alias("month"), to_number("obs_value").alias("value"), "landed_at"),
        [*series, "month"], ["landed_at", "value"],
    ).drop("landed_at")
    monthly = with_real_day(regs_fact).groupBy((F.year("_day") * 12 + F.month("_day")).alias("month")).agg(F.sum("value").alias("total"))
    registrations = yearly_change(monthly, [], "total").select("month", F.col("change").alias("registrations"))
    pairs = (
        yearly_change(values, series, "value").withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(lags))))
        .withColumn("month", F.col("month") + F.col("lag"))
        .join(F.broadcast(registrations), "month")  # one row per calendar month
    )
    flat = lambda column: F.min(column) == F.max(column)
    # Not F.corr, which divides by zero for a group without variation even where its result isn't used.
    scaled = F.try_divide(F.covar_pop("change", "registrations"), F.stddev_pop("change"))
    correlation = F.try_divide(scaled, F.stddev_pop("registrations"))
    return (
        pairs.groupBy(*series, "lag").agg(
            F.count(F.lit(1)).alias("n"),
            F.when(~(flat("change") | flat("registrations")), correlation).alias("correlation"),
        ).where(F.col("n") >= least_pairs)
    )
