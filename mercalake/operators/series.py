"""Statistical feeds to keyed indicator values: SDMX observations and commodity prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercalake import codes
from mercalake.functions.periods import any_period_key, coded_month_key, day_key, key_of, period_key, quarter_label
from mercalake.functions.text import is_decimal, is_missing_text, round_even, strip, to_integer, to_number
from mercalake.operators.merge import last_write_wins

EDITION_RE = r"^(\d{4})M([1-9]\d?)G([1-9]\d?)$"
OBS_KEY = ["indicator_id", "date_key", "vehicle_type_id"]


def key_matches(series_key: Column, pattern: str) -> Column:
    """Positional SDMX key match: same slot count, every non-empty pattern slot equal."""
    slots = pattern.split(".")
    parts = F.split(series_key, r"\.", -1)
    cond = F.size(parts) == len(slots)
    for i, slot in enumerate(slots):
        if slot:
            cond = cond & (F.get(parts, i) == slot)
    return cond


def macro_indicator(series: list[tuple[int, str, str]] = codes.MACRO_SERIES) -> Column:
    """Indicator id of a configured national series, NULL for any other row."""
    expr = None
    for indicator_id, flow, pattern in series:
        cond = (F.col("dataflow") == flow) & key_matches(F.col("series_key"), pattern)
        expr = F.when(cond, F.lit(indicator_id)) if expr is None else expr.when(cond, F.lit(indicator_id))
    return expr


def policy_rate_rows(obs: DataFrame) -> DataFrame:
    _, flow, key = codes.POLICY_RATE_SERIES
    return obs.where((F.col("dataflow") == flow) & (F.col("series_key") == key))


def macro_rows(obs: DataFrame) -> DataFrame:
    """Rows of the configured national series, tagged with their indicator id."""
    flows = sorted({flow for _, flow, _ in codes.MACRO_SERIES})
    return (
        obs.where(F.col("dataflow").isin(*flows))
        .withColumn("indicator_id", macro_indicator())
        .where(F.col("indicator_id").isNotNull())
    )


def _latest_landing(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key the latest landed row; ties take the greatest value, NULL lowest."""
    return last_write_wins(df, keys, ["landed_at", "value"])


def _keyed(rows: DataFrame, indicator: Column, key: Column) -> DataFrame:
    """Landed rows as indicator values, without those whose period has no key."""
    return rows.select(
        indicator.cast("int").alias("indicator_id"),
        "series_key",
        key.alias("date_key"),
        F.lit(codes.NOT_APPLICABLE_VEHICLE).alias("vehicle_type_id"),
        to_number("obs_value").alias("value"),
        "landed_at",
    ).where(F.col("date_key").isNotNull())


def _macro_values(obs: DataFrame) -> DataFrame:
    return _keyed(macro_rows(obs), F.col("indicator_id"), period_key("time_period"))


def _policy_values(obs: DataFrame) -> DataFrame:
    return _keyed(policy_rate_rows(obs), F.lit(codes.POLICY_RATE_SERIES[0]), day_key("time_period"))


def macro_series(obs: DataFrame) -> DataFrame:
    """The seven configured national series as (indicator, series key, day key) values."""
    return _latest_landing(_macro_values(obs), ["indicator_id", "series_key", "date_key"])


def policy_rate_series(obs: DataFrame) -> DataFrame:
    """Main refinancing rate on each day of change; days between are not filled."""
    latest = _latest_landing(_policy_values(obs), ["date_key"])
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    return latest.select(
        "indicator_id", "series_key", "date_key", "vehicle_type_id", quarter_label(day).alias("quarter"),
        "value", "landed_at",
    )


def statistics_batch(obs: DataFrame) -> DataFrame:
    """National and policy-rate values reduced to one per warehouse key.

    The latest landing wins; ties go to the greatest series key.
    """
    cols = ["indicator_id", "date_key", "vehicle_type_id", "value", "series_key", "landed_at"]
    both = macro_series(obs).select(*cols).unionByName(policy_rate_series(obs).select(*cols))
    return last_write_wins(both, OBS_KEY, ["landed_at", "series_key"]).select(*cols)


def value_history(obs: DataFrame) -> DataFrame:
    """Every value that each warehouse key has had, with the time from when and until when it held.

    Of what lands at one time, the greatest series key counts, then the greatest value. Landings
    that repeat the value before them don't start a new row; the last value has no end.
    """
    landed = last_write_wins(_macro_values(obs).unionByName(_policy_values(obs)), [*OBS_KEY, "landed_at"], ["series_key", "value"])
    in_order = Window.partitionBy(*OBS_KEY).orderBy("landed_at")
    before = F.lag(F.struct("value")).over(in_order)
    changed = landed.withColumn("_before", before).where("_before IS NULL OR NOT (_before.value <=> value)")
    return changed.select(
        *OBS_KEY, F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(in_order).alias("valid_to"), "value"
    )


def _period_number(time_period: Column) -> Column:
    """Periods of a frequency counted on without a hole; NULL if the text isn't of the row's frequency."""
    part = lambda pattern, n: F.regexp_extract(time_period, pattern, n).cast("int")
    forms = {"A": (r"^(\d{4})()$", 1), "Q": (r"^(\d{4})-[Qq]([1-4])$", 4), "M": (r"^(\d{4})-M?(0[1-9]|1[0-2])$", 12)}
    number = F.lit(None).cast("int")
    for freq, (pattern, per_year) in forms.items():
        within = part(pattern, 2) - 1 if per_year > 1 else F.lit(0)
        number = F.when((F.col("freq") == freq) & time_period.rlike(pattern), part(pattern, 1) * per_year + within).otherwise(number)
    return number


def _first_day(number: Column) -> Column:
    """The first day of a numbered period as a day key."""
    per_year = F.when(F.col("freq") == "A", 1).when(F.col("freq") == "Q", 4).otherwise(12)
    month = (number % per_year) * (12 / per_year).cast("int") + 1
    return key_of(F.floor(number / per_year), month).cast("int")


def series_gaps(obs: DataFrame) -> DataFrame:
    """Stretches of periods without a value between two that have one, per landed series.

    A period counts by its latest landing. The windows run over one row per period, which the
    calendar bounds, however often a period was delivered.
    """
    series = ["dataflow", "series_key", "freq"]
    periods = (
        obs.select(*series, _period_number(F.col("time_period")).alias("at"), "landed_at", to_number("obs_value").isNotNull().alias("filled"))
        .where("at IS NOT NULL").groupBy(*series, "at").agg(F.max(F.struct("landed_at", "filled"))["filled"].alias("filled"))
    )
    in_order = Window.partitionBy(*series).orderBy("at")
    filled = periods.withColumn("place", F.row_number().over(in_order)).where("filled")
    following = lambda column: F.lead(column).over(in_order)
    return (
        filled.select(*series, "at", following("at").alias("next"), (following("place") - F.col("place") - 1).alias("delivered"))
        .where("next > at + 1")
        .select(
            *series, _first_day(F.col("at") + 1).alias("first_date_key"), _first_day(F.col("next") - 1).alias("last_date_key"),
            F.expr("CAST(next - at - 1 AS BIGINT)").alias("n_missing"), F.expr("CAST(next - at - 1 - delivered AS BIGINT)").alias("n_undelivered"),
        )
    )


def sdmx_rejects(obs: DataFrame) -> DataFrame:
    """Configured-series rows whose period cannot be keyed or whose value is not a number."""
    cols = ["dataflow", "series_key", "time_period", "obs_value", "landed_at"]
    value_ok = is_missing_text("obs_value") | is_decimal(strip("obs_value"))

    def tagged(rows: DataFrame, key: Column) -> DataFrame:
        reason = F.when(key.isNull(), "bad_period").when(~value_ok, "bad_value")
        return rows.select(*cols, reason.alias("reason")).where(F.col("reason").isNotNull())

    macro = tagged(macro_rows(obs), period_key("time_period"))
    policy = tagged(policy_rate_rows(obs), day_key("time_period"))
    return macro.unionByName(policy)


def period_keys(obs: DataFrame) -> DataFrame:
    """Every distinct period text with its day key (NULL when it cannot be keyed) and row count."""
    return (
        obs.groupBy("time_period")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("time_period", period_key("time_period").alias("date_key"), "n_rows")
    )


def series_inventory(obs: DataFrame) -> DataFrame:
    """Per landed series: frequency, keyed periods covered, first and last key, last landing."""
    keyed = obs.withColumn("_key", any_period_key("time_period"))
    return keyed.groupBy("dataflow", "series_key").agg(
        F.max("freq").alias("freq"),
        F.count_distinct("_key").alias("n_periods"),
        F.min("_key").alias("first_date_key"),
        F.max("_key").alias("last_date_key"),
        F.max("landed_at").alias("last_landed_at"),
    )


def observation_revisions(obs: DataFrame) -> DataFrame:
    """How often each observation landed, how many values it had, and its last value.

    The sets hold different landings and values only, however often one was delivered.
    """
    v = obs.withColumn("_value", strip("obs_value"))
    return (
        v.groupBy("dataflow", "series_key", "time_period")
        .agg(
            F.size(F.collect_set("landed_at")).cast("bigint").alias("n_landings"),
            F.size(F.collect_set("_value")).cast("bigint").alias("n_values"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.max(F.struct("landed_at", "_value")).alias("_last"),
        )
        .select(
            "dataflow", "series_key", "time_period", "n_landings", "n_values", "first_landed_at",
            "last_landed_at", F.col("_last._value").alias("last_value"), (F.col("n_values") > 1).alias("revised"),
        )
    )


ATTRIBUTE_COLUMNS = ["obs_value", "obs_status", "unit_meas", "unit_mult", "title"]


def empty_columns(obs: DataFrame, columns: list[str] = ATTRIBUTE_COLUMNS) -> DataFrame:
    """Per dataflow, the attribute columns NULL or blank on every row."""
    filled = obs.groupBy("dataflow").agg(
        *[F.max(F.when(strip(c) != "", F.lit(1))).alias(c) for c in columns]
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().alias("empty")) for c in columns])
    return (
        filled.select("dataflow", F.explode(pairs).alias("p"))
        .where(F.col("p.empty"))
        .select("dataflow", F.col("p.column_name").alias("column_name"))
    )


LOADED_COLUMNS = [
    "dataflow", "series_key", "freq", "time_period", "date_key", "value", "obs_status", "unit_mult",
    "source_file", "landed_at",
]


LOADED_SCHEMA = (
    "dataflow STRING, series_key STRING, freq STRING, time_period STRING, date_key INT, value DOUBLE, "
    "obs_status STRING, unit_mult INT, source_file STRING, landed_at TIMESTAMP"
)


def type_observations(obs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed observation rows with their day key (NULL when the period cannot be keyed).

    ``keep`` names extra columns passed through unchanged.
    """
    return obs.select(
        *(keep or []),
        "dataflow", "series_key", "freq", "time_period",
        any_period_key("time_period").alias("date_key"),
        to_number("obs_value").alias("value"),
        "obs_status",
        to_integer("unit_mult").alias("unit_mult"),
        "source_file", "landed_at",
    )


def edition_revisions(obs: DataFrame) -> DataFrame:
    """Each published value of a national-accounts quarter beside that of the edition before.

    The edition is the last slot of the series key: year, month and number within the month.
    """
    slots = F.split("series_key", r"\.", -1)
    part = lambda n: F.regexp_extract("edition", EDITION_RE, n).cast("int")
    rows = (
        obs.where(F.col("dataflow").isin(*codes.EDITION_FLOWS) & (F.size(slots) == 6))
        .select(
            "dataflow", F.array_join(F.slice(slots, 1, 5), ".").alias("base_key"), period_key("time_period").alias("date_key"),
            F.get(slots, F.lit(5)).alias("edition"), to_number("obs_value").alias("value"), "landed_at",
        )
        .where(F.col("edition").rlike(EDITION_RE) & F.col("date_key").isNotNull() & F.col("value").isNotNull())
    )
    key = ["dataflow", "base_key", "date_key"]
    last = _latest_landing(rows, [*key, "edition"])
    in_order = Window.partitionBy(*key).orderBy(part(1), part(2), part(3))
    previous = F.lag("value").over(in_order)
    return last.select(*key, "edition", "value", previous.alias("previous_value")).withColumn(
        "revision", F.col("value") - F.col("previous_value")
    )


def commodity_indicator() -> Column:
    mapping = F.create_map(
        *[x for i, code in enumerate(codes.COMMODITY_CODES) for x in (F.lit(code), F.lit(codes.FIRST_COMMODITY_INDICATOR + i))]
    )
    return F.try_element_at(mapping, F.col("commodity_code"))


def commodity_series(prices: DataFrame) -> DataFrame:
    """Monthly prices of the configured commodities, rounded half to even to 2 decimals."""
    rows = prices.where(F.col("commodity_code").isin(*codes.COMMODITY_CODES)).select(
        commodity_indicator().cast("int").alias("indicator_id"),
        coded_month_key("time_period").alias("date_key"),
        round_even("obs_value", 2).alias("value"),
    )
    return (
        rows.where(F.col("date_key").isNotNull())
        .groupBy("indicator_id", "date_key")
        .agg(F.max("value").alias("value"))
        .select("indicator_id", "date_key", F.lit(codes.NOT_APPLICABLE_VEHICLE).alias("vehicle_type_id"), "value")
    )


def commodity_coverage(prices: DataFrame) -> DataFrame:
    """Per configured code: present or not, months with values, first and last month."""
    spark = prices.sparkSession
    wanted = spark.createDataFrame(
        [(c, codes.FIRST_COMMODITY_INDICATOR + i) for i, c in enumerate(codes.COMMODITY_CODES)],
        "code STRING, indicator_id INT",
    )
    has_value = F.col("obs_value").isNotNull() & ~F.isnan("obs_value")
    month = F.when(has_value, coded_month_key("time_period"))
    stats = (
        prices.where(F.col("commodity_code").isin(*codes.COMMODITY_CODES))
        .groupBy(F.col("commodity_code").alias("code"))
        .agg(
            F.count_distinct(month).alias("n_months"),
            F.min(month).alias("first_date_key"),
            F.max(month).alias("last_date_key"),
        )
        .withColumn("present", F.lit(True))
    )
    return F.broadcast(wanted).join(stats, "code", "left").select(
        "code",
        "indicator_id",
        F.coalesce("present", F.lit(False)).alias("present"),
        F.coalesce("n_months", F.lit(0)).cast("bigint").alias("n_months"),
        "first_date_key",
        "last_date_key",
    )
