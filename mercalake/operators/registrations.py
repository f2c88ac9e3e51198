"""Daily counts of new registrations and the data-quality reports around them.

A registration counts when it is a new vehicle with a plate, its type approval is
known, it is not cancelled (or cancelled but listed as still reportable), and its
window date falls in the reporting window. Heavy vehicles are windowed on the logbook
date and limited to the bus, lorry and heavy-trailer markets; light vehicles are
windowed on the registration date. Both registers are counted by registration day.

Plan shape (the registry is the only large input):
  scan (pruned, filters pushed down) -> dedupe on (register, reg_id)
  -> cancellation check joined on the same key (reuses the dedupe's partitioning)
  -> count per (register, approval, market, day)
  -> approval join on that aggregate -> broadcast code lists -> final sum.
The number of tasks follows the size of the registry, so each holds a bounded part of it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercalake.codes import HEAVY_MARKET_CODES, UNKNOWN_FUEL_CODE
from mercalake.functions.periods import date_key
from mercalake.operators.joins import join_small

WINDOW_START = dt.date(2023, 1, 1)
REG_KEY = ["register", "reg_id"]
#: Registrations per task at most, on average. A task holds its registrations in memory, at about half a kilobyte each.
TASK_ROWS = 500_000


def reporting_window(as_of: dt.date, start: dt.date = WINDOW_START) -> tuple[dt.date, dt.date]:
    """[start, first day of ``as_of``'s month): the months fully reported at ``as_of``."""
    return start, as_of.replace(day=1)


def window_date() -> Column:
    """The date a registration is windowed on: logbook date for heavy, registration date for light."""
    return F.when(F.col("register") == "heavy", F.col("logbook_date")).otherwise(F.col("reg_date"))


def in_window(start: dt.date, end: dt.date) -> Column:
    d = window_date()
    return (d >= F.lit(start)) & (d < F.lit(end))


def market_allowed() -> Column:
    """Heavy rows only for the configured markets; light rows for any market (NULL included)."""
    return (F.col("register") != "heavy") | F.col("market_code").isin(*HEAVY_MARKET_CODES)


def listed_cancellations(cancel_reports: DataFrame) -> DataFrame:
    """Distinct (register, reg_id) still reportable although cancelled; repeats count once."""
    return cancel_reports.select(*REG_KEY).distinct().withColumn("listed", F.lit(True))


def not_cancelled() -> Column:
    """Kept when not cancelled, or cancelled but listed; a NULL flag drops the row."""
    flag = F.col("is_cancelled")
    return (flag == 0) | ((flag == 1) & F.coalesce(F.col("listed"), F.lit(False)))


def qualifying(
    regs: DataFrame, cancel_reports: DataFrame, start: dt.date, end: dt.date, also: tuple[str, ...] = ()
) -> DataFrame:
    """Distinct registrations passing every rule except the approval match.

    ``also`` names further registry columns to keep.

    Filters that do not need the other tables run first so they reach the scan; the
    copies are then collapsed on a (register, reg_id) partitioning, which the
    cancellation join on the same key reuses.
    """
    slim = passing_own_rules(regs, start, end, also)
    return collapse_copies(slim, tasks_for(regs)).join(listed_cancellations(cancel_reports), REG_KEY, "left").where(not_cancelled())


def passing_own_rules(regs: DataFrame, start: dt.date, end: dt.date, also: tuple[str, ...] = ()) -> DataFrame:
    """Registry rows that pass every rule which needs no other table, copies included."""
    return (
        regs.where(in_window(start, end))
        .where((F.col("is_new") == 1) & F.col("plate").isNotNull() & F.col("is_cancelled").isNotNull())
        .where(market_allowed() & F.col("approval_code").isNotNull())
        .select(*REG_KEY, "approval_code", "market_code", "reg_date", "is_cancelled", *also)
    )


def qualifying_stream(regs: DataFrame, cancel_reports: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """As :func:`qualifying` for a streaming registry: each registration passes once, however late a copy comes.

    The stream remembers the registrations that passed, without a time limit.
    """
    slim = passing_own_rules(regs, start, end)
    return slim.join(listed_cancellations(cancel_reports), REG_KEY, "left").where(not_cancelled()).dropDuplicates(REG_KEY)


def tasks_for(regs: DataFrame) -> int:
    """Over how many tasks to deal registrations, so that the memory of each stays the same however many there are.

    Pass the registry as it is read: then only the file footers are needed.
    """
    return max(regs.sparkSession.sparkContext.defaultParallelism, regs.count() // TASK_ROWS + 1)


def counts_per_code(codes: DataFrame, tasks: int | None = None) -> DataFrame:
    """How often each row of ``codes`` occurs, as ``n``.

    There may be nearly as many combinations of approvals and days as registrations, so with
    ``tasks`` they are dealt over that many, and again by approval for the join that follows.
    """
    dealt = codes.repartition(tasks, *codes.columns) if tasks else codes
    counted = dealt.groupBy(*codes.columns).agg(F.count(F.lit(1)).alias("n"))
    return counted.repartition(tasks, "approval_code") if tasks else counted


def count_qualifying(
    qualified: DataFrame,
    approvals: DataFrame,
    markets: DataFrame,
    fuels: DataFrame,
    light_fuel_column: str = "light_fuel_code",
    tasks: int | None = None,
) -> DataFrame:
    """Counts per (register, market_name, fuel_name, reg_date) of qualifying registrations.

    The registry is first reduced to counts per (register, approval, market, day), so
    the approval join and the code-list lookups see codes, not registrations.
    """
    per_code = counts_per_code(qualified.select("register", "approval_code", "market_code", "reg_date"), tasks)
    fuel_code = F.when(F.col("register") == "heavy", F.col("heavy_fuel_code")).otherwise(
        F.col(light_fuel_column)
    )
    with_fuel = per_code.join(
        approvals.select("approval_code", "heavy_fuel_code", "light_fuel_code"), "approval_code"
    ).select("register", "market_code", "reg_date", "n", fuel_code.alias("fuel_code"))
    labelled = with_fuel.join(fuels.select("fuel_code", "fuel_name"), "fuel_code", "left").join(
        markets.select("market_code", "market_name"), "market_code", "left"
    )
    return labelled.groupBy(
        "register",
        "market_name",
        F.coalesce("fuel_name", F.lit(UNKNOWN_FUEL_CODE)).alias("fuel_name"),
        "reg_date",
    ).agg(F.sum("n").cast("bigint").alias("n"))


def with_date_key(counts: DataFrame) -> DataFrame:
    return counts.withColumn("date_key", date_key("reg_date"))


def count_registrations(
    regs: DataFrame,
    approvals: DataFrame,
    markets: DataFrame,
    fuels: DataFrame,
    cancel_reports: DataFrame,
    start: dt.date,
    end: dt.date,
    light_fuel_column: str = "light_fuel_code",
) -> DataFrame:
    """Daily counts per (register, market_name, fuel_name, reg_date).

    ``light_fuel_column`` picks the approval column light rows take their fuel from:
    ``light_fuel_code`` now, ``heavy_fuel_code`` in the older variant.
    Columns: register, market_name, fuel_name, reg_date, n, date_key.
    """
    qualified = qualifying(regs, cancel_reports, start, end)
    return with_date_key(count_qualifying(qualified, approvals, markets, fuels, light_fuel_column, tasks_for(regs)))


def collapse_copies(regs: DataFrame, tasks: int) -> DataFrame:
    """One row per (register, reg_id): repeated deliveries are identical copies.

    A hash ``distinct`` over a (register, reg_id) partitioning: no sort, and joins on
    the same key downstream reuse the partitioning instead of shuffling again.
    """
    return regs.repartition(tasks, *REG_KEY).distinct()


def distinct_registrations(regs: DataFrame) -> DataFrame:
    """One row per (register, reg_id); repeated deliveries are identical copies."""
    return collapse_copies(regs, tasks_for(regs))


def reject_reasons(
    regs: DataFrame, approvals: DataFrame, cancel_reports: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Each windowed registration the counts leave out, with the first rule it fails."""
    return _rejects(regs, approvals, cancel_reports, start, end).select(*REG_KEY, "reason")


def _rejects(
    regs: DataFrame, approvals: DataFrame, cancel_reports: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Left-out registrations with their reason and the month of their window date."""
    windowed = (
        regs.where(in_window(start, end))
        .select(
            *REG_KEY, "plate", "approval_code", "market_code", "is_new", "is_cancelled",
            F.date_format(window_date(), "yyyy-MM").alias("year_month"),
        )
        .transform(collapse_copies, tasks_for(regs))
        .join(listed_cancellations(cancel_reports), REG_KEY, "left")
    )
    # Codes without an approval are few. They come from the codes alone, so the registry is
    # deduplicated once and never shuffled by approval.
    unknown = (
        regs.where(F.col("approval_code").isNotNull()).select("approval_code").distinct()
        .join(approvals.select("approval_code"), "approval_code", "left_anti").withColumn("unknown_code", F.lit(True))
    )
    checked = join_small(windowed, unknown, ["approval_code"], "left").withColumn(
        "approved", F.when(F.col("approval_code").isNotNull() & F.col("unknown_code").isNull(), F.lit(True))
    )
    reason = (
        F.when(~F.coalesce(F.col("is_new") == 1, F.lit(False)), "not_new")
        .when(F.col("plate").isNull(), "no_plate")
        .when(F.col("approved").isNull(), "no_approval")
        .when(~F.coalesce(not_cancelled(), F.lit(False)), "cancelled")
        .when(~F.coalesce(market_allowed(), F.lit(False)), "market_excluded")
    )
    return checked.select(*REG_KEY, "year_month", reason.alias("reason")).where(F.col("reason").isNotNull())


def completeness(qualified: DataFrame, approvals: DataFrame, time_zone: str, tasks: int | None = None) -> DataFrame:
    """Registrations per register, month and months until extraction, with their running share.

    ``qualified`` needs ``extracted_at``; its month is taken in UTC.
    """
    extracted = F.to_utc_timestamp("extracted_at", time_zone)
    months = lambda day: F.year(day) * 12 + F.month(day)
    codes = qualified.where(F.col("reg_date").isNotNull()).select(
        "register", "approval_code", F.date_format("reg_date", "yyyy-MM").alias("year_month"),
        (months(extracted) - months(F.col("reg_date"))).alias("delay_months"),
    )
    per_code = counts_per_code(codes, tasks)
    per_delay = (
        per_code.join(approvals.select("approval_code"), "approval_code", "left_semi")
        .groupBy("register", "year_month", "delay_months").agg(F.sum("n").alias("n"))
    )
    month = Window.partitionBy("register", "year_month")
    return per_delay.withColumn("n_so_far", F.sum("n").over(month.orderBy("delay_months"))).withColumn(
        "share_so_far", F.col("n_so_far") / F.sum("n").over(month)
    )


def nowcast(delays: DataFrame, last_month: str) -> DataFrame:
    """Expected final registrations per register and month, from how late earlier months were reported.

    ``delays`` holds counts ``n`` per register, year_month and delay_months, known by the end of
    ``last_month``. All months old enough tell by how much a count grows from one month of delay
    to the next; a month is projected by the growth still ahead of it (chain ladder).
    """
    number = lambda month: F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")
    aged = delays.withColumn("age", number(F.lit(last_month)) - number(F.col("year_month")))
    up_to = lambda delay: F.sum(F.when(F.col("delay_months") <= delay, F.col("n")).otherwise(0))
    growth = (
        aged.where("age > 0").withColumn("delay", F.explode(F.sequence(F.lit(1), F.col("age"))))
        .groupBy("register", "delay").agg(up_to(F.col("delay")).alias("now"), up_to(F.col("delay") - 1).alias("before"))
        .select(F.col("register").alias("_register"), "delay", F.when(F.col("before") > 0, F.col("now") / F.col("before")).otherwise(1.0).alias("growth"))
    )
    known = aged.groupBy("register", "year_month", "age").agg(F.sum("n").alias("n_known"))
    ahead = known.join(growth, (F.col("register") == F.col("_register")) & (F.col("delay") > F.col("age")), "left")
    expected = F.col("n_known") * F.coalesce(F.product("growth"), F.lit(1.0))
    return ahead.groupBy("register", "year_month", "n_known").agg(expected.alias("n_expected")).withColumn(
        "share_known", F.col("n_known") / F.col("n_expected")
    )


def maker_shares(qualified: DataFrame, approvals: DataFrame, markets: DataFrame, tasks: int | None = None) -> DataFrame:
    """Registrations per month, market and maker, with the maker's share and rank in that market."""
    codes = qualified.where(F.col("reg_date").isNotNull()).select(
        "approval_code", "market_code", F.date_format("reg_date", "yyyy-MM").alias("year_month")
    )
    per_code = counts_per_code(codes, tasks)
    per_maker = (
        per_code.join(approvals.select("approval_code", "maker"), "approval_code")
        .join(markets.select("market_code", "market_name"), "market_code", "left")
        .groupBy("year_month", "market_name", "maker").agg(F.sum("n").alias("n"))
    )
    market = Window.partitionBy("year_month", "market_name")
    return per_maker.withColumn("share", F.col("n") / F.sum("n").over(market)).withColumn(
        "rank", F.rank().over(market.orderBy(F.desc("n")))
    )


def month_totals(counts: DataFrame, market_name: str, year: int) -> DataFrame:
    """Daily counts of one market and year summed per month."""
    kept = counts.where((F.col("market_name") == market_name) & (F.year("reg_date") == year))
    return kept.groupBy(F.date_format("reg_date", "yyyy-MM").alias("year_month")).agg(F.sum("n").alias("total"))


def code_gaps(regs: DataFrame, approvals: DataFrame, markets: DataFrame, fuels: DataFrame) -> DataFrame:
    """Registry codes that match nothing, with how many registrations carry them.

    The registry is deduplicated and reduced once to counts per (register, approval,
    market); every report works from that aggregate, so the joins see codes, not rows.
    """
    per_code = (
        collapse_copies(regs.select(*REG_KEY, "approval_code", "market_code"), tasks_for(regs))
        .groupBy("register", "approval_code", "market_code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    codes = approvals.select("approval_code", "heavy_fuel_code", "light_fuel_code")

    by_approval = per_code.groupBy("register", "approval_code").agg(F.sum("n").alias("n"))
    approval_gaps = by_approval.join(codes.select("approval_code"), "approval_code", "left_anti").select(
        "register", F.lit("approval").alias("kind"), F.col("approval_code").alias("code"), "n"
    )

    by_market = per_code.groupBy("register", "market_code").agg(F.sum("n").alias("n"))
    market_gaps = by_market.join(
        markets.select("market_code"), "market_code", "left_anti"
    ).select("register", F.lit("market").alias("kind"), F.col("market_code").alias("code"), "n")

    fuel_code = F.when(F.col("register") == "heavy", F.col("heavy_fuel_code")).otherwise(F.col("light_fuel_code"))
    by_fuel = (
        by_approval.join(codes, "approval_code")
        .groupBy("register", fuel_code.alias("fuel_code"))
        .agg(F.sum("n").alias("n"))
    )
    fuel_gaps = by_fuel.join(fuels.select("fuel_code"), "fuel_code", "left_anti").select(
        "register", F.lit("fuel").alias("kind"), F.col("fuel_code").alias("code"), "n"
    )
    return approval_gaps.unionByName(market_gaps).unionByName(fuel_gaps).withColumn(
        "n", F.col("n").cast("bigint")
    )


def duplicate_deliveries(regs: DataFrame, columns: list[str]) -> DataFrame:
    """Registry ids delivered more than once within a register, and whether the copies agree.

    Ids are counted first; only rows of repeated ids are compared.
    """
    repeated = regs.groupBy(*REG_KEY).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    versions = join_small(regs.select(*REG_KEY, *[c for c in columns if c not in REG_KEY]), repeated, REG_KEY).distinct()
    return versions.groupBy(*REG_KEY, "copies").agg((F.count(F.lit(1)) == 1).alias("identical"))


def registration_facts(counts: DataFrame, fuels: DataFrame, markets: DataFrame, floor: int) -> DataFrame:
    """Daily counts keyed for the warehouse: fuel and market ids, unknowns as 99.

    market_id is the numeric code of the market with that name (NULL name gives 99);
    fuel_id is the fuel name's position among distinct names, 'ND' giving 99. Rows
    without a date key, or keyed on or before ``floor``, are dropped.
    """
    from mercalake.codes import UNKNOWN_ID
    from mercalake.operators.dimensions import fuel_members

    fuel_ids = fuel_members(fuels).where(F.col("id") != UNKNOWN_ID).select(
        F.col("name").alias("fuel_name"), F.col("id").alias("known_fuel_id")
    )
    market_ids = markets.select("market_name", F.col("market_code").try_cast("int").alias("known_market_id"))
    unknown = F.lit(UNKNOWN_ID)
    return (
        counts.where(F.col("date_key").isNotNull() & (F.col("date_key") > floor))
        .join(fuel_ids, "fuel_name", "left")
        .join(market_ids, "market_name", "left")
        .select(
            "register",
            "date_key",
            F.when(F.col("fuel_name") == UNKNOWN_FUEL_CODE, unknown)
            .otherwise(F.coalesce("known_fuel_id", unknown))
            .cast("int")
            .alias("fuel_id"),
            F.when(F.col("market_name").isNull(), unknown)
            .otherwise(F.coalesce("known_market_id", unknown))
            .cast("int")
            .alias("market_id"),
            F.col("n").alias("value"),
        )
    )


def reject_summary(
    regs: DataFrame, approvals: DataFrame, cancel_reports: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Left-out registrations per register, reason and month of their window date."""
    return (
        _rejects(regs, approvals, cancel_reports, start, end)
        .groupBy("register", "reason", "year_month")
        .agg(F.count(F.lit(1)).alias("n"))
    )
