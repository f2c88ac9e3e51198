"""Registry jobs: the daily registration counts, their keys and the quality reports.

``data_dir`` is the folder holding the landed tables (one Parquet dataset per table).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercalake.codes import DATE_KEY_FLOOR
from mercalake.operators import registrations as regs_ops
from mercalake.sources.registry import REGISTRY_COLUMNS, read_registers
from mercalake.sources.tables import read_table
from mercalake.storage import publish

log = logging.getLogger("mercalake")

# Reporting date of the extract the jobs are run for.
REPORT_AS_OF = dt.date(2026, 10, 15)


def _inputs(spark: SparkSession, data_dir: str, before: dt.date | None = None):
    return (
        read_registers(spark, data_dir, before),
        read_table(spark, data_dir, "approvals"),
        read_table(spark, data_dir, "markets"),
        read_table(spark, data_dir, "fuels"),
        read_table(spark, data_dir, "cancel_reports", before),
    )


def daily_counts(
    spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF, light_fuel_column: str = "light_fuel_code",
    before: dt.date | None = None,
) -> DataFrame:
    """Counts of new valid registrations per register, market, fuel and day (not written)."""
    regs, approvals, markets, fuels, cancels = _inputs(spark, data_dir, before)
    start, end = regs_ops.reporting_window(as_of)
    log.info("registration window %s to %s (exclusive)", start, end)
    return regs_ops.count_registrations(regs, approvals, markets, fuels, cancels, start, end, light_fuel_column)


def with_window_note(counts: DataFrame, as_of: dt.date) -> DataFrame:
    """Record the reporting window in the metadata of ``reg_date`` (kept in the Parquet schema)."""
    start, end = regs_ops.reporting_window(as_of)
    note = {
        "window_start": start.isoformat(),
        "window_end_exclusive": end.isoformat(),
        "windowed_on": "logbook_date for heavy, reg_date for light",
    }
    return counts.withMetadata("reg_date", note)


def registration_counts(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Daily counts of new, valid registrations by market and fuel name, heavy and light apart.

    Written as a typed table; the window used is logged and kept in the metadata of
    the ``reg_date`` column.
    """
    return publish(with_window_note(daily_counts(spark, data_dir, as_of), as_of), "registration_counts")


def registration_counts_legacy(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Older variant of the counts: light rows take their fuel from the approval's heavy fuel code."""
    return daily_counts(spark, data_dir, as_of, light_fuel_column="heavy_fuel_code")


def facts_for(
    spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF, before: dt.date | None = None
) -> DataFrame:
    """Warehouse facts of the daily counts, from what had arrived ``before`` a day if one is given."""
    counts = daily_counts(spark, data_dir, as_of, before=before)
    return regs_ops.registration_facts(
        counts, read_table(spark, data_dir, "fuels"), read_table(spark, data_dir, "markets"), DATE_KEY_FLOOR
    )


def registration_facts(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Daily counts turned into warehouse keys (fuel and market ids, unknowns as 99)."""
    return facts_for(spark, data_dir, as_of)


def registration_rejects(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Every windowed registration the counts leave out, with the first rule it fails."""
    regs, approvals, _, _, cancels = _inputs(spark, data_dir)
    start, end = regs_ops.reporting_window(as_of)
    return regs_ops.reject_reasons(regs, approvals, cancels, start, end)


def registration_code_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval, market and fuel codes in the registry that match no code list entry."""
    regs, approvals, markets, fuels, _ = _inputs(spark, data_dir)
    return regs_ops.code_gaps(regs, approvals, markets, fuels)


def duplicate_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry ids delivered more than once within a register."""
    return regs_ops.duplicate_deliveries(read_registers(spark, data_dir), REGISTRY_COLUMNS)


def load_registry_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both registers as one typed table, one row per (register, reg_id), written to a new location."""
    regs = read_registers(spark, data_dir)
    table = publish(regs_ops.distinct_registrations(regs), "registry")
    delivered = regs.count()
    kept = table.count()
    log.info("registry extract: %d rows delivered, %d copies collapsed", delivered, delivered - kept)
    return table.withMetadata("reg_id", {"rows_delivered": delivered, "copies_collapsed": delivered - kept})


def registration_reject_summary(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """How many windowed registrations each rule leaves out, per register and month."""
    regs, approvals, _, _, cancels = _inputs(spark, data_dir)
    start, end = regs_ops.reporting_window(as_of)
    return regs_ops.reject_summary(regs, approvals, cancels, start, end)


def monthly_totals_for_market(
    spark: SparkSession, data_dir: str, market_name: str = "AUTOVETTURE", year: int = 2025, as_of: dt.date = REPORT_AS_OF
) -> DataFrame:
    """Freshly counted registrations of one market and year per month, to check before publishing."""
    return regs_ops.month_totals(daily_counts(spark, data_dir, as_of), market_name, year)


def registration_completeness(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """How much of each month's registrations had been reported after every further month."""
    regs, approvals, _, _, cancels = _inputs(spark, data_dir)
    qualified = regs_ops.qualifying(regs, cancels, *regs_ops.reporting_window(as_of), also=("extracted_at",))
    return regs_ops.completeness(qualified, approvals, spark.conf.get("spark.sql.session.timeZone"), regs_ops.tasks_for(regs))


def registration_nowcast(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Expected final registrations of each month, so that the newest months compare fairly."""
    regs, approvals, _, _, cancels = _inputs(spark, data_dir)
    start, end = regs_ops.reporting_window(as_of)
    known = regs.where(F.col("extracted_at") < F.lit(dt.datetime.combine(end, dt.time(), dt.timezone.utc)))
    qualified = regs_ops.qualifying(known, cancels, start, end, also=("extracted_at",))
    within = qualified.where((F.col("reg_date") >= F.lit(start)) & (F.col("reg_date") < F.lit(end)))
    delays = regs_ops.completeness(within, approvals, spark.conf.get("spark.sql.session.timeZone"), regs_ops.tasks_for(regs))
    return regs_ops.nowcast(delays, f"{end - dt.timedelta(days=1):%Y-%m}")


def maker_market_share(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Monthly league table of vehicle makers within every market."""
    regs, approvals, markets, _, cancels = _inputs(spark, data_dir)
    qualified = regs_ops.qualifying(regs, cancels, *regs_ops.reporting_window(as_of))
    return regs_ops.maker_shares(qualified, approvals, markets, regs_ops.tasks_for(regs))
