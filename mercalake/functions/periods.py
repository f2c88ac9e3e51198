"""Period texts and date keys.

A date key is the integer ``yyyyMMdd``. Annual, quarterly, monthly and daily series
share that one key: a year is keyed on 1 January, a quarter on its first day (or, in
the older sheets, on the first day of its last month) and a month on its first day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

YEAR_RE = r"^\d{4}$"
QUARTER_RE = r"^\d{4}-[Qq][1-4]$"
MONTH_RE = r"^\d{4}-M?(0[1-9]|1[0-2])$"
PLAIN_MONTH_RE = r"^\d{4}-(0[1-9]|1[0-2])$"
CODED_MONTH_RE = r"^\d{4}-M(0[1-9]|1[0-2])$"
DAY_RE = r"^\d{4}-\d{2}-\d{2}$"
KEY_DAY_RE = r"^\d{8}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _year(c: Column) -> Column:
    return F.substring(c, 1, 4).try_cast("int")


def _last_two(c: Column) -> Column:
    return F.substring(c, -2, 2).try_cast("int")


def key_of(year: Column, month: Column, day: Column | int = 1) -> Column:
    """Date key from its parts: ``year * 10000 + month * 100 + day``."""
    day = F.lit(day) if isinstance(day, int) else day
    return (year * 10000 + month * 100 + day).cast("int")


def period_key(col: Column | str) -> Column:
    """Key of an annual, quarterly or monthly period text; NULL for anything else.

    ``yyyy`` gives 1 January; ``yyyy-Qn``/``yyyy-qn`` (n 1-4) the quarter's first day;
    ``yyyy-MM``/``yyyy-Mmm`` (01-12) the month's first day.
    """
    c = _c(col)
    quarter = F.substring(c, -1, 1).try_cast("int")
    return (
        F.when(c.rlike(YEAR_RE), key_of(_year(c), F.lit(1)))
        .when(c.rlike(QUARTER_RE), key_of(_year(c), (quarter - 1) * 3 + 1))
        .when(c.rlike(MONTH_RE), key_of(_year(c), _last_two(c)))
    )


def day_key(col: Column | str) -> Column:
    """Key of a real calendar day written ``yyyy-MM-dd``; NULL otherwise."""
    c = _c(col)
    d = F.try_to_date(c, "yyyy-MM-dd")
    return F.when(c.rlike(DAY_RE) & d.isNotNull(), date_key(d))


def any_period_key(col: Column | str) -> Column:
    """Key of a year, quarter, month or real day."""
    return F.coalesce(period_key(col), day_key(col))


def quarter_end_key(col: Column | str) -> Column:
    """``yyyy-Qn`` keyed on day 1 of the quarter's last month (Q1 gives ``yyyy0301``)."""
    c = _c(col)
    quarter = F.substring(c, -1, 1).try_cast("int")
    return F.when(c.rlike(QUARTER_RE), key_of(_year(c), quarter * 3))


def coded_month_key(col: Column | str) -> Column:
    """``yyyy-Mmm`` (01-12) keyed on the month's first day; other forms give NULL."""
    c = _c(col)
    return F.when(c.rlike(CODED_MONTH_RE), key_of(_year(c), _last_two(c)))


def plain_month_key(col: Column | str) -> Column:
    """``yyyy-MM`` (01-12) keyed on the month's first day; other forms give NULL."""
    c = _c(col)
    return F.when(c.rlike(PLAIN_MONTH_RE), key_of(_year(c), _last_two(c)))


def year_key(col: Column | str) -> Column:
    """Four-digit year keyed on 1 January."""
    c = _c(col)
    return F.when(c.rlike(YEAR_RE), key_of(_year(c), F.lit(1)))


def date_key(col: Column | str) -> Column:
    """Date to its ``yyyyMMdd`` key."""
    d = _c(col)
    return key_of(F.year(d), F.month(d), F.dayofmonth(d))


def key_date(col: Column | str) -> Column:
    """The date a ``yyyyMMdd`` key names, or NULL when it is not a real day."""
    k = _c(col)
    text = F.lpad(k.cast("string"), 8, "0")
    return F.when(
        k.between(10000101, 99991231) & text.rlike(KEY_DAY_RE), F.try_to_date(text, "yyyyMMdd")
    )


def key_text_date(col: Column | str) -> Column:
    """The date a ``yyyyMMdd`` text names (exactly eight digits), or NULL."""
    c = _c(col)
    return F.when(c.rlike(KEY_DAY_RE), F.try_to_date(c, "yyyyMMdd"))


def year_month(col: Column | str) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(_c(col), "yyyy-MM")


def quarter_label(col: Column | str) -> Column:
    """``Q1`` to ``Q4`` of a date."""
    return F.concat(F.lit("Q"), F.quarter(_c(col)).cast("string"))


def utc_date(col: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(col)) / micros_per_day).cast("int"))


def month_start_key(col: Column | str, months_back: int = 0) -> Column:
    """Key of the first day of the month ``months_back`` months before the date's month."""
    return date_key(reporting_period(col, months_back))


def in_calendar(key: Column | str, start: str, end: str) -> Column:
    """True when a date key is a real day between ``start`` and ``end`` (ISO dates)."""
    d = key_date(key)
    return d.isNotNull() & d.between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def month_number(col: Column | str) -> Column:
    """Italian month name (any case, padded) to 1-12; NULL for anything else."""
    from mercalake.codes import ITALIAN_MONTHS

    names = F.create_map(*[x for i, m in enumerate(ITALIAN_MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    return F.try_element_at(names, F.lower(F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")))


def reporting_period(as_of: Column | str, lag: int) -> Column:
    """First day of the month ``lag`` months before that of ``as_of``."""
    return F.add_months(F.trunc(_c(as_of), "month"), -lag)
