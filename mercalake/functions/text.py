"""Text cleaning and number parsing on raw delivered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_RE = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
INTEGER_RE = r"^[+-]?\d+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip(col: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def is_decimal(col: Column | str) -> Column:
    """Text is a plain dot-decimal number (no exponent, no comma, no NaN)."""
    return _c(col).rlike(DECIMAL_RE)


def to_number(col: Column | str) -> Column:
    """Trimmed text read as a dot-decimal number; NULL for anything else."""
    t = strip(col)
    return F.when(is_decimal(t), t.try_cast("double"))


def to_integer(col: Column | str) -> Column:
    """Trimmed text read as an integer; NULL when it is not one."""
    t = strip(col)
    return F.when(t.rlike(INTEGER_RE), t.try_cast("int"))


def is_missing_text(col: Column | str) -> Column:
    """NULL, empty after trimming, or the ``..`` placeholder."""
    t = strip(col)
    return _c(col).isNull() | (t == "") | (t == "..")


def latin1_only(col: Column | str) -> Column:
    """Delete every character above U+00FF; everything else stays as it is."""
    return F.regexp_replace(_c(col), r"[^\x{0000}-\x{00FF}]", "")


def round_even(col: Column | str, places: int = 2) -> Column:
    """Round half to even at ``places`` decimals on the scaled binary value; NaN gives NULL."""
    c = _c(col)
    scale = float(10**places)
    return F.when(c.isNotNull() & ~F.isnan(c), F.rint(c * scale) / scale)
