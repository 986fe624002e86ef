"""Column expressions shared by the staging, mart, feature and KPI operators.

Every helper returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation and the filters they
form can be pushed down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses that make an order invalid for revenue. Matching is exact:
# 'Canceled' is a valid status, and a NULL status is invalid.
CANCELLED_STATUSES = ("canceled", "cancelled")

# Type of every money sum: exact, wide enough for any total.
MONEY_TYPE = "decimal(38,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_order(status: Column | str = "order_status") -> Column:
    """True for orders that count toward revenue: status present and not cancelled.

    Written as ``status IS NOT NULL AND status NOT IN (...)`` so that the
    Parquet reader receives both predicates as pushed filters.
    """
    s = _col(status)
    return s.isNotNull() & ~s.isin(*CANCELLED_STATUSES)


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 only; tabs, breaks and no-break spaces stay."""
    return F.trim(_col(c))


def norm_text(c: Column | str) -> Column:
    """Trim U+0020 spaces, then lower-case (Unicode aware, accents kept)."""
    return F.lower(F.trim(_col(c)))


def to_ntz(c: Column | str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` text into a zone-less timestamp; NULL stays NULL."""
    return _col(c).cast("timestamp_ntz")


def ntz_lit(value) -> Column:
    """A zone-less timestamp literal from a ``datetime`` or ``YYYY-MM-DD HH:MM:SS`` text.

    Built from text so the value never passes through the session time zone.
    """
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")


def month_start(ts: Column | str) -> Column:
    """First instant of the calendar month of a zone-less timestamp, still zone-less."""
    return F.trunc(_col(ts).cast("date"), "month").cast("timestamp_ntz")


def day_diff(later: Column | str, earlier: Column | str) -> Column:
    """Calendar midnights crossed from ``earlier`` to ``later`` (23:59 -> 00:01 is 1)."""
    return F.datediff(_col(later).cast("date"), _col(earlier).cast("date")).cast("bigint")


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double, 0 when the denominator is 0 or NULL."""
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return F.when(d.isNull() | (d == 0), F.lit(0.0)).otherwise(F.coalesce(n, F.lit(0.0)) / d)


def money_sum(c: Column | str) -> Column:
    """Exact decimal sum, widened to ``decimal(38,2)``."""
    return F.sum(_col(c)).cast(MONEY_TYPE)
