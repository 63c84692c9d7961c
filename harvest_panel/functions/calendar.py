"""Calendar arithmetic for monthly series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from harvest_panel.functions._cols import as_col

# Days of January to December in a common year.
MONTH_DAYS = (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)


def is_leap_year(year: Column | str) -> Column:
    """Gregorian rule: divisible by 4, centuries only when divisible by 400."""
    y = as_col(year)
    return ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)


def days_in_month(year: Column | str, month: Column | str) -> Column:
    """Length of a month in days; null when the month is outside 1-12.

    Pure arithmetic, so it never throws (``make_date`` would under ANSI mode)
    and works for any year.
    """
    y, m = as_col(year), as_col(month)
    base = F.try_element_at(F.array(*[F.lit(d) for d in MONTH_DAYS]), m)
    leap_day = F.when((m == 2) & is_leap_year(y), 1).otherwise(0)
    return F.when(m.between(1, 12) & y.isNotNull(), base + leap_day).cast("int")


def rate_to_monthly_total(rate: Column | str, year: Column | str, month: Column | str) -> Column:
    """Daily rate times the days of that month, e.g. mm/day to mm per month."""
    return as_col(rate) * days_in_month(year, month)


def period_key(year: Column | str, month: Column | str) -> Column:
    """The ``yyyyMM`` key of a month, month zero-padded."""
    return F.format_string("%d%02d", as_col(year), as_col(month))


def time_then_id(time: Column | str, id: Column | str) -> Column:
    """One DECIMAL(38, 0) that orders by time without zone, to the microsecond, and then by a BIGINT id; null times come first.

    Unlike a struct of both, it lets Spark pick a latest row by a hash
    aggregate, without sorting the rows first.
    """
    t = as_col(time)
    seconds = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60
    micros = seconds * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")
    # An id has at most 19 digits and a sign, so one microsecond outweighs any two ids.
    place = F.coalesce(micros, F.lit(-(10**17))).cast("decimal(18,0)") * F.lit("20000000000000000000").cast("decimal(20,0)")
    return (place + as_col(id).cast("decimal(19,0)")).cast("decimal(38,0)")
