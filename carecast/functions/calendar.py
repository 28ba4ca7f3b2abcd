"""Calendar arithmetic on zone-less timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(ts) -> Column:
    """Monday of the calendar week (Monday to Sunday) holding the timestamp's date."""
    return F.trunc(F.to_date(_col(ts)), "week")


def week_end(week_start_col) -> Column:
    """Sunday closing a week that starts on ``week_start_col``."""
    return F.date_add(_col(week_start_col), 6)


def _time_of_day_micros(ts: Column) -> Column:
    seconds = F.date_part(F.lit("SECOND"), ts)  # seconds with their microsecond fraction
    return ((F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long") * 1_000_000
            + (seconds * 1_000_000).cast("long"))


def elapsed_micros(start, end) -> Column:
    """Exact microseconds from ``start`` to ``end`` (dates count as midnight)."""
    s, e = _col(start), _col(end)
    s_ts, e_ts = s.cast("timestamp_ntz"), e.cast("timestamp_ntz")
    days = F.datediff(F.to_date(e_ts), F.to_date(s_ts)).cast("long")
    return days * DAY_MICROS + _time_of_day_micros(e_ts) - _time_of_day_micros(s_ts)


def elapsed_days(start, end) -> Column:
    """Whole days elapsed, floored (negative when ``end`` precedes ``start``)."""
    return F.floor(elapsed_micros(start, end) / F.lit(DAY_MICROS)).cast("long")


def age_years(born, at) -> Column:
    """Whole days from ``born`` to ``at``, divided by 365.25; null without a birth date."""
    return elapsed_days(born, at).cast("double") / 365.25
