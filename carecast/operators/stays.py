"""Stay windows and the resident-week spine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecast.functions.calendar import age_years, week_end, week_start

# Default model window on week_start, inclusive at both ends.
WINDOW_START = dt.date(2023, 10, 1)
WINDOW_END = dt.date(2024, 12, 30)


def open_stay_cutoff(residents: DataFrame):
    """Scalar column: latest admission, discharge or death date among admitted rows.

    Evaluated by Spark as a scalar subquery (one tiny aggregate job whose result is
    inlined), so the cutoff never forces a join or a single-partition window.
    """
    admitted = residents.where(F.col("admission_date").isNotNull())
    return admitted.agg(
        F.max(F.greatest("admission_date", "discharge_date", "deceased_date"))).scalar()


def stay_windows(residents: DataFrame, keep=()) -> DataFrame:
    """One row per enrolment with an admission: ``end_date`` is the earlier of
    discharge and death; open stays end at :func:`open_stay_cutoff`.  Stays that
    end before they start are dropped; repeated enrolments stay repeated. Columns in
    ``keep`` come along."""
    cutoff = open_stay_cutoff(residents)
    end = F.coalesce(F.least("discharge_date", "deceased_date"), cutoff)
    return (residents
            .where(F.col("admission_date").isNotNull())
            .select("resident_id", "facility_id", "admission_date",
                    end.alias("end_date"), "date_of_birth", *keep)
            .where(F.col("end_date") >= F.col("admission_date")))


def rejected_stays(residents: DataFrame) -> DataFrame:
    """Enrolments that cannot form a stay window, with the reason."""
    cutoff = open_stay_cutoff(residents)
    end = F.coalesce(F.least("discharge_date", "deceased_date"), cutoff)
    reason = (F.when(F.col("admission_date").isNull(), F.lit("missing_admission"))
              .when(F.col("end_date") < F.col("admission_date"), F.lit("end_before_admission")))
    return (residents
            .select("resident_id", "admission_date",
                    F.when(F.col("admission_date").isNotNull(), end).alias("end_date"))
            .withColumn("reason", reason)
            .where(F.col("reason").isNotNull()))


def _first_monday_on_or_after(d: dt.date) -> dt.date:
    return d + dt.timedelta(days=(7 - d.weekday()) % 7)


def _last_monday_on_or_before(d: dt.date) -> dt.date:
    return d - dt.timedelta(days=d.weekday())


def week_spine(stays: DataFrame, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """One row per stay and calendar week (Monday to Sunday) it touches, partial
    weeks included, restricted to weeks starting within ``[start, end]``.

    The week sequence is clamped to the window before it is generated, so a
    mistyped far-future end date cannot blow up the row count.
    """
    lo = F.lit(_first_monday_on_or_after(start))
    hi = F.lit(_last_monday_on_or_before(end))
    first = F.greatest(week_start("admission_date"), lo)
    last = F.least(week_start("end_date"), hi)
    weeks = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 7 DAYS")))
    return (stays
            .select("resident_id", "facility_id", "date_of_birth",
                    F.explode(weeks).alias("week_start"))
            .select("resident_id", "facility_id", "week_start",
                    week_end("week_start").alias("week_end"),
                    age_years("date_of_birth", "week_start").alias("resident_age")))
