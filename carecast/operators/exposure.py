"""Resident-days of exposure per facility and month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def resident_days(stays: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct (resident, date) pairs that a facility's stays cover, per calendar month.

    Stays cover all dates from admission to end, cut to ``first`` to ``last`` beforehand. Each stay
    adds only the days that earlier ones of the resident at the facility left uncovered, so
    overlaps count once and no row per day is made.
    """
    day = stays.select("facility_id", "resident_id",
                       F.greatest(F.to_date("admission_date"), F.lit(first)).alias("start"),
                       F.least(F.to_date("end_date"), F.lit(last)).alias("end")).where("start <= end").distinct()
    earlier = (Window.partitionBy("facility_id", "resident_id").orderBy("start", "end")
               .rowsBetween(Window.unboundedPreceding, -1))
    fresh = (day.withColumn("start", F.greatest("start", F.date_add(F.max("end").over(earlier), 1)))
             .where("start <= end"))
    month = F.explode(F.sequence(F.trunc("start", "month"), F.trunc("end", "month"), F.expr("INTERVAL 1 MONTH")))
    days = F.datediff(F.least("end", F.last_day("month_start")), F.greatest("start", "month_start")) + 1
    return (fresh.select("facility_id", "start", "end", month.alias("month_start"))
            .groupBy("facility_id", "month_start").agg(F.sum(days).alias("resident_days")))


def monthly_events(events: DataFrame, at: str, name: str, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct (resident, time) pairs per facility and month, for times on ``first`` to ``last``."""
    return (events.where(F.to_date(at).between(F.lit(first), F.lit(last)))
            .groupBy("facility_id", F.trunc(F.to_date(at), "month").alias("month_start"))
            .agg(F.countDistinct("resident_id", at).alias(name)))
