"""Assessment and spot-check jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecast.operators import adl
from carecast.plans import sqlparts as q
from carecast.sources.tables import load_table, read_table


def adl_completion_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete / not-complete flags of every assessment item."""
    return adl.completion_flags(load_table(spark, source_dir, "adl_responses"))


def daily_adl_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assessment summary per resident, day, activity and category."""
    return adl.daily_assessments(load_table(spark, source_dir, "adl_responses"))


def weekly_adl_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide weekly assessment features: the weekly mean of each daily metric per
    activity and category (pairs are discovered with one small distinct query)."""
    daily = adl.daily_assessments(load_table(spark, source_dir, "adl_responses"))
    pairs = sorted((r[0], r[1]) for r in daily.select("activity", "category").distinct().collect())
    return adl.weekly_assessments(daily, pairs)


def adl_panel_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The labelled panel with each week's assessment features (weekly means of the
    daily metrics per activity and category), so functional decline can feed the
    claim models; weeks without assessments have nulls."""
    from carecast.plans.panel import panel_frame

    panel = panel_frame(spark, source_dir)
    weekly = weekly_adl_features(spark, source_dir)
    return panel.join(weekly, ["resident_id", "week_start"], "left")


def resident_day_lookup(spark: SparkSession, source_dir: str, resident_id: str | None = None,
                        day: dt.date | None = None, limit: int = 5) -> DataFrame:
    """The first ``limit`` vitals rows of one resident on one day, in time order.

    Without arguments the resident and day of the earliest vitals row are used.
    """
    vit = read_table(spark, source_dir, "vitals")
    if resident_id is None or day is None:
        first = (vit.where(F.col("resident_id").isNotNull() & F.col("measured_at").isNotNull())
                 .orderBy("measured_at", "resident_id").select("resident_id", "measured_at").first())
        resident_id, day = first[0], first[1].date()
    rows = vit.where((F.col("resident_id") == resident_id) & (F.to_date("measured_at") == F.lit(day))
                     & (F.col("measured_at") >= F.lit(dt.datetime.combine(day, dt.time())))
                     & (F.col("measured_at") < F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))))
    order = [F.col("measured_at"), F.col("vital_id"), F.col("vital_type"), F.col("value")]
    top = rows.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *vit.columns)


ADL_COMPLETION_FLAGS_SQL = f"""
SELECT adl_response_id,
       CAST(coalesce(lower({q.strip('response_status')}) = 'complete', false) AS TINYINT) AS is_complete,
       CAST(1 - coalesce(lower({q.strip('response_status')}) = 'complete', false)::INT AS TINYINT) AS is_non_complete
FROM adl_responses
"""

DAILY_ADL_SUMMARY_SQL = f"""
WITH a AS (SELECT *, CAST(coalesce(lower({q.strip('response_status')}) = 'complete', false) AS INT) AS done
           FROM adl_responses
           WHERE resident_id IS NOT NULL AND assessment_date IS NOT NULL AND activity IS NOT NULL
             AND category IS NOT NULL)
SELECT resident_id, CAST(assessment_date AS DATE) AS day, activity, category,
       avg({q.num('response')}) AS response_mean, avg(adl_change) AS adl_change_mean,
       avg(done) AS status_complete_rate, CAST(max(1 - done) AS DOUBLE) AS status_non_complete_flag
FROM a GROUP BY ALL
"""

RESIDENT_DAY_LOOKUP_SQL = """
WITH f AS (SELECT resident_id, CAST(measured_at AS DATE) AS d FROM vitals
           WHERE resident_id IS NOT NULL AND measured_at IS NOT NULL
           ORDER BY measured_at, resident_id LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY measured_at, vital_id, vital_type, value) AS INTEGER) AS position, v.*
FROM vitals v JOIN f ON v.resident_id = f.resident_id AND CAST(v.measured_at AS DATE) = f.d
ORDER BY measured_at, vital_id, vital_type, value LIMIT 5
"""
