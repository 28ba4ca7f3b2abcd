"""Functional-assessment (activities of daily living) summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecast.functions.calendar import week_start
from carecast.functions.text import is_complete_status, parse_decimal

METRICS = ("response_mean", "adl_change_mean", "status_complete_rate", "status_non_complete_flag")


def completion_flags(adl: DataFrame) -> DataFrame:
    """``is_complete`` / ``is_non_complete`` from the free-text status."""
    done = is_complete_status("response_status")
    return adl.select("adl_response_id", done.alias("is_complete"),
                      (F.lit(1) - done).cast("tinyint").alias("is_non_complete"))


def daily_assessments(adl: DataFrame) -> DataFrame:
    """Per resident, day, activity and category: mean numeric response, mean change,
    completion rate and an any-incomplete flag."""
    keyed = adl.where(F.col("resident_id").isNotNull() & F.col("assessment_date").isNotNull()
                      & F.col("activity").isNotNull() & F.col("category").isNotNull())
    done = is_complete_status("response_status")
    return (keyed.groupBy("resident_id", F.to_date("assessment_date").alias("day"), "activity", "category")
            .agg(F.avg(parse_decimal("response")).alias("response_mean"),
                 F.avg("adl_change").alias("adl_change_mean"),
                 F.avg(done.cast("double")).alias("status_complete_rate"),
                 F.max((done == 0).cast("double")).alias("status_non_complete_flag")))


def weekly_assessments(daily: DataFrame, pairs) -> DataFrame:
    """Weekly mean of each daily metric (the flag becomes a share of days): one row per resident and
    week, with a column ``{metric}__{activity}__{category}`` for each (activity, category) in ``pairs``.

    Rows stay narrow until the last step, so that no task holds wide, mostly empty rows.
    """
    weekly = (daily.groupBy("resident_id", week_start("day").alias("week_start"), "activity", "category")
              .agg(*[F.avg(m).alias(m) for m in METRICS]))
    entry = F.struct(F.struct("activity", "category"), F.struct(*METRICS))
    found = weekly.groupBy("resident_id", "week_start").agg(F.map_from_entries(F.collect_list(entry)).alias("_found"))
    return found.select("resident_id", "week_start", *[
        F.col("_found")[F.struct(F.lit(activity).alias("activity"), F.lit(category).alias("category"))][m]
        .alias(f"{m}__{activity}__{category}") for activity, category in pairs for m in METRICS])
