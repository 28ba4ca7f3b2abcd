"""Vital-sign summaries: per-time pivot and weekly means and deviations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecast.functions.calendar import week_start
from carecast.functions.text import parse_decimal, quoted

# Vital types in their customary report order; other types found in the data follow
# in code-point order.
KNOWN_VITAL_TYPES = ("bp", "pulse", "temperature", "respiration", "oxygen_saturation",
                     "weight", "blood_sugar", "pain")
DIASTOLIC = "dystolic_value"


def usable_vitals(vitals: DataFrame) -> DataFrame:
    """Rows with resident, time and type, plus the parsed numeric ``num`` value."""
    return (vitals
            .where(F.col("resident_id").isNotNull() & F.col("measured_at").isNotNull()
                   & F.col("vital_type").isNotNull())
            .withColumn("num", parse_decimal("value")))


def order_vital_types(types) -> list:
    known = [t for t in KNOWN_VITAL_TYPES if t in set(types)]
    return known + sorted(t for t in set(types) if t not in KNOWN_VITAL_TYPES)


def column_stems(types) -> dict:
    """{type: start of its column names}, in report order.

    That is the type as written. Column names ignore case, so a type that differs only by
    case from a customary or an earlier one gets a number: ``BP`` becomes ``BP~2``.
    """
    taken = {t.lower(): t for t in (*KNOWN_VITAL_TYPES, DIASTOLIC)}
    stems = {}
    for t in order_vital_types(types):
        stem, n = t, 1
        while taken.setdefault(stem.lower(), t) != t or (t == DIASTOLIC and n == 1):
            n += 1
            stem = f"{t}~{n}"
        stems[t] = stem
    return stems


def discover_vital_types(vitals: DataFrame) -> list:
    """Distinct vital types; reads that column alone."""
    rows = vitals.where(F.col("vital_type").isNotNull()).select("vital_type").distinct().collect()
    return order_vital_types([r[0] for r in rows])


def _per_time(vitals: DataFrame, types, keys) -> DataFrame:
    usable = usable_vitals(vitals)
    aggs = [F.avg(F.when(F.col("vital_type") == t, F.col("num"))).alias(stem)
            for t, stem in column_stems(types).items()]
    aggs.append(F.avg(DIASTOLIC).alias(DIASTOLIC))
    aggs.append(F.count("num").alias("_numeric"))
    return (usable.groupBy(*keys).agg(*aggs)
            .where(F.col("_numeric") > 0).drop("_numeric"))


def vitals_per_timestamp(vitals: DataFrame, types=None) -> DataFrame:
    """One row per resident and measurement time with a mean per vital type.

    A time whose values are all unparsable yields no row, even with a diastolic
    reading.  ``types`` fixes the pivot columns; by default they are discovered.
    """
    types = order_vital_types(types) if types is not None else discover_vital_types(vitals)
    return _per_time(vitals, types, ["resident_id", "measured_at"])


def weekly_vitals(vitals: DataFrame, types=None, week_range=None) -> DataFrame:
    """Per resident and week: ``{type}_mean``, ``{type}_std`` (sample) and
    ``dystolic_value_mean`` over per-time means; each time weighs once.

    ``week_range=(first_monday, last_monday)`` restricts the weeks computed; it is
    turned into a raw time range that reaches the Parquet scan.
    """
    types = order_vital_types(types) if types is not None else discover_vital_types(vitals)
    src = vitals
    if week_range is not None:
        lo, hi = week_range
        src = src.where((F.col("measured_at") >= F.lit(lo).cast("timestamp_ntz"))
                        & (F.col("measured_at") < F.date_add(F.lit(hi), 7).cast("timestamp_ntz")))
    src = src.withColumn("week_start", week_start("measured_at"))
    per_time = _per_time(src, types, ["resident_id", "week_start", "measured_at"])
    aggs = []
    for stem in column_stems(types).values():
        value = F.col(quoted(stem))  # type names are free text and may hold dots
        aggs += [F.avg(value).alias(f"{stem}_mean"), F.stddev_samp(value).alias(f"{stem}_std")]
    aggs.append(F.avg(DIASTOLIC).alias(f"{DIASTOLIC}_mean"))
    return per_time.groupBy("resident_id", "week_start").agg(*aggs)


def vital_value_status(vitals: DataFrame) -> DataFrame:
    """Each vitals row with the first reason the weekly features cannot use it (or null)."""
    bad_value = parse_decimal("value").isNull()
    reason = (F.when(F.col("resident_id").isNull(), F.lit("missing_resident"))
              .when(F.col("measured_at").isNull(), F.lit("missing_time"))
              .when(F.col("vital_type").isNull(), F.lit("missing_type"))
              .when(bad_value, F.lit("bad_value")))
    return vitals.withColumn("reason", reason)


def vital_trends(vitals: DataFrame, weeks: int = 4) -> DataFrame:
    """Each resident's weekly mean per vital type beside the ``weeks`` calendar weeks before it.

    Weeks without readings are neither filled nor skipped over, so a gap leaves fewer
    baseline weeks. Only earlier weeks count: later readings change nothing.
    """
    keys = ["resident_id", "vital_type"]
    per_time = (usable_vitals(vitals).where(F.col("num").isNotNull())
                .groupBy(*keys, week_start("measured_at").alias("week_start"), "measured_at").agg(F.avg("num").alias("num")))
    weekly = per_time.groupBy(*keys, "week_start").agg(F.avg("num").alias("mean_value"))
    by_day = Window.partitionBy(*keys).orderBy(F.unix_date("week_start"))
    earlier = by_day.rangeBetween(-7 * weeks, -7)
    out = weekly.withColumns({"previous_mean": F.max("mean_value").over(by_day.rangeBetween(-7, -7)),
                              "baseline_weeks": F.count("mean_value").over(earlier).cast("int"),
                              "baseline_mean": F.avg("mean_value").over(earlier)})
    ratio = F.when(F.col("baseline_mean") != 0, F.col("mean_value") / F.col("baseline_mean"))
    return out.select("resident_id", "week_start", "vital_type", "mean_value", "previous_mean", "baseline_weeks",
                      "baseline_mean", ratio.alias("baseline_ratio"))
