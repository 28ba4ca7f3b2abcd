"""Profiling operators: the tables behind the exploratory charts.

Histograms use equal-width bins from the minimum to the maximum (the last bin
closed, a constant series widened by one half on each side); bounds are computed
per group in one aggregate and every bin is emitted, empty ones with 0 rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def union_all(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def table_summary(df: DataFrame, name: str, time_col: str | None) -> DataFrame:
    """Rows, distinct residents and facilities, and time range of one table."""
    cols = set(df.columns)

    def distinct(c):
        return F.countDistinct(c) if c in cols else F.lit(None).cast("long")

    time = F.col(time_col) if time_col and time_col in cols else F.lit(None).cast("timestamp_ntz")
    return df.agg(F.count(F.lit(1)).alias("rows"), distinct("resident_id").alias("residents"),
                  distinct("facility_id").alias("facilities"),
                  F.min(time).alias("first_at"), F.max(time).alias("last_at")) \
        .select(F.lit(name).alias("table_name"), "*")


def entity_coverage(tables: dict, enrolments: DataFrame, key: str = "resident_id") -> DataFrame:
    """Distinct keys per table and how many of them also appear in ``enrolments``."""
    tagged = union_all([df.where(F.col(key).isNotNull()).select(F.lit(n).alias("table_name"), key).distinct()
                        for n, df in tables.items()])
    known = enrolments.where(F.col(key).isNotNull()).select(key).distinct().withColumn("_known", F.lit(1))
    return (tagged.join(known, key, "left").groupBy("table_name")
            .agg(F.count(F.lit(1)).alias("residents"), F.count("_known").alias("in_enrolments")))


def missingness(df: DataFrame, name: str) -> DataFrame:
    """Percent of null values per column (one pass), ranked highest first."""
    n = F.count(F.lit(1))
    aggs = [(100.0 * F.count(F.when(F.col(f"`{c}`").isNull(), 1)) / n).alias(f"c{i}")
            for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_pct"))
                                for i, c in enumerate(df.columns)]))
    long = wide.select(cells.alias("c")).select(F.lit(name).alias("table_name"), "c.*")
    order = Window.partitionBy("table_name").orderBy(F.col("null_pct").desc(), F.col("column_name"))
    return long.withColumn("rank", F.row_number().over(order).cast("int"))


def monthly_volume(df: DataFrame, name: str, ts: str) -> DataFrame:
    """Rows per calendar month of ``ts``; null times skipped, empty months absent."""
    return (df.where(F.col(ts).isNotNull())
            .groupBy(F.trunc(F.to_date(ts), "month").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "month_start", "rows"))


def top_values(df: DataFrame, col: str, k: int, missing: str = "Unknown") -> DataFrame:
    """The ``k`` commonest values (null merged into ``missing``), ties to the smaller value."""
    counts = (df.groupBy(F.coalesce(F.col(col), F.lit(missing)).alias("value"))
              .agg(F.count(F.lit(1)).alias("rows")))
    top = counts.orderBy(F.col("rows").desc(), F.col("value")).limit(k)
    # The ranking window sees at most k rows.
    return top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("rows").desc(), F.col("value"))).cast("int"))


def weekday_profile(spark: SparkSession, df: DataFrame, ts: str) -> DataFrame:
    """Counts Monday to Sunday; a day without rows has null."""
    days = spark.createDataFrame([(name, i + 1) for i, name in enumerate(WEEKDAYS)],
                                 "weekday string, day_number int")
    counts = (df.where(F.col(ts).isNotNull())
              .groupBy((F.weekday(F.col(ts)) + 1).cast("int").alias("day_number"))
              .agg(F.count(F.lit(1)).alias("rows")))
    return days.join(counts, "day_number", "left").select("weekday", "day_number", "rows")


def hour_profile(spark: SparkSession, df: DataFrame, ts: str) -> DataFrame:
    """Counts for each of the 24 hours; an empty hour has 0."""
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    counts = (df.where(F.col(ts).isNotNull()).groupBy(F.hour(ts).alias("hour"))
              .agg(F.count(F.lit(1)).alias("rows")))
    return (hours.join(counts, "hour", "left")
            .select("hour", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def _edge(i, lo: str, hi: str, bins: int) -> Column:
    """Edge ``i`` of ``bins`` equal-width bins: lo + i * step, the last edge exactly hi."""
    step = (F.col(hi) - F.col(lo)) / bins
    return F.when(i >= bins, F.col(hi)).otherwise(F.col(lo) + i * step)


def bin_index(value: str, lo: str, hi: str, bins: int) -> Column:
    """1-based bin of ``value``: left-closed bins, the last also closed on the right.

    The guess from the scaled offset is off by at most one; it is corrected against
    the exact edges, so a value that sits on an edge after rounding goes to the bin
    the edges say.  Both corrections test the same guess, so nothing is nested.
    """
    v = F.col(value)
    guess = F.floor((v - F.col(lo)) * (F.lit(float(bins)) / (F.col(hi) - F.col(lo))))
    i0 = F.least(guess, F.lit(bins - 1))
    down = (v < _edge(i0, lo, hi, bins)).cast("int")
    up = ((v >= _edge(i0 + 1, lo, hi, bins)) & (i0 != bins - 1)).cast("int")
    return (i0 + 1 - down + up).cast("int")


def histogram(df: DataFrame, value: str | Column, bins: int, by=()) -> DataFrame:
    """Equal-width histogram per group: ``bin`` 1..bins, ``lower``, ``upper``, ``rows``.

    Group bounds come from one aggregate; with groups they join back by key (one row
    per group), without groups they are scalar subqueries inlined into the plan.
    """
    by = list(by)
    v = F.col(value) if isinstance(value, str) else value
    vals = df.select(*by, v.cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    stats = vals.groupBy(*by).agg(F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    const = F.col("_min") == F.col("_max")
    stats = stats.select(*by, F.when(const, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
                         F.when(const, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"))
    if by:
        joined = vals.join(F.broadcast(stats), by, "inner")  # one row per group
        grid = stats.select(*by, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    else:
        bounds = {"_lo": stats.select("_lo").scalar(), "_hi": stats.select("_hi").scalar()}
        joined = vals.withColumns(bounds)
        grid = (stats.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
                .withColumns(bounds))
    counts = joined.groupBy(*by, bin_index("_v", "_lo", "_hi", bins).alias("bin")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    keys = by + ["bin"]
    return (grid.join(counts, keys, "left")
            .select(*by, F.col("bin").cast("int").alias("bin"),
                    _edge(F.col("bin") - 1, "_lo", "_hi", bins).alias("lower"),
                    _edge(F.col("bin"), "_lo", "_hi", bins).alias("upper"),
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def distribution_profile(df: DataFrame, value: str, bins: int, clip_low=None) -> DataFrame:
    """Histogram rows (``kind`` = bin) plus exact median and 90th percentile rows."""
    v = F.col(value)
    binned = F.greatest(v, F.lit(clip_low)) if clip_low is not None else v
    hist = histogram(df, binned.alias("_b"), bins).select(F.lit("bin").alias("kind"), "bin", "lower", "upper", "rows")
    qs = df.agg(F.percentile(v.cast("double"), F.array(F.lit(0.5), F.lit(0.9))).alias("_q"))
    quant = union_all([qs.select(F.lit(kind).alias("kind"), F.lit(None).cast("int").alias("bin"),
                                 F.col("_q")[i].alias("lower"), F.lit(None).cast("double").alias("upper"),
                                 F.lit(None).cast("long").alias("rows"))
                       for i, kind in enumerate(("median", "p90"))])
    return hist.unionByName(quant)


def pearson(x: Column, y: Column) -> Column:
    """Pearson r over rows where both are non-null; null for a constant side or fewer
    than two pairs (never an error)."""
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    return F.when((F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def numeric_columns(df: DataFrame, exclude=()) -> list:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.NumericType, T.BooleanType)) and f.name not in set(exclude)]


def text_columns(df: DataFrame, exclude=()) -> list:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in set(exclude)]
