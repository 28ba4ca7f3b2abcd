"""Exact quantiles of many columns without gathering a column's values in one task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecast.functions.text import quoted
from carecast.session import stored


def exact_quantiles(df: DataFrame, columns, fractions) -> dict:
    """{column: ([one quantile per fraction], non-null rows)}, linearly interpolated.

    Values are counted, dealt over value ranges and stored; only the ranges that hold a
    wanted rank are read again, and repeated values cost one row. The driver receives
    one row per range and column. Columns without a value are left out.
    """
    columns = list(columns)
    if not columns:
        return {}
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("series"), F.col(quoted(c)).cast("double").alias("v"))
        for i, c in enumerate(columns)])).alias("s")).select("s.series", "s.v")
    counts = long.where(F.col("v").isNotNull()).groupBy("series", "v").agg(F.count(F.lit(1)).alias("rows"))
    counts = stored(counts.repartitionByRange("series", "v").withColumn("part", F.spark_partition_id()), "value-counts")

    parts: dict = {}
    for r in counts.groupBy("series", "part").agg(F.sum("rows").alias("rows")).orderBy("series", "part").collect():
        parts.setdefault(r["series"], []).append((r["part"], r["rows"]))
    totals = {s: sum(rows for _, rows in found) for s, found in parts.items()}
    wanted = []
    for s, found in parts.items():
        ranks = {rank for f in fractions for rank in _ranks(totals[s], f)}
        start = 0
        for part, rows in found:
            wanted += [(s, part, rank, rank - start) for rank in sorted(ranks) if start <= rank < start + rows]
            start += rows
    if not wanted:
        return {}

    picks = F.broadcast(df.sparkSession.createDataFrame(wanted, "series int, part int, rank long, place long"))
    running = (counts.join(picks, ["series", "part"], "left_semi")
               .withColumn("upto", F.sum("rows").over(Window.partitionBy("series", "part").orderBy("v"))))
    hits = running.join(picks, ["series", "part"]).where(
        (F.col("place") < F.col("upto")) & (F.col("place") >= F.col("upto") - F.col("rows")))
    value = {(r["series"], r["rank"]): r["v"] for r in hits.select("series", "rank", "v").collect()}

    def quantile(s, f):
        low, high = (value[s, rank] for rank in _ranks(totals[s], f))
        share = (totals[s] - 1) * f % 1
        return low if low == high else (1 - share) * low + share * high

    return {columns[s]: ([quantile(s, f) for f in fractions], n) for s, n in totals.items()}


def _ranks(n: int, fraction: float) -> tuple:
    """The 0-based ranks on both sides of a quantile of ``n`` values."""
    place = (n - 1) * fraction
    return math.floor(place), math.ceil(place)
