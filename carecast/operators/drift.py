"""How far the distribution of features has moved since training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecast.functions.text import quoted
from carecast.session import stored


def feature_drift(rows: DataFrame, columns, base: str = "train", others=("val", "test"), digits: int = 6) -> DataFrame:
    """Missing shares and the largest gap between cumulative shares, per feature and later split.

    ``rows`` has a ``split``. Values are rounded to ``digits`` decimals and counted, and the counts are
    dealt over value ranges; running sums stay inside a range and start from the totals of
    those before it, so no task holds a whole feature. The gap is null if either side has no values.
    """
    columns, splits = list(columns), [base, *others]
    long = rows.where(F.col("split").isin(*splits)).select("split", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.round(F.col(quoted(c)).cast("double"), digits).alias("v"))
        for c in columns])).alias("s")).select("split", "s.*")
    of_split = {s: F.count(F.when(F.col("split") == s, 1)).alias(f"n{i}") for i, s in enumerate(splits)}
    counts = long.groupBy("feature", "v").agg(*of_split.values())
    counts = stored(counts.repartitionByRange("feature", "v").withColumn("part", F.spark_partition_id()), "value-counts")

    names = [f"n{i}" for i in range(len(splits))]
    has_value = F.col("v").isNotNull()
    totals = counts.groupBy("feature").agg(
        *[F.sum(F.when(has_value, F.col(n))).alias(f"all_{n}") for n in names],
        *[F.sum(F.when(~has_value, F.col(n)).otherwise(0)).alias(f"missing_{n}") for n in names])
    # one row per feature and range
    before = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (counts.where(has_value).groupBy("feature", "part").agg(*[F.sum(n).alias(n) for n in names])
              .select("feature", "part", *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"start_{n}") for n in names]))
    upto = Window.partitionBy("feature", "part").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = (counts.where(has_value).select("feature", "part", *[F.sum(n).over(upto).alias(n) for n in names])
               .join(starts, ["feature", "part"]).join(totals, "feature"))

    def reached(n: str):
        return (F.col(n) + F.col(f"start_{n}")) / F.nullif(F.col(f"all_{n}"), F.lit(0))

    gaps = running.groupBy("feature").agg(*[F.max(F.abs(reached("n0") - reached(n))).alias(f"gap_{n}") for n in names[1:]])

    def missing(n: str):
        return F.col(f"missing_{n}") / F.nullif(F.col(f"missing_{n}") + F.coalesce(f"all_{n}", F.lit(0)), F.lit(0))

    per_split = F.explode(F.array(*[
        F.struct(F.lit(s).alias("split"), missing("n0").alias("train_missing_share"), missing(n).alias("missing_share"),
                 F.col(f"gap_{n}").alias("drift")) for s, n in zip(others, names[1:], strict=True)]))
    return totals.join(gaps, "feature", "left").select("feature", per_split.alias("s")).select("feature", "s.*")
