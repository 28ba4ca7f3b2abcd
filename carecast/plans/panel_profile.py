"""Profiling jobs over the labelled panel: target balance, weekly rates,
feature-target correlation, per-class histograms, decile lift and categorical
signal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecast.operators import features as fx
from carecast.operators import profile
from carecast.operators.panel import TARGET, TYPE_TARGET
from carecast.operators.quantiles import exact_quantiles
from carecast.plans import sqlparts as q
from carecast.plans.panel import panel_frame
from carecast.session import stored

TARGETS = (TARGET, TYPE_TARGET)


def _panel(spark, source_dir, reuse: bool = False) -> DataFrame:
    panel = panel_frame(spark, source_dir)
    return stored(panel, "panel") if reuse else panel


def panel_target_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size, span and target balance of the panel, overall and per split."""
    panel = fx.with_split(_panel(spark, source_dir, reuse=True))
    tagged = panel.withColumn("_g", F.explode(F.array(F.lit("all"), F.col("split"))))
    pos = F.col(TARGET) == 1
    return (tagged.groupBy(F.col("_g").alias("split"))
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("resident_id").alias("residents"),
                 F.countDistinct("week_start").alias("weeks"), F.min("week_start").alias("first_week"),
                 F.max("week_start").alias("last_week"), F.avg(TARGET).alias("prevalence"),
                 F.sum(TARGET).cast("long").alias("positives"),
                 F.countDistinct(F.when(pos, F.col(TYPE_TARGET))).alias("type_classes")))


def weekly_target_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Panel rows, positives and next-week claim rate per week."""
    return (_panel(spark, source_dir).groupBy("week_start")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(TARGET).cast("long").alias("positives"),
                 F.avg(TARGET).alias("claim_rate")))


def top_target_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty commonest next-week claim types among positive rows."""
    return profile.top_values(_panel(spark, source_dir).where(F.col(TARGET) == 1), TYPE_TARGET, 20)


def _numeric_features(panel: DataFrame) -> list:
    return profile.numeric_columns(panel, exclude=TARGETS)


def correlations(panel: DataFrame, k: int = 25) -> DataFrame:
    """Pearson r of each numeric column with the target in one aggregation pass,
    top ``k`` by |r| (null last, ties by name)."""
    cols = _numeric_features(panel)
    y = F.col(TARGET).cast("double")
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [profile.pearson(x, y).alias(f"r{i}"), F.regr_count(y, x).alias(f"n{i}")]
    wide = panel.agg(*aggs)
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"r{i}").alias("r"),
                                         F.col(f"n{i}").alias("pairs")) for i, c in enumerate(cols)]))
    long = wide.select(cells.alias("c")).select("c.*")
    top = long.orderBy(F.abs("r").desc_nulls_last(), F.col("feature")).limit(k)
    return top.withColumn("rank_abs", F.row_number().over(
        Window.orderBy(F.abs("r").desc_nulls_last(), F.col("feature"))).cast("int"))


def target_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 25 numeric panel features most correlated with the next-week target."""
    return correlations(_panel(spark, source_dir))


def _top_features(panel: DataFrame, k: int) -> list:
    return [r["feature"] for r in correlations(panel).where(F.col("rank_abs") <= k)
            .orderBy("rank_abs").collect()]


def class_feature_histograms(spark: SparkSession, source_dir: str, k: int = 6, bins: int = 40) -> DataFrame:
    """40-bin histograms of the six strongest features, per target class."""
    panel = _panel(spark, source_dir, reuse=True)
    feats = _top_features(panel, k)
    if not feats:
        return spark.createDataFrame([], "feature string, target tinyint, bin int, lower double, upper double, rows bigint")
    long = panel.select(F.col(TARGET).alias("target"), F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in feats])).alias("s")) \
        .select("s.feature", "target", "s.v")
    return profile.histogram(long, "v", bins, by=["feature", "target"])


def decile_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim rate per decile of the feature most correlated with the target; empty
    unless that feature has more than ten distinct values."""
    schema = "feature string, bin int, lower double, upper double, rows bigint, claim_rate double"
    panel = _panel(spark, source_dir, reuse=True)
    feats = _top_features(panel, 1)
    if not feats:
        return spark.createDataFrame([], schema)
    f = feats[0]
    vals = panel.where(F.col(f).isNotNull()).select(F.col(f).cast("double").alias("v"), TARGET)
    if vals.select("v").distinct().count() <= 10:
        return spark.createDataFrame([], schema)
    edges = sorted(set(exact_quantiles(vals, ["v"], [i / 10 for i in range(11)])["v"][0]))
    # right-closed bins, the first also holding the minimum
    idx = F.lit(1)
    for i, e in enumerate(edges[1:-1], start=2):
        idx = F.when(F.col("v") > F.lit(e), F.lit(i)).otherwise(idx)
    bounds = spark.createDataFrame([(i, edges[i - 1], edges[i]) for i in range(1, len(edges))],
                                   "bin int, lower double, upper double")
    counts = vals.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("rows"), F.avg(TARGET).alias("claim_rate"))
    return bounds.join(counts, "bin").select(F.lit(f).alias("feature"), "bin", "lower", "upper", "rows", "claim_rate")


def _signal(panel: DataFrame, max_levels: int = 25):
    cols = profile.text_columns(panel, exclude=(TYPE_TARGET,))
    if not cols:
        return None
    distinct = panel.agg(*[F.countDistinct(c).alias(c) for c in cols]).first()
    cands = [c for c in cols if distinct[c] <= max_levels]
    if not cands:
        return None
    long = panel.select(TARGET, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c), F.lit("Unknown")).alias("level"))
        for c in cands])).alias("s")).select("s.feature", "s.level", TARGET)
    return long.groupBy("feature", "level").agg(F.count(F.lit(1)).alias("rows"), F.avg(TARGET).alias("claim_rate"))


def categorical_signal_table(panel: DataFrame, max_levels: int = 25, k: int = 10):
    rates = _signal(panel, max_levels)
    if rates is None:
        return None, None
    spans = (rates.groupBy("feature").agg((F.max("claim_rate") - F.min("claim_rate")).alias("rate_span"),
                                          F.count(F.lit(1)).alias("levels"))
             .where(F.col("levels") >= 2))
    order = [F.col("rate_span").desc(), F.col("feature")]
    top = spans.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")), rates


def categorical_signal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Low-cardinality text columns ranked by the spread of their level claim rates."""
    top, _ = categorical_signal_table(_panel(spark, source_dir, reuse=True))
    if top is None:
        return spark.createDataFrame([], "feature string, rate_span double, levels bigint, rank int")
    return top


def categorical_level_rates(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """Claim rate and size of each level of the three strongest text columns."""
    top, rates = categorical_signal_table(_panel(spark, source_dir, reuse=True))
    if top is None:
        return spark.createDataFrame([], "feature string, level string, rows bigint, claim_rate double")
    return rates.join(top.where(F.col("rank") <= k).select("feature"), "feature", "left_semi")


def claim_type_correlations(spark: SparkSession, source_dir: str, n_types: int = 5,
                            min_values: int = 20, k: int = 10) -> DataFrame:
    """Among positive rows: r of each well-populated numeric feature with each of the
    five commonest claim types (one-vs-rest), top ten per type by |r|."""
    schema = "claim_type string, feature string, r double, rank int"
    panel = _panel(spark, source_dir, reuse=True)
    pos = panel.where(F.col(TARGET) == 1)
    types = [r["value"] for r in profile.top_values(pos, TYPE_TARGET, n_types).orderBy("rank").collect()]
    cols = _numeric_features(pos)
    if not types or not cols:
        return spark.createDataFrame([], schema)
    counts = pos.agg(*[F.count(c).alias(c) for c in cols]).first()
    feats = [c for c in cols if counts[c] > min_values]
    if not feats:
        return spark.createDataFrame([], schema)
    # Each positive row is read once per type by generating the type list in place.
    per_type = pos.select(F.explode(F.array(*[F.lit(t) for t in types])).alias("claim_type"),
                          F.coalesce(F.col(TYPE_TARGET), F.lit("Unknown")).alias("_t"), *feats)
    y = (F.col("_t") == F.col("claim_type")).cast("double")
    wide = per_type.groupBy("claim_type").agg(*[profile.pearson(F.col(c).cast("double"), y).alias(f"r{i}")
                                               for i, c in enumerate(feats)])
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"r{i}").alias("r"))
                                for i, c in enumerate(feats)]))
    long = wide.select("claim_type", cells.alias("c")).select("claim_type", "c.*") \
        .where(F.col("r").isNotNull() & ~F.isnan("r"))
    order = Window.partitionBy("claim_type").orderBy(F.abs("r").desc(), F.col("feature"))
    return (long.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k))


# --- reference SQL (DuckDB) -------------------------------------------------------

WEEKLY_TARGET_RATE_SQL = f"""
WITH {q.PANEL_CTE}
SELECT week_start, count(*) AS rows, CAST(sum(target_claim_next_week) AS BIGINT) AS positives,
       avg(target_claim_next_week) AS claim_rate
FROM panel GROUP BY week_start
"""

TOP_TARGET_TYPES_SQL = f"""
WITH {q.PANEL_CTE},
c AS (SELECT coalesce(target_claim_type_next_week, 'Unknown') AS value, count(*) AS rows
      FROM panel WHERE target_claim_next_week = 1 GROUP BY 1)
SELECT value, rows, CAST(row_number() OVER (ORDER BY rows DESC, value) AS INTEGER) AS rank
FROM c ORDER BY rows DESC, value LIMIT 20
"""

PANEL_TARGET_OVERVIEW_SQL = f"""
WITH {q.PANEL_CTE},
w AS (SELECT week_start, row_number() OVER (ORDER BY week_start) - 1 AS i, count(*) OVER () AS n
      FROM (SELECT DISTINCT week_start FROM panel)),
s AS (SELECT p.*, CASE WHEN i < floor(n * 0.70) THEN 'train' WHEN i < floor(n * 0.85) THEN 'val'
                       ELSE 'test' END AS split
      FROM panel p JOIN w USING (week_start)),
g AS (SELECT *, 'all' AS grp FROM s UNION ALL SELECT *, split FROM s)
SELECT grp AS split, count(*) AS rows, count(DISTINCT resident_id) AS residents,
       count(DISTINCT week_start) AS weeks, min(week_start) AS first_week, max(week_start) AS last_week,
       avg(target_claim_next_week) AS prevalence, CAST(sum(target_claim_next_week) AS BIGINT) AS positives,
       count(DISTINCT CASE WHEN target_claim_next_week = 1 THEN target_claim_type_next_week END) AS type_classes
FROM g GROUP BY grp
"""

_corr_feats = ["resident_age"] + [f"{t}_{s}" for t in q.VITAL_TYPES for s in ("mean", "std")] + ["dystolic_value_mean"]

TARGET_CORRELATIONS_SQL = f"""
WITH {q.PANEL_CTE},
r AS ({' UNION ALL '.join(
    f"SELECT '{c}' AS feature, CASE WHEN regr_count(target_claim_next_week, {c}) >= 2 "
    f"AND regr_sxx(target_claim_next_week, {c}) > 0 AND regr_syy(target_claim_next_week, {c}) > 0 "
    f"THEN regr_sxy(target_claim_next_week, {c}) / sqrt(regr_sxx(target_claim_next_week, {c}) "
    f"* regr_syy(target_claim_next_week, {c})) END AS r, regr_count(target_claim_next_week, {c}) AS pairs FROM panel"
    for c in _corr_feats)})
SELECT feature, r, pairs, CAST(row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, feature) AS INTEGER) AS rank_abs
FROM r ORDER BY abs(r) DESC NULLS LAST, feature LIMIT 25
"""
