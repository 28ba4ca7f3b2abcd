"""Jobs that review the claim model: how its scores hold up month after month, and which
groups of features are worth keeping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecast.functions.calendar import week_start
from carecast.operators import adl as adl_ops
from carecast.operators import metrics, models
from carecast.operators.panel import TARGET, TYPE_TARGET, next_week_targets
from carecast.operators.profile import union_all
from carecast.operators.vitals import vital_trends
from carecast.plans import modeling
from carecast.plans.modeling import KEYS, ModelData
from carecast.plans.panel import panel_frame
from carecast.session import stored
from carecast.sources.tables import load_table

FIRST_WEEKS, BLOCK_WEEKS = 26, 4


# --- replay of history -------------------------------------------------------------

def panel_until(weeks: DataFrame, first_unseen) -> DataFrame:
    """The labelled panel as it could be built the day before ``first_unseen``.

    ``weeks`` is the unlabelled panel with its claim columns. Targets are taken anew, so none looks
    at ``first_unseen`` or later.
    """
    seen = weeks.drop(TARGET, TYPE_TARGET).where(F.col("week_start") < F.lit(first_unseen))
    return next_week_targets(seen).drop("claim_count", "incident_type_primary")


def replay(weeks: DataFrame, first_weeks: int = FIRST_WEEKS, block_weeks: int = BLOCK_WEEKS) -> DataFrame:
    """Ranking quality of a model refitted for each block of weeks and of the first one kept unchanged.

    ``weeks`` is a stored unlabelled panel with its claim columns. Imputation and encoding are
    refitted with each model. Without weeks after the first ``first_weeks`` there are no rows.
    """
    spark = weeks.sparkSession
    panel = next_week_targets(weeks.drop(TARGET, TYPE_TARGET)).drop("claim_count", "incident_type_primary")
    dates = [r[0] for r in panel.select("week_start").distinct().orderBy("week_start").collect()]
    first, scored = None, []
    for i in range(first_weeks, len(dates), block_weeks):
        block = dates[i:i + block_weeks]
        md = ModelData(spark, panel_until(weeks, block[0]))
        md.weeks = [(week, "train") for week in dates[:i]]
        train = md.rows("train")
        fitted = md.fitted[0], models.fit_claim_logit(train, TARGET), train.count()
        first = first or fitted
        rows = panel.where(F.col("week_start").between(F.lit(block[0]), F.lit(block[-1])))
        for name, (encoder, model, size) in (("retrained", fitted), ("first", first)):
            scored.append(models.claim_probability(model, encoder.transform(rows), "_p").select(
                F.lit(block[0]).alias("block_start"), F.lit(name).alias("model"), F.lit(block[-1]).alias("block_end"),
                F.lit(size).cast("long").alias("train_rows"), TARGET, "_p"))
    if not scored:
        return spark.createDataFrame([], "block_start date, model string, block_end date, train_rows long, rows long, "
                                         "claim_rows long, roc_auc double, pr_auc double")
    by = ["block_start", "model", "block_end", "train_rows"]
    return _ranking(stored(union_all(scored), "replayed-scores"), by)


def _ranking(scored: DataFrame, by: list[str]) -> DataFrame:
    """Rows, claim rows and ranking metrics of the score ``_p`` per group."""
    return metrics.ranking_metrics(scored, TARGET, "_p", by).select(
        *by, (F.col("positives") + F.col("negatives")).alias("rows"), F.col("positives").alias("claim_rows"),
        "roc_auc", F.col("average_precision").alias("pr_auc"))


def claim_model_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim scores in blocks of four weeks: a model refitted for each block against one trained once."""
    return replay(stored(panel_frame(spark, source_dir, keep_unlabelled=True, keep_claim_columns=True), "weeks"))


# --- groups of features ------------------------------------------------------------

def wide_features(long: DataFrame, by: list[str], values: list[str], prefix: str) -> DataFrame:
    """One row per resident and week with a column for each of ``values`` and combination of ``by``.

    Columns are numbered, because the texts in ``by`` may hold any sign or differ only in case.
    The combinations (kinds of measurement) are collected.
    """
    kinds = long.select(*by).distinct().orderBy(*by).collect()
    cells = []
    for i, kind in enumerate(kinds):
        same = F.lit(True)
        for c in by:
            same = same & F.col(c).eqNullSafe(F.lit(kind[c]))
        cells += [F.max(F.when(same, F.col(v))).alias(f"{prefix}_{i}_{v}") for v in values]
    return long.groupBy(*KEYS).agg(*cells) if cells else long.select(*KEYS).distinct()


def group_gain(panel: DataFrame, groups: dict[str, DataFrame]) -> DataFrame:
    """Ranking quality of the logistic claim model without and with added groups of features.

    ``groups`` maps a name to features per resident and week. Sets are ``base`` (the panel's own
    features), base with each group, and ``all``. Weeks without records have nulls, which are filled as
    other gaps are. ``pr_auc_gain`` is against ``base`` on the same split.
    """
    wide, added = panel, {}
    for name, features in groups.items():
        added[name] = [c for c in features.columns if c not in KEYS]
        wide = wide.join(features, list(KEYS), "left")
    wide = stored(wide, "wide-panel")
    sets = {"base": [], **added, "all": [c for columns in added.values() for c in columns]}
    scored = []
    for name, columns in sets.items():
        md = ModelData(panel.sparkSession, wide.select(*panel.columns, *columns))
        scores = modeling._claim_scores(md, models.fit_claim_logit(md.rows("train"), TARGET), "_p")
        scored.append(scores.select(F.lit(name).alias("feature_set"), "split", TARGET, "_p"))
    quality = _ranking(stored(union_all(scored), "feature-set-scores"), ["feature_set", "split"])
    base = F.max(F.when(F.col("feature_set") == "base", F.col("pr_auc"))).over(Window.partitionBy("split"))
    return quality.withColumn("pr_auc_gain", F.col("pr_auc") - base)


def feature_group_gain(spark: SparkSession, source_dir: str) -> DataFrame:
    """What vital trends and functional assessments add to the claim model."""
    trends = vital_trends(load_table(spark, source_dir, "vitals"))
    daily = adl_ops.daily_assessments(load_table(spark, source_dir, "adl_responses"))
    weekly = (daily.groupBy("resident_id", week_start("day").alias("week_start"), "activity", "category")
              .agg(*[F.avg(m).alias(m) for m in adl_ops.METRICS]))
    return group_gain(stored(panel_frame(spark, source_dir), "panel"), {
        "trends": wide_features(stored(trends, "trends"), ["vital_type"], ["previous_mean", "baseline_mean", "baseline_ratio"], "trend"),
        "assessments": wide_features(stored(weekly, "assessments"), ["activity", "category"], list(adl_ops.METRICS), "adl")})
