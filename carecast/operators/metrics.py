"""Exact evaluation metrics computed as distributed aggregations.

Ranking metrics (ROC AUC, average precision) need cumulative counts over scores
sorted from high to low.  Rows are first reduced to one row per distinct score;
scores are then cut into ranges of equal counts, bucket totals give each
bucket's offset (a table of at most groups x buckets rows), and running sums are
taken only inside a bucket.  No step holds a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecast.session import stored


def _div(num, den):
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def score_buckets(scored: DataFrame, label: str, score: str, by=()) -> DataFrame:
    """``pos`` and ``neg`` per group and distinct score, dealt by falling score into ``_bucket``s.

    Buckets are ranges with about equally many scores, also where scores crowd together.
    """
    y = F.col(label)
    per_score = (scored.where(F.col(score).isNotNull() & y.isNotNull())
                 .groupBy(*by, F.col(score).alias("score"))
                 .agg(F.sum((y == 1).cast("long")).alias("pos"),
                      F.sum((y != 1).cast("long")).alias("neg")))
    # stored, so that a score stays in its bucket when a task runs again
    return stored(per_score.repartitionByRange(*by, F.desc("score")).withColumn("_bucket", F.spark_partition_id()),
                  "score-counts")


def score_curve(scored: DataFrame, label: str, score: str, by=()) -> DataFrame:
    """Per group and distinct score: ``pos``, ``neg``, cumulative ``tp`` and ``fp``
    at threshold ``>= score``, and the group totals ``P`` and ``N``."""
    by = list(by)
    bucketed = score_buckets(scored, label, score, by)
    # one row per group and bucket
    group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    before = group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (bucketed.groupBy(*by, "_bucket").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
               .select(*by, "_bucket", F.sum("_bp").over(group).alias("P"), F.sum("_bn").over(group).alias("N"),
                       F.coalesce(F.sum("_bp").over(before), F.lit(0)).alias("_pos_before"),
                       F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_neg_before")))
    inside = (Window.partitionBy(*by, "_bucket").orderBy(F.col("score").desc())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (bucketed.join(offsets, by + ["_bucket"], "inner")
            .select(*by, "score", "pos", "neg", "P", "N",
                    (F.col("_pos_before") + F.sum("pos").over(inside)).alias("tp"),
                    (F.col("_neg_before") + F.sum("neg").over(inside)).alias("fp")))


def ranking_metrics(scored: DataFrame, label: str, score: str, by=()) -> DataFrame:
    """Exact ROC AUC (ties count one half) and step-wise average precision per group.

    ROC AUC is null when a group lacks either class; average precision is null
    without positives.
    """
    by = list(by)
    curve = score_curve(scored, label, score, by)
    above = F.col("tp") - F.col("pos")  # positives scored strictly higher
    auc_terms = F.col("neg") * (above + F.col("pos") / 2.0)
    ap_terms = F.col("pos") * (F.col("tp") / (F.col("tp") + F.col("fp")))
    out = (curve.groupBy(*by)
           .agg(F.first("P").alias("positives"), F.first("N").alias("negatives"),
                F.sum(auc_terms).alias("_auc"), F.sum(ap_terms).alias("_ap")))
    return out.select(
        *by, F.col("positives").cast("long").alias("positives"),
        F.col("negatives").cast("long").alias("negatives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_auc") / (F.col("positives") * F.col("negatives")).cast("double")).alias("roc_auc"),
        F.when(F.col("positives") > 0, F.col("_ap") / F.col("positives")).alias("average_precision"))


def confusion_counts(scored: DataFrame, label: str, decision, by=()) -> DataFrame:
    """tp, fp, fn, tn per group for a 0/1 decision column or expression."""
    d = F.col(decision) if isinstance(decision, str) else decision
    y = F.col(label)
    return (scored.groupBy(*by)
            .agg(F.count(F.when((d == 1) & (y == 1), 1)).alias("tp"),
                 F.count(F.when((d == 1) & (y != 1), 1)).alias("fp"),
                 F.count(F.when((d != 1) & (y == 1), 1)).alias("fn"),
                 F.count(F.when((d != 1) & (y != 1), 1)).alias("tn")))


def binary_metrics(scored: DataFrame, label: str, score: str, threshold=0.5, by=()) -> DataFrame:
    """Threshold metrics plus exact ranking metrics per group.

    ``threshold`` is a number or a column name holding each row's threshold.
    Zero denominators give 0, except for the ranking metrics.
    """
    by = list(by)
    thr = F.col(threshold) if isinstance(threshold, str) else F.lit(float(threshold))
    flagged = scored.withColumn("_flag", (F.col(score) >= thr).cast("int")).withColumn("_thr", thr)
    counts = confusion_counts(flagged, label, "_flag", by)
    thresholds = flagged.groupBy(*by).agg(F.max("_thr").alias("threshold"))
    ranks = ranking_metrics(scored, label, score, by)
    if by:
        joined = counts.join(thresholds, by, "inner").join(ranks, by, "left")
    else:
        # one overall group: the other one-row results are scalar subqueries
        extra = {"threshold": thresholds.select("threshold").scalar()}
        extra.update({c: ranks.select(c).scalar() for c in ("roc_auc", "average_precision")})
        joined = counts.withColumns(extra)
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    precision = _div(tp, tp + fp)
    recall = _div(tp, tp + fn)
    tnr = _div(tn, tn + fp)
    has_pos, has_neg = (tp + fn) > 0, (tn + fp) > 0
    balanced = (F.when(has_pos & has_neg, (recall + tnr) / 2).when(has_pos, recall)
                .when(has_neg, tnr).otherwise(F.lit(0.0)))
    mcc_den = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    return joined.select(
        *by, F.col("threshold").cast("double").alias("threshold"),
        _div(tp + fn, n).alias("prevalence"), "roc_auc",
        F.col("average_precision").alias("pr_auc"),
        _div(2 * precision * recall, precision + recall).alias("f1"),
        precision.alias("precision"), recall.alias("recall"),
        balanced.alias("balanced_accuracy"),
        _div(tp * tn - fp * fn, mcc_den).alias("mcc"),
        _div(tp + tn, n).alias("accuracy"))


def multiclass_metrics(scored: DataFrame, truth: str, pred: str, by=()) -> DataFrame:
    """Accuracy, balanced accuracy (mean recall over true classes), macro F1 (over
    classes in truth or prediction) and weighted F1, per group."""
    by = list(by)
    pairs = scored.groupBy(*by, F.col(truth).alias("_t"), F.col(pred).alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    as_true = pairs.select(*by, F.col("_t").alias("_c"), F.when(F.col("_t") == F.col("_p"), F.col("_n")).otherwise(0).alias("_tp"),
                           F.col("_n").alias("_true"), F.lit(0).cast("long").alias("_pred"))
    as_pred = pairs.select(*by, F.col("_p").alias("_c"), F.lit(0).cast("long").alias("_tp"),
                           F.lit(0).cast("long").alias("_true"), F.col("_n").alias("_pred"))
    per_class = (as_true.unionByName(as_pred).groupBy(*by, "_c")
                 .agg(F.sum("_tp").alias("tp"), F.sum("_true").alias("support"), F.sum("_pred").alias("predicted")))
    f1 = _div(2.0 * F.col("tp"), (F.col("support") + F.col("predicted")).cast("double"))
    out = (per_class.withColumn("_f1", f1).groupBy(*by)
           .agg(F.sum("support").alias("rows"), F.sum("tp").alias("_correct"),
                F.avg(F.when(F.col("support") > 0, F.col("tp") / F.col("support"))).alias("balanced_accuracy"),
                F.avg("_f1").alias("f1_macro"),
                F.sum(F.col("_f1") * F.col("support")).alias("_wf1")))
    return out.select(*by, F.col("rows").cast("long").alias("rows"),
                      _div(F.col("_correct").cast("double"), F.col("rows")).alias("accuracy"),
                      F.coalesce("balanced_accuracy", F.lit(0.0)).alias("balanced_accuracy"),
                      F.coalesce("f1_macro", F.lit(0.0)).alias("f1_macro"),
                      _div(F.col("_wf1"), F.col("rows").cast("double")).alias("f1_weighted"))


def threshold_grid(low: float = 0.05, high: float = 0.95, points: int = 37) -> list:
    """Evenly spaced thresholds in double arithmetic: low + k * ((high - low) / (points - 1))."""
    step = (high - low) / (points - 1)
    return [low + k * step for k in range(points)]


def tune_threshold(scored: DataFrame, label: str, score: str, by=(), grid=None) -> DataFrame:
    """Threshold of best F1 (``score >= t`` flags a row); the lowest wins a tie.

    All thresholds are counted in one aggregation pass (two conditional sums per
    grid point); the winner is picked over the small grid-by-group table.
    """
    by = list(by)
    grid = grid or threshold_grid()
    y = F.col(label) == 1
    aggs = [F.count(F.when(y, 1)).alias("_pos")]
    for k, t in enumerate(grid):
        hit = F.col(score) >= F.lit(t)
        aggs += [F.count(F.when(hit & y, 1)).alias(f"_tp{k}"), F.count(F.when(hit & ~y, 1)).alias(f"_fp{k}")]
    wide = scored.groupBy(*by).agg(*aggs)
    cells = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.lit(t).alias("threshold"),
                                         F.col(f"_tp{k}").alias("tp"), F.col(f"_fp{k}").alias("fp"))
                                for k, t in enumerate(grid)]))
    long = wide.select(*by, "_pos", cells.alias("c")).select(*by, "_pos", "c.*")
    tp, fp = F.col("tp").cast("double"), F.col("fp").cast("double")
    fn = F.col("_pos").cast("double") - tp
    long = long.withColumns({"f1": _div(2 * tp, 2 * tp + fp + fn), "precision": _div(tp, tp + fp),
                             "recall": _div(tp, tp + fn)})
    order = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(1))).orderBy(F.col("f1").desc(), F.col("k"))
    return (long.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
            .select(*by, "threshold", "f1", "precision", "recall"))


def log_loss(scored: DataFrame, labels, truth: str, probs: str, by=()) -> DataFrame:
    """Mean -ln p(true class), p clipped below at machine epsilon.

    ``probs`` is an array column ordered like ``labels``; a true class outside
    ``labels`` has probability 0.
    """
    eps = 2.220446049250313e-16
    index = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col(truth)).cast("int")
    p = F.when(index > 0, F.element_at(F.col(probs), index)).otherwise(F.lit(0.0))
    return scored.groupBy(*by).agg(F.avg(-F.log(F.greatest(p, F.lit(eps)))).alias("log_loss"))
