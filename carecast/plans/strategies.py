"""Jobs over strategy-level predictions: claim-type pricing, strategy costs and
savings, threshold tuning and per-strategy evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from carecast.functions.claims import RTH_TYPE, claim_cost, normalize_claim_type
from carecast.operators import costing, metrics
from carecast.operators.calibration import calibrate
from carecast.operators.stays import stay_windows
from carecast.plans import sqlparts as q
from carecast.sources.tables import load_table, path_exists, read_table, write_table

BY = ("strategy", "split")


def predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "strategy_predictions")


def claim_type_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct free-text type seen in incidents and predictions, with its
    canonical claim type and assumed cost."""
    inc = read_table(spark, source_dir, "incidents").select(F.col("incident_type").alias("raw_type"))
    pred = predictions(spark, source_dir)
    texts = (inc.unionByName(pred.select(F.col("y_type_true").alias("raw_type")))
             .unionByName(pred.select(F.col("y_type_pred").alias("raw_type"))).distinct())
    return texts.select("raw_type", normalize_claim_type("raw_type").alias("claim_type")) \
        .withColumn("claim_cost", claim_cost("claim_type"))


def strategy_row_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Realised cost, mitigation and cost under the strategy for every prediction row."""
    return costing.row_costs(predictions(spark, source_dir)).select(
        "strategy", "split", "resident_id", "week_start", "y_type_true_norm", "y_type_pred_norm",
        "actual_cost", "mitigated", "strategy_cost")


def rank_strategies_by_val_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strategies by total validation cost, cheapest first."""
    return costing.rank_strategies(costing.row_costs(predictions(spark, source_dir)))


def strategy_cost_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cheapest validated strategy, runner-up and doing nothing, per split."""
    pred = costing.add_no_action_baseline(predictions(spark, source_dir))
    return costing.strategy_summary(costing.row_costs(pred))


def single_strategy_cost_summary(spark: SparkSession, source_dir: str, strategy: str = "xgb_main") -> DataFrame:
    """One named strategy against a no-action copy of itself and doing nothing."""
    pred = predictions(spark, source_dir).where(F.col("strategy") == strategy)
    copy = pred.withColumns({"strategy": F.lit(costing.NO_ACTION),
                             "y_claim_pred": F.lit(0).cast(pred.schema["y_claim_pred"].dataType),
                             "y_type_pred": F.lit(costing.NO_CLAIM)})
    return costing.strategy_summary(costing.row_costs(pred.unionByName(copy)))


def load_strategy_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Strategy-level predictions from a folder of prediction tables.

    Uses ``val_business_predictions`` and ``test_business_predictions`` when both
    exist; otherwise joins the main model's claim and type prediction tables of
    both splits; otherwise fails.  Rows are tagged with their split and stacked by
    column name.
    """
    def exists(name):
        base = folder.rstrip("/")
        return path_exists(spark, f"{base}/{name}") or path_exists(spark, f"{base}/{name}.parquet")

    splits = ("val", "test")
    if all(exists(f"{s}_business_predictions") for s in splits):
        frames = [read_table(spark, folder, f"{s}_business_predictions").withColumn("split", F.lit(s))
                  for s in splits]
    elif all(exists(f"{s}_claim_predictions") for s in splits):
        frames = []
        for s in splits:
            claims = read_table(spark, folder, f"{s}_claim_predictions").withColumn("split", F.lit(s))
            if exists(f"{s}_claim_type_predictions"):
                types = read_table(spark, folder, f"{s}_claim_type_predictions").withColumn("split", F.lit(s))
            else:  # a split without claims has no type table
                unknown = F.lit(None).cast("string")
                types = claims.where(F.lit(False)).withColumns({"y_type_true": unknown, "y_type_pred": unknown})
            frames.append(costing.attach_type_predictions(claims, types))
    else:
        raise FileNotFoundError(f"no strategy or main-model prediction tables in {folder}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def strategy_cost_job(spark: SparkSession, prediction_dir: str, out_path: str, **prices) -> DataFrame:
    """Costing job: load predictions (see :func:`load_strategy_predictions`), add the
    no-action baseline if needed, summarise and write the summary table.
    ``prices`` go to :func:`carecast.operators.costing.row_costs`."""
    pred = costing.add_no_action_baseline(load_strategy_predictions(spark, prediction_dir))
    write_table(costing.strategy_summary(costing.row_costs(pred, **prices)), out_path)
    return spark.read.parquet(out_path)


def policy_cost_scenarios(spark: SparkSession, source_dir: str, effectiveness: float = 0.5,
                          intervention_cost: float = 250.0) -> DataFrame:
    """Cost of each strategy as an intervention policy on predicted claims."""
    return costing.policy_cost(predictions(spark, source_dir), effectiveness, intervention_cost)


def distinct_scored_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each scored resident-week once, with its truth and realised cost."""
    return costing.distinct_observations(costing.row_costs(predictions(spark, source_dir)))


def incident_cost_by_facility_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incident volume and assumed claim cost per facility and calendar month; each
    incident id counts once, as its latest report."""
    one = latest_reports(load_table(spark, source_dir, "incidents")).withColumn("_type", normalize_claim_type("incident_type"))
    return (one.groupBy("facility_id", F.trunc(F.to_date("occurred_at"), "month").alias("month_start"))
            .agg(F.countDistinct("incident_id").alias("incidents"),
                 F.sum(claim_cost("_type")).alias("claim_cost"),
                 F.count(F.when(F.col("_type") == RTH_TYPE, 1)).alias("rth_incidents")))


def latest_reports(incidents: DataFrame) -> DataFrame:
    """Each incident id once, as last reported."""
    inc = incidents.where(F.col("incident_id").isNotNull() & F.col("occurred_at").isNotNull())
    latest = Window.partitionBy("incident_id").orderBy(
        F.col("reported_at").desc_nulls_last(), F.col("incident_type").asc_nulls_last())
    return inc.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).drop("_r")


def facility_claim_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each canonical claim type among a facility's incidents per calendar
    quarter (each incident id once, as its latest report), to compare risk profiles."""
    one = latest_reports(load_table(spark, source_dir, "incidents")).withColumn("claim_type", normalize_claim_type("incident_type"))
    counts = (one.groupBy("facility_id", F.trunc(F.to_date("occurred_at"), "quarter").alias("quarter_start"),
                          "claim_type")
              .agg(F.count(F.lit(1)).alias("incidents")))
    # the share window runs over the aggregated (facility, quarter, type) table
    total = F.sum("incidents").over(Window.partitionBy("facility_id", "quarter_start"))
    return counts.withColumn("share", F.col("incidents") / total)


def tune_claim_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per strategy, the grid threshold with the best validation F1."""
    val = predictions(spark, source_dir).where(F.col("split") == "val")
    return metrics.tune_threshold(val, "y_claim_true", "p_claim_pred", by=["strategy"])


def intervention_policy_search(spark: SparkSession, source_dir: str, shares=(5, 10, 20, 30)) -> DataFrame:
    """Cost of acting above each threshold, or on each week's highest scores, ranked on validation weeks."""
    return costing.policy_search(predictions(spark, source_dir), metrics.threshold_grid(), shares)


def strategy_cost_by_facility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Costs and savings of each strategy per facility, to see where a model helps most.

    A week belongs to the facility of the stay that touches it: the latest admission, then the
    smallest facility. Without a stay the facility is null.
    """
    costed = costing.row_costs(predictions(spark, source_dir))
    stays = stay_windows(load_table(spark, source_dir, "residents")).select(
        "resident_id", "facility_id", "admission_date", "end_date").distinct()
    touches = ((F.to_date("admission_date") <= F.date_add("week_start", 6)) & (F.to_date("end_date") >= F.col("week_start")))
    latest = Window.partitionBy("resident_id", "week_start").orderBy(F.desc("admission_date"), F.col("facility_id").asc_nulls_last())
    places = (costed.select("resident_id", "week_start").distinct().join(stays, "resident_id").where(touches)
              .withColumn("_r", F.row_number().over(latest)).where("_r = 1").select("resident_id", "week_start", "facility_id"))
    base, cost = F.col("baseline_do_nothing_cost"), F.col("strategy_cost")
    savings = F.round(base - cost, 2)
    return (costed.join(places, ["resident_id", "week_start"], "left").groupBy("split", "facility_id", "strategy")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("y_claim_true").cast("long").alias("claim_rows"),
                 F.sum("y_claim_pred").cast("long").alias("predicted_claim_rows"),
                 F.count(F.when(F.col("mitigated"), 1)).alias("mitigated_claim_rows"),
                 costing.cents(F.col("actual_cost")).alias("baseline_do_nothing_cost"),
                 costing.cents(cost).alias("strategy_cost"))
            .withColumns({"savings_vs_do_nothing": savings, "savings_pct_vs_do_nothing": F.when(base != 0, savings / base)}))


def calibrated_claim_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test-week claim scores as probabilities that match the claim rates of validation weeks."""
    pred = predictions(spark, source_dir)
    test = pred.where(F.col("split") == "test").select("strategy", "resident_id", "week_start", "p_claim_pred")
    return calibrate(pred.where(F.col("split") == "val"), test, "strategy", "y_claim_true", "p_claim_pred", "p_calibrated")


def roc_auc_by_strategy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact ROC AUC of each strategy's claim score, per split."""
    return metrics.ranking_metrics(predictions(spark, source_dir), "y_claim_true", "p_claim_pred", BY) \
        .select(*BY, "positives", "negatives", "roc_auc")


def average_precision_by_strategy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Step-wise average precision of each strategy's claim score, per split."""
    return metrics.ranking_metrics(predictions(spark, source_dir), "y_claim_true", "p_claim_pred", BY) \
        .select(*BY, "average_precision")


def binary_metrics_by_strategy(spark: SparkSession, source_dir: str, threshold: float = 0.5) -> DataFrame:
    """Binary metrics of each strategy's claim score at ``threshold``, per split."""
    return metrics.binary_metrics(predictions(spark, source_dir), "y_claim_true", "p_claim_pred", threshold, BY)


def claim_type_metrics_by_strategy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Multiclass quality of predicted claim types on true-claim weeks, per split."""
    pred = predictions(spark, source_dir).where(F.col("y_claim_true") == 1).select(
        *BY, normalize_claim_type("y_type_true").alias("t"), normalize_claim_type("y_type_pred").alias("p"))
    return metrics.multiclass_metrics(pred, "t", "p", BY)


def strategy_confusion_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confusion counts of each strategy's own claim decisions, per split."""
    return metrics.confusion_counts(predictions(spark, source_dir), "y_claim_true", "y_claim_pred", BY)


# --- reference SQL (DuckDB) -------------------------------------------------------

ROW_COSTS_CTE = f"""n AS (
  SELECT *,
         CASE WHEN y_claim_true = 0 THEN 'NoClaim' ELSE {q.claim_type('y_type_true')} END AS y_type_true_norm,
         CASE WHEN y_claim_pred = 0 THEN 'NoClaim' ELSE {q.claim_type('y_type_pred')} END AS y_type_pred_norm
  FROM strategy_predictions),
c AS (
  SELECT *, {q.claim_cost('y_type_true_norm')} AS actual_cost,
         (y_claim_true = 1 AND y_claim_pred = 1 AND y_type_true_norm = y_type_pred_norm) AS mitigated
  FROM n),
costed AS (
  SELECT *, CASE WHEN mitigated THEN 0.5 * actual_cost ELSE actual_cost END AS strategy_cost FROM c)"""

CLAIM_TYPE_NORMALIZATION_SQL = f"""
WITH t AS (SELECT incident_type AS raw_type FROM incidents
           UNION SELECT y_type_true FROM strategy_predictions
           UNION SELECT y_type_pred FROM strategy_predictions)
SELECT raw_type, {q.claim_type('raw_type')} AS claim_type,
       {q.claim_cost(q.claim_type('raw_type'))} AS claim_cost
FROM t
"""

STRATEGY_ROW_COSTS_SQL = f"""
WITH {ROW_COSTS_CTE}
SELECT strategy, split, resident_id, week_start, y_type_true_norm, y_type_pred_norm,
       actual_cost, mitigated, strategy_cost FROM costed
"""

_RANK_CTE = """ranked AS (
  SELECT strategy, sum(strategy_cost) AS val_cost,
         CAST(row_number() OVER (ORDER BY sum(strategy_cost), strategy) AS INTEGER) AS rank
  FROM costed WHERE split = 'val' GROUP BY strategy)"""

RANK_STRATEGIES_BY_VAL_COST_SQL = f"""
WITH {ROW_COSTS_CTE},
{_RANK_CTE}
SELECT * FROM ranked
"""


def _summary_sql(costed_cte: str) -> str:
    return f"""
WITH {costed_cte},
{_RANK_CTE},
sel AS (SELECT c.*, r.rank AS strategy_order FROM costed c JOIN ranked r USING (strategy) WHERE r.rank <= 2),
nothing AS (SELECT split, resident_id, week_start, 'do_nothing' AS strategy, 3 AS strategy_order,
                   max(y_claim_true) AS y_claim_true, 0 AS y_claim_pred, false AS mitigated,
                   max(actual_cost) AS actual_cost, max(actual_cost) AS strategy_cost
            FROM sel GROUP BY split, resident_id, week_start),
allrows AS (SELECT split, strategy, strategy_order, y_claim_true, y_claim_pred, mitigated, actual_cost, strategy_cost FROM sel
            UNION ALL
            SELECT split, strategy, strategy_order, y_claim_true, y_claim_pred, mitigated, actual_cost, strategy_cost FROM nothing),
s AS (SELECT split, strategy, CAST(strategy_order AS INTEGER) AS strategy_order, count(*) AS rows,
             CAST(sum(y_claim_true) AS BIGINT) AS claim_rows, CAST(sum(y_claim_pred) AS BIGINT) AS predicted_claim_rows,
             count(*) FILTER (WHERE mitigated) AS mitigated_claim_rows,
             sum(actual_cost) AS baseline_do_nothing_cost, sum(strategy_cost) AS strategy_cost
      FROM allrows GROUP BY ALL)
SELECT *, claim_rows - mitigated_claim_rows AS missed_claim_rows,
       baseline_do_nothing_cost - strategy_cost AS savings_vs_do_nothing,
       CASE WHEN baseline_do_nothing_cost <> 0
            THEN (baseline_do_nothing_cost - strategy_cost) / baseline_do_nothing_cost END AS savings_pct_vs_do_nothing
FROM s
"""


STRATEGY_COST_SUMMARY_SQL = _summary_sql(ROW_COSTS_CTE)

SINGLE_STRATEGY_COST_SUMMARY_SQL = _summary_sql(ROW_COSTS_CTE.replace(
    "FROM strategy_predictions)",
    "FROM (SELECT * FROM strategy_predictions WHERE strategy = 'xgb_main' UNION ALL "
    "SELECT * REPLACE ('no_action_baseline' AS strategy, CAST(0 AS TINYINT) AS y_claim_pred, "
    "'NoClaim' AS y_type_pred) FROM strategy_predictions WHERE strategy = 'xgb_main'))", 1))

POLICY_COST_SCENARIOS_SQL = f"""
WITH {ROW_COSTS_CTE},
s AS (SELECT split, strategy, count(*) AS rows, CAST(sum(y_claim_pred) AS BIGINT) AS intervened_rows,
             count(*) FILTER (WHERE y_claim_pred = 1 AND actual_cost > 0) AS mitigated_claim_rows,
             sum(actual_cost) AS baseline_cost,
             sum(actual_cost * (1 - y_claim_pred * 0.5) + y_claim_pred * 250.0) AS strategy_cost
      FROM costed GROUP BY ALL)
SELECT *, baseline_cost - strategy_cost AS savings,
       CASE WHEN baseline_cost <> 0 THEN (baseline_cost - strategy_cost) / baseline_cost END AS savings_rate
FROM s
"""

DISTINCT_SCORED_OBSERVATIONS_SQL = f"""
WITH {ROW_COSTS_CTE}
SELECT split, resident_id, week_start, max(y_claim_true) AS y_claim_true,
       max(y_type_true_norm) AS y_type_true_norm, max(actual_cost) AS actual_cost
FROM costed GROUP BY ALL
"""

INCIDENT_COST_BY_FACILITY_MONTH_SQL = f"""
WITH one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY incident_id
                                 ORDER BY reported_at DESC NULLS LAST, incident_type ASC NULLS LAST) AS r
    FROM incidents WHERE incident_id IS NOT NULL AND occurred_at IS NOT NULL) WHERE r = 1),
t AS (SELECT *, {q.claim_type('incident_type')} AS ct FROM one)
SELECT facility_id, CAST(date_trunc('month', occurred_at) AS DATE) AS month_start,
       count(DISTINCT incident_id) AS incidents, sum({q.claim_cost('ct')}) AS claim_cost,
       count(*) FILTER (WHERE ct = 'return-to-hospital (rth) events') AS rth_incidents
FROM t GROUP BY ALL
"""

TUNE_CLAIM_THRESHOLD_SQL = """
WITH grid AS (SELECT k, 0.05 + k * ((0.95 - 0.05) / 36) AS t FROM range(37) r(k)),
v AS (SELECT * FROM strategy_predictions WHERE split = 'val'),
c AS (SELECT strategy, k, t,
             count(*) FILTER (WHERE p_claim_pred >= t AND y_claim_true = 1) AS tp,
             count(*) FILTER (WHERE p_claim_pred >= t AND y_claim_true <> 1) AS fp,
             count(*) FILTER (WHERE p_claim_pred < t AND y_claim_true = 1) AS fn
      FROM v CROSS JOIN grid GROUP BY ALL),
m AS (SELECT strategy, k, t AS threshold,
             CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall
      FROM c)
SELECT strategy, threshold, f1, precision, recall FROM (
  SELECT *, row_number() OVER (PARTITION BY strategy ORDER BY f1 DESC, k) AS r FROM m) WHERE r = 1
"""

ROC_AUC_BY_STRATEGY_SQL = """
WITH g AS (SELECT strategy, split, count(*) FILTER (WHERE y_claim_true = 1) AS positives,
                  count(*) FILTER (WHERE y_claim_true <> 1) AS negatives
           FROM strategy_predictions GROUP BY ALL),
pairs AS (SELECT a.strategy, a.split,
                 sum(CASE WHEN a.p_claim_pred > b.p_claim_pred THEN 1.0
                          WHEN a.p_claim_pred = b.p_claim_pred THEN 0.5 ELSE 0 END) AS wins
          FROM strategy_predictions a JOIN strategy_predictions b
            ON a.strategy = b.strategy AND a.split = b.split
          WHERE a.y_claim_true = 1 AND b.y_claim_true <> 1 GROUP BY ALL)
SELECT g.strategy, g.split, g.positives, g.negatives,
       CASE WHEN g.positives > 0 AND g.negatives > 0 THEN p.wins / (g.positives * g.negatives) END AS roc_auc
FROM g LEFT JOIN pairs p USING (strategy, split)
"""

AVERAGE_PRECISION_BY_STRATEGY_SQL = """
WITH s AS (SELECT strategy, split, p_claim_pred AS score,
                  count(*) FILTER (WHERE y_claim_true = 1) AS pos, count(*) AS n
           FROM strategy_predictions GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(n) OVER w AS k,
             sum(pos) OVER (PARTITION BY strategy, split) AS P
      FROM s WINDOW w AS (PARTITION BY strategy, split ORDER BY score DESC))
SELECT strategy, split, CASE WHEN max(P) > 0 THEN sum(pos * tp / k) / max(P) END AS average_precision
FROM c GROUP BY ALL
"""

STRATEGY_CONFUSION_COUNTS_SQL = """
SELECT strategy, split,
       count(*) FILTER (WHERE y_claim_pred = 1 AND y_claim_true = 1) AS tp,
       count(*) FILTER (WHERE y_claim_pred = 1 AND y_claim_true <> 1) AS fp,
       count(*) FILTER (WHERE y_claim_pred <> 1 AND y_claim_true = 1) AS fn,
       count(*) FILTER (WHERE y_claim_pred <> 1 AND y_claim_true <> 1) AS tn
FROM strategy_predictions GROUP BY ALL
"""

BINARY_METRICS_BY_STRATEGY_SQL = f"""
WITH cc AS (
  SELECT strategy, split,
         count(*) FILTER (WHERE p_claim_pred >= 0.5 AND y_claim_true = 1)::DOUBLE AS tp,
         count(*) FILTER (WHERE p_claim_pred >= 0.5 AND y_claim_true <> 1)::DOUBLE AS fp,
         count(*) FILTER (WHERE p_claim_pred < 0.5 AND y_claim_true = 1)::DOUBLE AS fn,
         count(*) FILTER (WHERE p_claim_pred < 0.5 AND y_claim_true <> 1)::DOUBLE AS tn
  FROM strategy_predictions GROUP BY ALL),
auc AS ({ROC_AUC_BY_STRATEGY_SQL}),
ap AS ({AVERAGE_PRECISION_BY_STRATEGY_SQL}),
m AS (SELECT *,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS prec,
        CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS rec,
        CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS tnr
      FROM cc)
SELECT m.strategy, m.split, 0.5 AS threshold, (tp + fn) / (tp + fp + fn + tn) AS prevalence,
       auc.roc_auc, ap.average_precision AS pr_auc,
       CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END AS f1,
       prec AS precision, rec AS recall,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (rec + tnr) / 2 WHEN tp + fn > 0 THEN rec
            WHEN tn + fp > 0 THEN tnr ELSE 0 END AS balanced_accuracy,
       CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) > 0
            THEN (tp * tn - fp * fn) / sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)) ELSE 0 END AS mcc,
       (tp + tn) / (tp + fp + fn + tn) AS accuracy
FROM m JOIN auc USING (strategy, split) JOIN ap USING (strategy, split)
"""

CLAIM_TYPE_METRICS_BY_STRATEGY_SQL = f"""
WITH r AS (SELECT strategy, split, {q.claim_type('y_type_true')} AS t, {q.claim_type('y_type_pred')} AS p
           FROM strategy_predictions WHERE y_claim_true = 1),
classes AS (SELECT strategy, split, t AS c FROM r UNION SELECT strategy, split, p FROM r),
pc AS (SELECT k.strategy, k.split, k.c,
              count(*) FILTER (WHERE r.t = k.c AND r.p = k.c) AS tp,
              count(*) FILTER (WHERE r.t = k.c) AS support,
              count(*) FILTER (WHERE r.p = k.c) AS predicted
       FROM classes k JOIN r USING (strategy, split) GROUP BY ALL),
f AS (SELECT *, CASE WHEN support + predicted > 0 THEN 2.0 * tp / (support + predicted) ELSE 0 END AS f1 FROM pc)
SELECT strategy, split, CAST(sum(support) AS BIGINT) AS rows, sum(tp) / sum(support) AS accuracy,
       avg(CASE WHEN support > 0 THEN tp / support END) AS balanced_accuracy,
       avg(f1) AS f1_macro, sum(f1 * support) / sum(support) AS f1_weighted
FROM f GROUP BY ALL
"""

FACILITY_CLAIM_TYPE_MIX_SQL = f"""
WITH one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY incident_id
                                 ORDER BY reported_at DESC NULLS LAST, incident_type ASC NULLS LAST) AS r
    FROM incidents WHERE incident_id IS NOT NULL AND occurred_at IS NOT NULL) WHERE r = 1),
c AS (SELECT facility_id, CAST(date_trunc('quarter', occurred_at) AS DATE) AS quarter_start,
             {q.claim_type('incident_type')} AS claim_type, count(*) AS incidents
      FROM one GROUP BY ALL)
SELECT *, incidents / sum(incidents) OVER (PARTITION BY facility_id, quarter_start) AS share FROM c
"""

INTERVENTION_POLICY_SEARCH_SQL = f"""
WITH {ROW_COSTS_CTE},
p AS (SELECT *, row_number() OVER (PARTITION BY split, strategy, week_start ORDER BY p_claim_pred DESC, resident_id) AS place,
             count(*) OVER (PARTITION BY split, strategy, week_start) AS n FROM costed),
acts AS (
  SELECT split, strategy, 'threshold' AS rule, CAST(k AS INTEGER) AS setting, actual_cost AS c,
         CAST(p_claim_pred >= 0.05::DOUBLE + k * ((0.95::DOUBLE - 0.05::DOUBLE) / 36) AS INTEGER) AS a FROM p CROSS JOIN range(37) r(k)
  UNION ALL
  SELECT split, strategy, 'share', s, actual_cost, CAST(place <= floor(n * s / 100) AS INTEGER)
  FROM p CROSS JOIN (VALUES (5), (10), (20), (30)) v(s)),
t AS (SELECT split, strategy, rule, setting, count(*) AS rows, CAST(sum(a) AS BIGINT) AS intervened_rows,
             round(sum(c), 2) AS baseline_cost, round(sum(c * (1 - 0.5 * a) + 250 * a), 2) AS policy_cost
      FROM acts GROUP BY ALL),
r AS (SELECT strategy, rule, setting,
             CAST(row_number() OVER (ORDER BY policy_cost, strategy, rule, setting) AS INTEGER) AS val_rank
      FROM t WHERE split = 'val')
SELECT t.*, round(baseline_cost - policy_cost, 2) AS savings, val_rank FROM t LEFT JOIN r USING (strategy, rule, setting)
"""

STRATEGY_COST_BY_FACILITY_SQL = f"""
WITH {ROW_COSTS_CTE},
{q.STAYS_CTE},
f AS (SELECT resident_id, week_start, facility_id FROM (
        SELECT k.resident_id, k.week_start, s.facility_id,
               row_number() OVER (PARTITION BY k.resident_id, k.week_start
                                  ORDER BY s.admission_date DESC, s.facility_id ASC NULLS LAST) AS r
        FROM (SELECT DISTINCT resident_id, week_start FROM costed) k JOIN stays s ON s.resident_id = k.resident_id
         AND s.admission_date::DATE <= k.week_start + 6 AND s.end_date::DATE >= k.week_start) WHERE r = 1),
t AS (SELECT split, facility_id, strategy, count(*) AS rows, CAST(sum(y_claim_true) AS BIGINT) AS claim_rows,
             CAST(sum(y_claim_pred) AS BIGINT) AS predicted_claim_rows, count(*) FILTER (WHERE mitigated) AS mitigated_claim_rows,
             round(sum(actual_cost), 2) AS baseline_do_nothing_cost, round(sum(strategy_cost), 2) AS strategy_cost
      FROM costed LEFT JOIN f USING (resident_id, week_start) GROUP BY ALL)
SELECT *, round(baseline_do_nothing_cost - strategy_cost, 2) AS savings_vs_do_nothing,
       CASE WHEN baseline_do_nothing_cost <> 0 THEN round(baseline_do_nothing_cost - strategy_cost, 2) / baseline_do_nothing_cost END
         AS savings_pct_vs_do_nothing
FROM t
"""
