"""Model jobs: time split, feature preparation statistics, claim and claim-type
models, leaderboards, prediction exports, training with a saved bundle, scoring.

Fitting iterates over the panel many times, so the panel and its encoded features are
written to the session's checkpoint folder, which cuts the lineage back to the raw
tables and leaves nothing in the executors' caches.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecast.functions.text import quoted
from carecast.operators import features as fx
from carecast.operators import metrics, models
from carecast.operators.costing import attach_type_predictions
from carecast.operators.matrix import fit_matrix
from carecast.operators.panel import TARGET, TYPE_TARGET, latest_weeks
from carecast.operators.profile import union_all
from carecast.plans import bundle as bundles
from carecast.plans.panel import panel_frame
from carecast.session import checkpoint_dir, checkpointed, stored
from carecast.sources.tables import path_exists, write_table

KEYS = ("resident_id", "week_start")
EVAL_SPLITS = ("val", "test")
# Fits on claim weeks take hundreds of short steps: fewer rows a task would cost more time than they save.
CLAIM_WEEKS_PER_TASK = 4_000


def _scratch(spark: SparkSession, kind: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/carecast-{kind}-{uuid.uuid4().hex}"


@dataclass
class ModelData:
    """Panel, split and fitted preprocessing shared by the model jobs of one run.

    ``panel_in`` is read several times and should be a written table. ``partitions`` is
    the number of tasks in each fitting step, by default the session's parallelism; fits on
    few claim weeks use fewer. Tree learners sample rows per partition: for equal models on
    another cluster, pass it.
    """
    spark: SparkSession
    panel_in: DataFrame
    partitions: int | None = None

    @cached_property
    def weeks(self) -> list:
        return fx.split_weeks(self.panel_in)

    @cached_property
    def panel(self) -> DataFrame:
        return fx.with_split(self.panel_in, self.weeks)

    @cached_property
    def columns(self) -> tuple:
        return fx.feature_columns(self.panel)

    @cached_property
    def train(self) -> DataFrame:
        return fx.training_rows(self.panel)

    @cached_property
    def fitted(self):
        numeric, categorical = self.columns
        return fx.fit_preprocessor(self.train, numeric, categorical)

    @property
    def tasks(self) -> int:
        return self.partitions or self.spark.sparkContext.defaultParallelism

    def _encoded(self, rows: DataFrame, tasks: int) -> DataFrame:
        """Encoded rows, dealt by key and fully sorted, so that a refit sees them in the same places."""
        others = [quoted(c) for c in rows.columns if c not in KEYS]
        placed = rows.repartition(tasks, *KEYS).sortWithinPartitions(*KEYS, *others)
        return checkpointed(self.fitted[0].transform(placed).select(*KEYS, "split", TARGET, TYPE_TARGET, "features"))

    @cached_property
    def prepared(self) -> DataFrame:
        return self._encoded(self.panel, self.tasks)

    @cached_property
    def claim_weeks(self) -> DataFrame:
        rows = fx.positive_rows(self.panel)
        return self._encoded(rows, min(self.tasks, 1 + rows.count() // CLAIM_WEEKS_PER_TASK))

    @cached_property
    def type_labels(self) -> list:
        return [lab for lab, _ in fx.class_counts(fx.positive_rows(self.train), TYPE_TARGET)]

    def rows(self, split=None, positive=False) -> DataFrame:
        df = self.claim_weeks if positive else self.prepared
        if split is not None:
            df = df.where(F.col("split").isin(*([split] if isinstance(split, str) else split)))
        return df


def model_data(spark: SparkSession, source_dir: str) -> ModelData:
    return ModelData(spark, stored(panel_frame(spark, source_dir), "panel"))


def model_data_from_table(spark: SparkSession, panel_path: str) -> ModelData:
    """Model data from a written panel table; fails when a target column is missing."""
    panel = spark.read.parquet(panel_path)
    missing = [c for c in (TARGET, TYPE_TARGET) if c not in panel.columns]
    if missing:
        raise ValueError(f"panel lacks target columns: {', '.join(missing)}")
    return ModelData(spark, panel)


# --- split and feature statistics -------------------------------------------------

def time_split_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each panel week with its split (70% / 15% / 15% of weeks in time order) and rows."""
    md = model_data(spark, source_dir)
    split = spark.createDataFrame(md.weeks, "week_start date, split string")
    counts = md.panel_in.groupBy("week_start").agg(F.count(F.lit(1)).alias("rows"))
    return split.join(counts, "week_start", "left")


def feature_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model feature columns with their kind and vector position order."""
    numeric, categorical = fx.feature_columns(panel_frame(spark, source_dir))
    rows = [(c, "numeric", i) for i, c in enumerate(numeric)]
    rows += [(c, "categorical", len(numeric) + i) for i, c in enumerate(categorical)]
    return spark.createDataFrame(rows, "feature string, kind string, position int")


def _medians(spark, source_dir, approximate):
    md = model_data(spark, source_dir)
    meds = fx.training_medians(md.train, md.columns[0], approximate=approximate)
    return spark.createDataFrame([(c, m, n) for c, (m, n) in meds.items()],
                                 "feature string, median double, values bigint")


def median_imputation_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact training medians of the numeric features."""
    return _medians(spark, source_dir, approximate=False)


def approx_median_imputation_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based training medians (rank error about 1/10,000) for very large panels."""
    return _medians(spark, source_dir, approximate=True)


def mode_imputation_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most frequent training value of each categorical feature."""
    md = model_data(spark, source_dir)
    return fx.training_modes(md.train, md.columns[1])


def missing_token_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Panel keys and categorical features with missing values as ``__MISSING__``."""
    panel = panel_frame(spark, source_dir)
    categorical = fx.feature_columns(panel)[1]
    return fx.fill_missing_token(panel, categorical).select(*KEYS, *categorical)


def one_hot_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training levels of each categorical feature with slot and vector offset."""
    md = model_data(spark, source_dir)
    return spark.createDataFrame(md.fitted[1].slot_table(), "feature string, level string, slot int, offset int")


def write_feature_matrix(panel: DataFrame, out_dir: str) -> DataFrame:
    """Write the model-ready matrix of a stored panel and the name of each position.

    ``out_dir`` gets the tables ``matrix`` and ``positions``; all fills and levels come from
    training weeks. Returns the written matrix.
    """
    spark, tagged = panel.sparkSession, fx.with_split(panel)
    spec = fit_matrix(fx.training_rows(tagged), *fx.feature_columns(tagged))
    write_table(tagged.select(*KEYS, "split", TARGET, TYPE_TARGET, spec.features().alias("features")), f"{out_dir}/matrix")
    write_table(spark.createDataFrame(spec.positions(), "position int, feature string, level string").coalesce(1),
                f"{out_dir}/positions")
    return spark.read.parquet(f"{out_dir}/matrix")


def model_feature_matrix(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The panel as a matrix without gaps: training medians and modes, one-hot categories."""
    return write_feature_matrix(stored(panel_frame(spark, source_dir), "panel"), out_dir or _scratch(spark, "matrix"))


def claim_type_label_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alphabetical index of the claim types among positive training rows."""
    md = model_data(spark, source_dir)
    counts = fx.class_counts(fx.positive_rows(md.train), TYPE_TARGET)
    return spark.createDataFrame([(lab, i, n) for i, (lab, n) in enumerate(counts)],
                                 "label string, index int, rows bigint")


def _stage_counts(md: ModelData):
    return {"claim": fx.class_counts(md.train, TARGET),
            "type": fx.class_counts(fx.positive_rows(md.train), TYPE_TARGET)}


def balanced_class_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balanced row weight of each class for both model stages."""
    rows = []
    for stage, counts in _stage_counts(model_data(spark, source_dir)).items():
        w = fx.balanced_weights(counts)
        rows += [(stage, lab, n, w[lab]) for lab, n in counts]
    return spark.createDataFrame(rows, "stage string, label string, rows bigint, weight double")


def claim_prior_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class-frequency baseline for both stages."""
    rows = []
    for stage, counts in _stage_counts(model_data(spark, source_dir)).items():
        rows += [(stage, lab, p, pred) for lab, p, pred in fx.prior_table(counts)]
    return spark.createDataFrame(rows, "stage string, label string, probability double, predicted boolean")


# --- single models ----------------------------------------------------------------

def _claim_scores(md: ModelData, model, out="p_claim") -> DataFrame:
    return models.claim_probability(model, md.rows(EVAL_SPLITS), out).select(*KEYS, "split", TARGET, out)


def _type_scores(md: ModelData, model, positive: bool = True) -> DataFrame:
    scored = models.type_probabilities(model, md.rows(EVAL_SPLITS, positive), len(md.type_labels))
    best, top = models.argmax_label("p_type", md.type_labels)
    return scored.select(*KEYS, "split", TYPE_TARGET, best.alias("y_type_pred"), top.alias("p_type_max"), "p_type")


def fit_claim_main(md: ModelData, kind: str = "boosted", **kw):
    if kind == "boosted":
        return models.fit_claim_boosted(md.rows("train"), TARGET, **kw)
    return models.fit_forest(md.rows("train"), TARGET, ["0", "1"], trees=kw.get("trees", 500))


def fit_type_main(md: ModelData, kind: str = "forest", **kw):
    train_pos = md.rows("train", positive=True)
    if kind == "boosted":
        # each week counts once per type, so even few weeks are work for all tasks
        spread = train_pos.repartition(md.tasks, *KEYS).sortWithinPartitions(*KEYS, TYPE_TARGET, vector_to_array("features"))
        return models.fit_type_boosted(spread, TYPE_TARGET, md.type_labels, **kw)
    return models.fit_forest(train_pos, TYPE_TARGET, md.type_labels, trees=kw.get("trees", 600))


def _claim_model_job(spark, source_dir, fit) -> DataFrame:
    md = model_data(spark, source_dir)
    return _claim_scores(md, fit(md)).select(*KEYS, "split", "p_claim")


def _type_model_job(spark, source_dir, fit) -> DataFrame:
    md = model_data(spark, source_dir)
    return _type_scores(md, fit(md)).select(*KEYS, "split", "y_type_pred", "p_type")


def claim_logit_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balanced logistic claim model: val and test claim probabilities."""
    return _claim_model_job(spark, source_dir, lambda md: models.fit_claim_logit(md.rows("train"), TARGET))


def claim_boosted_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Boosted-tree claim model (400 rounds, depth 6, rate 0.05): val and test probabilities."""
    return _claim_model_job(spark, source_dir, lambda md: fit_claim_main(md, "boosted"))


def claim_forest_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balanced random-forest claim model (500 trees): val and test probabilities."""
    return _claim_model_job(spark, source_dir, lambda md: fit_claim_main(md, "forest"))


def claim_type_logit_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balanced multinomial logistic claim-type model on claim weeks."""
    return _type_model_job(spark, source_dir, lambda md: models.fit_type_logit(
        md.rows("train", positive=True), TYPE_TARGET, md.type_labels))


def claim_type_boosted_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Boosted claim-type model (500 rounds over all types at once, softmax probabilities)."""
    return _type_model_job(spark, source_dir, lambda md: fit_type_main(md, "boosted"))


def claim_type_forest_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balanced random-forest claim-type model (600 trees)."""
    return _type_model_job(spark, source_dir, lambda md: fit_type_main(md, "forest"))


# --- leaderboards and exports -----------------------------------------------------

def _main_claim_predictions(md: ModelData, kind="boosted") -> tuple:
    """(val+test rows with main-model probability and decision, tuned threshold)."""
    scores = stored(_claim_scores(md, fit_claim_main(md, kind), "p_claim_pred"), "claim-scores")
    tuned = metrics.tune_threshold(scores.where(F.col("split") == "val"), TARGET, "p_claim_pred").first()
    thr = float(tuned["threshold"]) if tuned else bundles.DEFAULT_THRESHOLD
    out = scores.select(*KEYS, "split", F.col(TARGET).alias("y_claim_true"), "p_claim_pred",
                        (F.col("p_claim_pred") >= F.lit(thr)).cast("tinyint").alias("y_claim_pred"),
                        F.lit(thr).alias("threshold_used"))
    return out, thr


def claim_model_leaderboard(spark: SparkSession, source_dir: str, main: str = "boosted") -> DataFrame:
    """Main, logistic and prior claim models on val and test, best average precision first."""
    md = model_data(spark, source_dir)
    main_rows, thr = _main_claim_predictions(md, main)
    return _claim_board(md, main_rows, thr)


def _claim_board(md: ModelData, main_rows: DataFrame, thr: float) -> DataFrame:
    logit = _claim_scores(md, models.fit_claim_logit(md.rows("train"), TARGET), "p_claim_pred")
    prior_p = models.prior_claim_probability(md.rows("train"), TARGET)
    prior = md.rows(EVAL_SPLITS).select(*KEYS, "split", TARGET, F.lit(prior_p).alias("p_claim_pred"))
    scored = union_all([
        main_rows.select("split", F.col("y_claim_true").alias(TARGET), "p_claim_pred",
                         F.lit("main").alias("model"), F.lit(thr).alias("_thr")),
        logit.select("split", TARGET, "p_claim_pred", F.lit("logit_balanced").alias("model"), F.lit(0.5).alias("_thr")),
        prior.select("split", TARGET, "p_claim_pred", F.lit("prior").alias("model"), F.lit(0.5).alias("_thr"))])
    board = metrics.binary_metrics(scored, TARGET, "p_claim_pred", "_thr", by=["split", "model"])
    return board.orderBy(F.col("split").desc(), F.col("pr_auc").desc_nulls_last(), F.col("model"))


def _type_rows_from_prior(md: ModelData):
    labels, probs, predicted = models.prior_type(md.rows("train", positive=True), TYPE_TARGET)
    rows = md.rows(EVAL_SPLITS, positive=True).select(
        *KEYS, "split", TYPE_TARGET, F.lit(predicted).alias("y_type_pred"),
        F.array(*[F.lit(p) for p in probs]).alias("p_type"))
    return rows, labels


def type_model_leaderboard(spark: SparkSession, source_dir: str, main: str = "forest") -> DataFrame:
    """Main, logistic and prior claim-type models on true-claim val and test weeks,
    best macro F1 first."""
    md = model_data(spark, source_dir)
    return _type_board(md, _main_type_predictions(md, main))


def _type_board(md: ModelData, main_rows: DataFrame) -> DataFrame:
    logit = _type_scores(md, models.fit_type_logit(md.rows("train", positive=True), TYPE_TARGET, md.type_labels))
    rows = {"main": main_rows.withColumnRenamed("y_type_true", TYPE_TARGET), "logit_balanced": logit,
            "prior": _type_rows_from_prior(md)[0]}
    scored = stored(union_all([df.select("split", F.lit(name).alias("model"), TYPE_TARGET, "y_type_pred", "p_type")
                               for name, df in rows.items()]), "type-scores")
    quality = metrics.multiclass_metrics(scored, TYPE_TARGET, "y_type_pred", by=["split", "model"])
    loss = metrics.log_loss(scored, md.type_labels, TYPE_TARGET, "p_type", by=["split", "model"])
    board = quality.join(loss, ["split", "model"]).select(
        "split", "model", "accuracy", "balanced_accuracy", "f1_macro", "f1_weighted", "log_loss")
    return board.orderBy(F.col("split").desc(), F.col("f1_macro").desc(), F.col("model"))


def export_claim_predictions(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Main claim model's val and test predictions; with ``out_dir`` one table per split."""
    md = model_data(spark, source_dir)
    rows, _ = _main_claim_predictions(md)
    if out_dir:
        for s in EVAL_SPLITS:
            rows.where(F.col("split") == s).drop("split").write.mode("overwrite").parquet(f"{out_dir}/{s}_claim_predictions")
    return rows


def _write_type_tables(rows: DataFrame, out_dir: str) -> None:
    """One table per split with rows. A split without rows writes none, but empties one that an earlier run left."""
    for s in EVAL_SPLITS:
        part, path = rows.where(F.col("split") == s).drop("split"), f"{out_dir}/{s}_claim_type_predictions"
        if not part.isEmpty() or path_exists(rows.sparkSession, path):
            write_table(part, path)


def _main_type_predictions(md: ModelData, kind="forest") -> DataFrame:
    scores = _type_scores(md, fit_type_main(md, kind)).withColumnRenamed(TYPE_TARGET, "y_type_true")
    return stored(scores, "type-scores")


def export_claim_type_predictions(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Main type model's predictions on true-claim val and test weeks, with class
    probabilities; with ``out_dir`` one table per split."""
    md = model_data(spark, source_dir)
    rows = _main_type_predictions(md)
    if out_dir:
        _write_type_tables(rows, out_dir)
    return rows


def main_model_business_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strategy-level rows of the main model, as the costing job reads them."""
    md = model_data(spark, source_dir)
    claims, _ = _main_claim_predictions(md)
    return attach_type_predictions(claims, _main_type_predictions(md))


# --- two-stage training, bundle, scoring ------------------------------------------

def train_two_stage(md: ModelData, seed: int = 42):
    """Fit preprocessing (train rows), the balanced logistic claim model, the
    validation-tuned threshold and the balanced multinomial type model.

    Returns (bundle, metrics dict).
    """
    pre, spec = md.fitted
    claim_model = models.fit_claim_logit(md.rows("train"), TARGET)
    train_pos = md.rows("train", positive=True)
    if train_pos.isEmpty():
        raise ValueError("no positive training rows to fit the claim-type model")
    type_model = models.fit_type_logit(train_pos, TYPE_TARGET, md.type_labels)
    claim_scores = stored(_claim_scores(md, claim_model, "p"), "claim-scores")
    tuned = metrics.tune_threshold(claim_scores.where(F.col("split") == "val"), TARGET, "p").first()
    threshold = float(tuned["threshold"]) if tuned else bundles.DEFAULT_THRESHOLD
    out = {"claim_threshold": threshold}
    for r in metrics.ranking_metrics(claim_scores, TARGET, "p", ["split"]).collect():
        out[f"claim_{r['split']}_roc_auc"] = r["roc_auc"]
        out[f"claim_{r['split']}_pr_auc"] = r["average_precision"]
    types = stored(_type_scores(md, type_model), "type-scores")
    quality = metrics.multiclass_metrics(types, TYPE_TARGET, "y_type_pred", ["split"])
    loss = metrics.log_loss(types, md.type_labels, TYPE_TARGET, "p_type", ["split"])
    for r in quality.join(loss, "split").collect():
        for m in ("accuracy", "f1_macro", "balanced_accuracy", "log_loss"):
            out[f"type_{r['split']}_{m}"] = r[m]
    bundle = bundles.Bundle(pre, claim_model, type_model, md.type_labels, spec, threshold,
                            extra={"seed": seed})
    return bundle, out


def train_job(spark: SparkSession, panel_path: str, out_dir: str, seed: int = 42) -> DataFrame:
    """Training entry point: panel table in, bundle and runs table out; returns metrics."""
    md = model_data_from_table(spark, panel_path)
    bundle, values = train_two_stage(md, seed)
    bundles.save_bundle(spark, bundle, f"{out_dir}/bundle")
    params = {"seed": seed, "train_share": fx.TRAIN_SHARE, "val_end": fx.VAL_END,
              "claim_model": "logistic_balanced", "type_model": "multinomial_logistic_balanced"}
    bundles.log_run(spark, f"{out_dir}/runs", params, values, {"bundle": f"{out_dir}/bundle", "panel": panel_path})
    return _metric_rows(spark, values)


def _metric_rows(spark, values: dict) -> DataFrame:
    return spark.createDataFrame([(k, None if v is None else float(v)) for k, v in sorted(values.items())],
                                 "metric string, value double")


def train_two_stage_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the two-stage model on the panel built from ``source_dir``; one row per metric."""
    md = model_data(spark, source_dir)
    _, values = train_two_stage(md)
    return _metric_rows(spark, values)


def _trained_bundle(spark, source_dir):
    md = model_data(spark, source_dir)
    bundle, _ = train_two_stage(md)
    return md, bundle


def score_two_stage_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every panel row with a freshly trained two-stage bundle."""
    md, bundle = _trained_bundle(spark, source_dir)
    return bundles.score(bundle, md.panel)


def model_bundle_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save a trained bundle, reload it in a new session and score the panel."""
    md, bundle = _trained_bundle(spark, source_dir)
    path = _scratch(spark, "bundle")
    bundles.save_bundle(spark, bundle, path)
    fresh = spark.newSession()
    return bundles.score(bundles.load_bundle(fresh, path), md.panel)


def score_latest_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each resident's newest week, which the labelled panel leaves out."""
    _, bundle = _trained_bundle(spark, source_dir)
    newest = latest_weeks(panel_frame(spark, source_dir, keep_unlabelled=True)).drop(TARGET, TYPE_TARGET)
    return bundles.score(bundle, newest)


def log_training_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train, save the bundle and append the run to a runs table; returns the run's rows."""
    md = model_data(spark, source_dir)
    bundle, values = train_two_stage(md)
    base = _scratch(spark, "run")
    bundles.save_bundle(spark, bundle, f"{base}/bundle")
    params = {"seed": 42, "train_share": fx.TRAIN_SHARE, "val_end": fx.VAL_END,
              "claim_model": "logistic_balanced", "type_model": "multinomial_logistic_balanced"}
    return bundles.log_run(spark, f"{base}/runs", params, values, {"bundle": f"{base}/bundle"})


def claim_type_log_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log loss of the logistic claim-type model and the prior, per evaluation split."""
    md = model_data(spark, source_dir)
    logit = _type_scores(md, models.fit_type_logit(md.rows("train", positive=True), TYPE_TARGET, md.type_labels))
    prior_rows, _ = _type_rows_from_prior(md)
    scored = union_all([logit.withColumn("model", F.lit("logit_balanced")).select("split", "model", TYPE_TARGET, "p_type"),
                        prior_rows.withColumn("model", F.lit("prior")).select("split", "model", TYPE_TARGET, "p_type")])
    rows = scored.groupBy("split", "model").agg(F.count(F.lit(1)).alias("rows"))
    return metrics.log_loss(scored, md.type_labels, TYPE_TARGET, "p_type", ["split", "model"]).join(rows, ["split", "model"])


def model_comparison_job(spark: SparkSession, panel_path: str, out_dir: str, claim_main: str = "boosted",
                         type_main: str = "forest") -> tuple:
    """Compare main, logistic and prior models of both stages on a written panel.

    Writes ``{split}_claim_predictions`` and ``{split}_claim_type_predictions``
    (main models) and the ``metrics_claim`` and ``metrics_claim_type`` tables to
    ``out_dir``; returns the two metrics tables.
    """
    md = model_data_from_table(spark, panel_path)
    claims, thr = _main_claim_predictions(md, claim_main)
    types = _main_type_predictions(md, type_main)
    for s in EVAL_SPLITS:
        claims.where(F.col("split") == s).drop("split").write.mode("overwrite") \
            .parquet(f"{out_dir}/{s}_claim_predictions")
    _write_type_tables(types, out_dir)
    _claim_board(md, claims, thr).write.mode("overwrite").parquet(f"{out_dir}/metrics_claim")
    _type_board(md, types).write.mode("overwrite").parquet(f"{out_dir}/metrics_claim_type")
    return spark.read.parquet(f"{out_dir}/metrics_claim"), spark.read.parquet(f"{out_dir}/metrics_claim_type")


def score_latest_job(spark: SparkSession, source_dir: str, bundle_path: str, out_path: str) -> DataFrame:
    """Score each resident's newest week with a saved bundle and write the predictions."""
    bundle = bundles.load_bundle(spark, bundle_path)
    newest = latest_weeks(panel_frame(spark, source_dir, keep_unlabelled=True)).drop(TARGET, TYPE_TARGET)
    bundles.score(bundle, newest).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
