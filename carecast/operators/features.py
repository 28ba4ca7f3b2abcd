"""Feature preparation for the claim models, fitted on training rows only.

Fitted preprocessing is a ``pyspark.ml`` ``PipelineModel`` so that it persists
with the models: exact training medians are baked into a ``SQLTransformer``,
categorical gaps become an explicit token, and each categorical feature is
one-hot encoded over its training levels in code-point order (no level dropped,
unseen levels all zero).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carecast.operators.panel import TARGET, TYPE_TARGET
from carecast.operators.quantiles import exact_quantiles

MISSING_TOKEN = "__MISSING__"
MISSING_MARKERS = ("", "nan", "None")
EXCLUDED = ("resident_id", "week_start", "week_end", "split")
EXCLUDED_PREFIXES = ("target_", "claim_", "incident_type_", "injury_count_", "admission_count_",
                     "transfer_count_", "had_", "is_claim_")
TRAIN_SHARE, VAL_END = 0.70, 0.85
MIN_WEEKS = 10


# --- time split -------------------------------------------------------------------

def split_weeks(panel: DataFrame, train: float = TRAIN_SHARE, val_end: float = VAL_END) -> list:
    """Sorted distinct weeks with their split: the first int(train n) are train, up to
    int(val_end n) val, the rest test.  Fails with fewer than ten weeks.

    Collects one row per distinct week, a number bounded by the calendar span.
    """
    weeks = [r[0] for r in panel.select("week_start").distinct().orderBy("week_start").collect()]
    n = len(weeks)
    if n < MIN_WEEKS:
        raise ValueError(f"time split needs at least {MIN_WEEKS} distinct weeks, found {n}")
    n_train, n_val = int(n * train), int(n * val_end)
    return [(w, "train" if i < n_train else "val" if i < n_val else "test") for i, w in enumerate(weeks)]


def with_split(panel: DataFrame, weeks=None) -> DataFrame:
    """Tag panel rows with ``split`` using the week boundaries (no join needed)."""
    weeks = weeks or split_weeks(panel)
    first_val = next((w for w, s in weeks if s == "val"), None)
    first_test = next((w for w, s in weeks if s == "test"), None)
    split = F.lit("train")
    if first_test is not None:
        split = F.when(F.col("week_start") >= F.lit(first_test), F.lit("test"))
        split = split.when(F.col("week_start") >= F.lit(first_val), F.lit("val")) if first_val else split
        split = split.otherwise(F.lit("train"))
    elif first_val is not None:
        split = F.when(F.col("week_start") >= F.lit(first_val), F.lit("val")).otherwise(F.lit("train"))
    return panel.withColumn("split", split)


# --- feature selection ------------------------------------------------------------

def feature_columns(panel: DataFrame) -> tuple:
    """(numeric, categorical) model features in panel order, excluding identifiers,
    week bounds, the split, targets and outcome columns."""
    numeric, categorical = [], []
    for f in panel.schema.fields:
        name = f.name
        if name in EXCLUDED or name.startswith(EXCLUDED_PREFIXES):
            continue
        if isinstance(f.dataType, (T.NumericType, T.BooleanType)):
            numeric.append(name)
        elif isinstance(f.dataType, T.StringType):
            categorical.append(name)
    return numeric, categorical


def fill_missing_token(df: DataFrame, categorical) -> DataFrame:
    """Null, empty, ``nan`` and ``None`` (exact case) become ``__MISSING__``."""
    return df.withColumns({c: F.when(F.col(c).isNull() | F.col(c).isin(*MISSING_MARKERS), F.lit(MISSING_TOKEN))
                           .otherwise(F.col(c)) for c in categorical})


def training_medians(train: DataFrame, numeric, approximate: bool = False, accuracy: int = 10_000) -> dict:
    """Median and count of non-null training values per numeric feature.

    Exact medians interpolate the two middle values; ``approximate`` uses a
    quantile sketch with rank error about 1/accuracy, in one pass.
    Features with no training value are left out.
    """
    if not approximate:
        return {c: (float(q[0]), int(n)) for c, (q, n) in exact_quantiles(train, numeric, [0.5]).items()}
    aggs = []
    for i, c in enumerate(numeric):
        v = F.col(c).cast("double")
        aggs += [F.percentile_approx(v, 0.5, accuracy).alias(f"m{i}"), F.count(v).alias(f"n{i}")]
    row = train.agg(*aggs).first()
    return {c: (float(row[f"m{i}"]), int(row[f"n{i}"])) for i, c in enumerate(numeric) if row[f"n{i}"]}


def training_modes(train: DataFrame, categorical) -> DataFrame:
    """Most frequent non-null training value per categorical feature (smallest on ties)."""
    from carecast.operators.profile import union_all
    counts = union_all([train.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("mode"))
                        .agg(F.count(F.lit(1)).alias("rows")).withColumn("feature", F.lit(c))
                        for c in categorical])
    order = Window.partitionBy("feature").orderBy(F.col("rows").desc(), F.col("mode"))
    return (counts.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
            .select("feature", "mode", "rows"))


@dataclass
class FeatureSpec:
    """What the fitted preprocessing expects and produces."""
    numeric: list
    categorical: list
    medians: dict = field(default_factory=dict)
    levels: dict = field(default_factory=dict)

    @property
    def used_numeric(self) -> list:
        return [c for c in self.numeric if c in self.medians]

    def slot_table(self) -> list:
        """(feature, level, slot, offset) for each one-hot position."""
        rows, offset = [], len(self.used_numeric)
        for c in self.categorical:
            for slot, level in enumerate(self.levels.get(c, [])):
                rows.append((c, level, slot, offset))
            offset += len(self.levels.get(c, []))
        return rows


def _fill_sql(spec: FeatureSpec) -> str:
    parts = [f"coalesce(CAST(`{c}` AS DOUBLE), CAST('{m!r}' AS DOUBLE)) AS `{c}__f`" for c, (m, _) in spec.medians.items()]
    for c in spec.categorical:
        markers = ", ".join(f"'{x}'" for x in MISSING_MARKERS)
        parts.append(f"CASE WHEN `{c}` IS NULL OR `{c}` IN ({markers}) THEN '{MISSING_TOKEN}' "
                     f"ELSE `{c}` END AS `{c}__t`")
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__" if parts else "SELECT * FROM __THIS__"


def fit_preprocessor(train: DataFrame, numeric, categorical, approximate_medians: bool = False):
    """Fit imputation and encoding on training rows; returns (PipelineModel, FeatureSpec).

    The model adds a ``features`` vector column: median-filled numeric features
    followed by one-hot blocks of the categorical features.
    """
    spec = FeatureSpec(list(numeric), list(categorical),
                       training_medians(train, numeric, approximate_medians) if numeric else {})
    stages = [SQLTransformer(statement=_fill_sql(spec))]
    onehot_cols = []
    if categorical:
        stages.append(StringIndexer(inputCols=[f"{c}__t" for c in categorical],
                                    outputCols=[f"{c}__i" for c in categorical],
                                    stringOrderType="alphabetAsc", handleInvalid="keep"))
        # handleInvalid="keep" puts unseen levels in a last slot that dropLast removes,
        # so unseen levels encode as all zeros and every training level keeps its slot.
        stages.append(OneHotEncoder(inputCols=[f"{c}__i" for c in categorical],
                                    outputCols=[f"{c}__v" for c in categorical], dropLast=True))
        onehot_cols = [f"{c}__v" for c in categorical]
    stages.append(VectorAssembler(inputCols=[f"{c}__f" for c in spec.used_numeric] + onehot_cols,
                                  outputCol="features", handleInvalid="keep"))
    model = Pipeline(stages=stages).fit(train)
    if categorical:
        indexer = model.stages[1]
        spec.levels = {c: list(labels) for c, labels in zip(categorical, indexer.labelsArray)}
    return model, spec


def align_features(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add features the input lacks as typed nulls, so a saved model can score it."""
    have = set(df.columns)
    add = {c: F.lit(None).cast("double") for c in spec.numeric if c not in have}
    add.update({c: F.lit(None).cast("string") for c in spec.categorical if c not in have})
    return df.withColumns(add) if add else df


# --- labels, weights, prior -------------------------------------------------------

def class_counts(df: DataFrame, label) -> list:
    """[(label, rows)] in code-point order; one row per class reaches the driver."""
    lab = F.col(label).cast("string") if isinstance(label, str) else label
    return [(r[0], r[1]) for r in df.groupBy(lab.alias("label")).count().orderBy("label").collect()]


def balanced_weights(counts) -> dict:
    """Weight n / (K n_c) per class."""
    n, k = sum(c for _, c in counts), len(counts)
    return {lab: n / (k * c) for lab, c in counts}


def weight_column(label_col: str, weights: dict):
    expr = None
    for lab, w in weights.items():
        cond = F.col(label_col).cast("string") == F.lit(lab)
        expr = F.when(cond, F.lit(w)) if expr is None else expr.when(cond, F.lit(w))
    return expr.otherwise(F.lit(0.0))


def prior_table(counts) -> list:
    """[(label, probability, predicted)]: training shares; the commonest class
    (smallest label on ties) is the predicted one."""
    n = sum(c for _, c in counts)
    best = sorted(counts, key=lambda x: (-x[1], x[0]))[0][0] if counts else None
    return [(lab, c / n, lab == best) for lab, c in counts]


def training_rows(panel_with_split: DataFrame) -> DataFrame:
    return panel_with_split.where(F.col("split") == "train")


def positive_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col(TARGET) == 1)


__all__ = ["TARGET", "TYPE_TARGET", "MISSING_TOKEN", "FeatureSpec", "PipelineModel", "align_features",
           "balanced_weights", "class_counts", "feature_columns", "fill_missing_token", "fit_preprocessor",
           "positive_rows", "prior_table", "split_weeks", "training_medians", "training_modes",
           "training_rows", "weight_column", "with_split"]
