"""Claim models: logistic regression, gradient-boosted trees and
random forests for the claim stage, and their multiclass counterparts for the
claim-type stage, plus the class-prior baseline.

Every fit is a distributed job over the prepared ``features`` column;
only coefficients, trees and class lists reach the driver.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecast.operators import boosting, forest, multinomial
from carecast.operators.features import balanced_weights, class_counts, prior_table, weight_column

SEED = 42
LABEL = "_label"
WEIGHT = "_weight"


def _output_columns(estimator):
    estimator.setProbabilityCol("_prob").setRawPredictionCol("_raw").setPredictionCol("_pred")
    return estimator


def _with_weights(df: DataFrame, label_col: str, counts) -> DataFrame:
    return df.withColumn(WEIGHT, weight_column(label_col, balanced_weights(counts)))


def fit_claim_logit(train: DataFrame, label: str, max_iter: int = 2000):
    """Balanced L2 logistic regression with inverse strength 1 on the summed loss.

    Spark averages the weighted loss, so ``regParam = 1 / sum(weights)`` gives the
    same optimum as a unit-strength penalty on the summed loss; features stay
    unscaled.
    """
    counts = class_counts(train, label)
    data = _with_weights(train, label, counts).withColumn(LABEL, F.col(label).cast("double"))
    total = float(sum(c for _, c in counts))
    lr = LogisticRegression(featuresCol="features", labelCol=LABEL, weightCol=WEIGHT,
                            regParam=1.0 / total, elasticNetParam=0.0, standardization=False,
                            maxIter=max_iter, family="binomial", probabilityCol="_prob",
                            rawPredictionCol="_raw", predictionCol="_pred")
    return lr.fit(data)


def fit_type_logit(train_pos: DataFrame, label: str, labels, max_iter: int = 3000):
    """Balanced multinomial L2 logistic regression over ``labels`` (code-point order)."""
    counts = [(lab, c) for lab, c in class_counts(train_pos, label) if lab in set(labels)]
    if not counts:
        raise ValueError("no positive training rows to fit the claim-type model")
    data = _with_weights(label_index(train_pos, label, labels), label, counts)
    return _output_columns(multinomial.fit(data, LABEL, WEIGHT, len(labels), max_iter=max_iter))


def label_index(df: DataFrame, label: str, labels) -> DataFrame:
    """0-based index of ``label`` in the ordered ``labels``; null when unseen."""
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col(label).cast("string"))
    return df.withColumn(LABEL, F.when(pos > 0, (pos - 1).cast("double")))


def fit_claim_boosted(train: DataFrame, label: str, rounds: int = 400, depth: int = 6,
                      rate: float = 0.05, sample: float = 0.9, seed: int = SEED) -> boosting.Boosted:
    """Gradient-boosted trees for the claim stage (unweighted)."""
    return boosting.fit(train, label, rounds, depth, rate, sample, seed)


def fit_type_boosted(train_pos: DataFrame, label: str, labels, rounds: int = 500, depth: int = 6,
                     rate: float = 0.05, sample: float = 0.9, seed: int = SEED) -> boosting.Boosted:
    """Boosted trees over all claim types at once; needs at least two classes.

    Every training week is paired with every type, and the trees learn which pair is the true
    one. The number of fitting steps thus does not grow with the number of types. A week's
    probabilities are the softmax of its pairs' scores.
    """
    if len(labels) < 2:
        raise ValueError("boosted claim-type model needs at least two classes")
    return boosting.fit(label_index(train_pos, label, labels), LABEL, rounds, depth, rate, sample, seed, len(labels))


def fit_forest(train: DataFrame, label: str, labels, trees: int, depth: int = 10, seed: int = SEED) -> forest.Forest:
    """Random forest over ``labels`` in code-point order, with classes balanced in each tree's draw."""
    return forest.fit(label_index(train, label, labels), LABEL, len(labels), trees, depth, seed)


def claim_probability(model, df: DataFrame, out: str = "p_claim") -> DataFrame:
    """Add the positive-class probability of a binary model."""
    if isinstance(model, boosting.Boosted):
        return model.probability(df, out)
    if isinstance(model, forest.Forest):
        return model.probabilities(df, out).withColumn(out, F.col(out)[1])
    return model.transform(df).withColumn(out, vector_to_array("_prob")[1]).drop("_prob", "_raw", "_pred")


def type_probabilities(model, df: DataFrame, n_labels: int, out: str = "p_type") -> DataFrame:
    """Add the class-probability array of a multiclass model (padded to ``n_labels``)."""
    if isinstance(model, boosting.Boosted):
        return model.probability(df, out)
    if isinstance(model, forest.Forest):
        return model.probabilities(df, out)
    scored = model.transform(df).withColumn(out, vector_to_array("_prob")).drop("_prob", "_raw", "_pred")
    size = F.size(F.col(out))
    pad = F.array_repeat(F.lit(0.0), F.greatest(F.lit(n_labels) - size, F.lit(0)))
    return scored.withColumn(out, F.concat(F.col(out), pad))


def argmax_label(probs: str, labels) -> tuple:
    """(label of the first largest probability, that probability) as columns."""
    best = F.array_max(F.col(probs))
    idx = F.array_position(F.col(probs), best)
    return F.element_at(F.array(*[F.lit(x) for x in labels]), idx.cast("int")), best


def prior_claim_probability(train: DataFrame, label: str) -> float:
    counts = dict(class_counts(train, label))
    n = sum(counts.values())
    return counts.get("1", 0) / n if n else 0.0


def prior_type(train_pos: DataFrame, label: str):
    """(labels, probabilities, predicted label) of the claim-type prior."""
    table = prior_table(class_counts(train_pos, label))
    labels = [t[0] for t in table]
    return labels, [t[1] for t in table], next(t[0] for t in table if t[2])
