"""The model-ready matrix as a plain array column: gaps filled, categories one-hot encoded."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecast.functions.text import quoted
from carecast.operators.features import training_medians, training_modes


@dataclass
class MatrixSpec:
    """Fills and levels learned from training rows: medians, commonest values, levels in code-point order."""
    medians: dict[str, float]
    modes: dict[str, str]
    levels: dict[str, list[str]]

    def positions(self) -> list[tuple]:
        """(position, feature, level) of the array; numeric features have no level."""
        names = [(c, None) for c in self.medians]
        names += [(c, level) for c, levels in self.levels.items() for level in levels]
        return [(i, *name) for i, name in enumerate(names)]

    def features(self) -> Column:
        """The array: numeric features, then a slot per level that is 1 for the row's value.

        A gap takes the training rows' median or commonest value. A value that training
        rows lack gives zeros in all slots of its feature.
        """
        numeric = F.array(*[F.coalesce(F.col(quoted(c)).cast("double"), F.lit(m)) for c, m in self.medians.items()])
        slots = []
        for c, levels in self.levels.items():
            value = F.coalesce(F.col(quoted(c)), F.lit(self.modes[c]))
            slots += [F.when(value == F.lit(level), 1.0).otherwise(0.0) for level in levels]
        return F.concat(numeric.cast("array<double>"), F.array(*slots).cast("array<double>"))


def fit_matrix(train: DataFrame, numeric, categorical) -> MatrixSpec:
    """Medians, modes and levels of the training rows; features without a training value are left out.

    Only the levels reach the driver. Texts are compared exactly, and an empty text is a value.
    """
    medians = {c: m for c, (m, _) in training_medians(train, numeric).items()}
    modes = {r["feature"]: r["mode"] for r in training_modes(train, categorical).collect()} if categorical else {}
    levels = {c: [r[0] for r in train.select(quoted(c)).where(F.col(quoted(c)).isNotNull()).distinct().orderBy(quoted(c)).collect()]
              for c in categorical if c in modes}
    return MatrixSpec({c: medians[c] for c in numeric if c in medians}, modes, levels)
