"""Helpers shared by the corpus operators: reading, materialising, choosing labelled rows."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecast.session import stored

__all__ = ["WordCache", "held_out", "learning_sample", "read_table", "slices", "stored"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(id_col: Column) -> Column:
    """Whether a row belongs to the fifth of all ids that no model learns from."""
    return F.coalesce(F.crc32(id_col.cast("string")) % 5 == 0, F.lit(False))


def learning_sample(docs: DataFrame, labels: DataFrame, label_cols: list[str], rows: int,
                    per_label: bool = False) -> DataFrame:
    """Text, id and labels of at most ``rows`` labelled documents outside the held-out fifth.

    With ``per_label`` that many are taken for each combination of labels, so rare ones are learned too.

    The documents are those whose hashed ids are smallest, so the choice does not depend
    on how the tables are laid out. Rows with a null id or label are left out; of several
    rows with one id the smallest text and the smallest labels count.
    """
    usable = F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))
    for c in label_cols:
        usable &= F.col(c).isNotNull()
    labelled = labels.where(usable).groupBy("doc_id").agg(*[F.min(c).alias(c) for c in label_cols])
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    if per_label:
        # hashes are spread evenly: about twice the wanted rows pass, so no large group is sorted whole
        sizes = labelled.groupBy(*label_cols).agg(F.count(F.lit(1)).alias("size"))
        place = (order[0] / F.lit(2.0 ** 64) + 0.5) * F.col("size")
        rank = F.row_number().over(Window.partitionBy(*label_cols).orderBy(*order))
        chosen = (labelled.join(F.broadcast(sizes), label_cols).where(place <= 2 * rows + 50)
                  .select("doc_id", *label_cols, rank.alias("rank")).where(F.col("rank") <= rows).drop("rank"))
    else:
        chosen = labelled.orderBy(*order).limit(rows)
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id", *label_cols).agg(F.min("text").alias("text")))


def slices(batches: Iterator[pd.Series], rows: int = 256) -> Iterator[pd.Series]:
    """The batches in short pieces, so that a task holds results of a few long texts at a time."""
    for batch in batches:
        for i in range(0, len(batch), rows):
            yield batch.iloc[i:i + rows]


class WordCache(dict):
    """Remembers ``compute(word)`` for the words one task meets; emptied beyond ``limit`` entries."""

    def __init__(self, compute, limit: int = 300_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word):
        value = self[word] = self.compute(word)
        return value

    def trim(self):
        if len(self) > self.limit:
            self.clear()
