"""Helpers shared by the incremental jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carecast.sources.tables import path_exists

__all__ = ["path_exists", "read_keyed", "replace_partitions", "write_keyed_batch"]


def replace_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Overwrite only the partitions of ``path`` present in ``df`` (by ``columns``)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*columns).parquet(path))


def write_keyed_batch(df: DataFrame, root: str, key: str, batch_id: int) -> None:
    """Store one batch partitioned by ``key`` and the batch id.

    Later reads that join on ``key`` prune to the touched partitions, and re-running
    the batch replaces exactly the partitions it wrote before."""
    from pyspark.sql import functions as F

    replace_partitions(df.withColumn("batch_id", F.lit(int(batch_id))), root, key, "batch_id")


def read_keyed(like: DataFrame, root: str) -> DataFrame:
    """All stored batches, with the columns of ``like`` (a batch with its key) and ``batch_id``.

    The schema is declared, so a store whose batches were all empty reads as no rows."""
    from pyspark.sql import types as T

    schema = T.StructType([*like.schema.fields, T.StructField("batch_id", T.IntegerType())])
    return like.sparkSession.read.schema(schema).parquet(root)
