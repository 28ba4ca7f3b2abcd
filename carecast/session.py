"""SparkSession construction with the settings the library relies on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC wall clock (timestamps are zone-less), adaptive
# execution for skewed joins and partition coalescing, no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app_name: str = "carecast",
                shuffle_partitions: int | None = None, extra_conf: dict | None = None) -> SparkSession:
    """Return a session configured for the library.

    On a cluster pass ``master=None`` and let the launcher decide; locally pass
    ``"local[*]"``.  ``shuffle_partitions`` should be sized so that one shuffle
    partition holds roughly 128-256 MB at the target scale.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone",):
        spark.conf.set(key, conf[key])
    return spark


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared checkpoint folder named by the cluster in ``spark.checkpoint.dir``.

    When the setting is absent, ``fallback`` is used, or in local mode a fresh temporary
    folder; on a cluster without either this fails.
    """
    sc = spark.sparkContext
    registered = sc.getCheckpointDir()
    if registered:
        return registered
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        sc.setCheckpointDir(named)
        return sc.getCheckpointDir() or named
    if not fallback and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    base = fallback or tempfile.mkdtemp(prefix="carecast-ckpt-")
    os.makedirs(base, exist_ok=True)
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir() or base


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the session's shared checkpoint folder and reread.

    Unlike ``checkpoint()`` this computes the rows only once, and later steps read just
    the columns they need.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df):
    """Materialise ``df`` in the session's checkpoint folder, cutting its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
