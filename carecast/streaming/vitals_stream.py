"""Weekly vital-sign summaries kept current from a stream of vitals rows.

Per micro-batch, rows are reduced to additive partial sums per resident, week,
measurement time and vital type, stored under the batch id.  The weeks the batch
touched are then recomputed from all partials of those weeks: per-time means,
then weekly means and sample deviations, stored in long form
(resident, week, series, mean, std) partitioned by week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecast.functions.calendar import week_start
from carecast.operators.vitals import DIASTOLIC, column_stems, usable_vitals
from carecast.sources.tables import TABLE_SPECS, resolve_columns
from carecast.streaming.common import path_exists, replace_partitions, write_keyed_batch

TIME_KEYS = ["resident_id", "week_start", "measured_at"]
# Declared, because a store whose batches held no usable row has no file to take a schema from.
PARTIALS = ("resident_id string, measured_at timestamp_ntz, vital_type string, value_sum double, value_cnt long, "
            "dys_sum double, dys_cnt long, week_start date, batch_id int")
WEEKLY = "resident_id string, series string, mean double, std double, week_start date"


def vitals_partials(batch: DataFrame) -> DataFrame:
    """Additive sums of a batch of canonical vitals rows per resident, week, time and type."""
    usable = usable_vitals(batch).withColumn("week_start", week_start("measured_at"))
    return usable.groupBy(*TIME_KEYS, "vital_type").agg(
        F.sum("num").alias("value_sum"), F.count("num").alias("value_cnt"),
        F.sum(DIASTOLIC).alias("dys_sum"), F.count(DIASTOLIC).alias("dys_cnt"))


def weekly_long(partials: DataFrame) -> DataFrame:
    """Weekly mean and sample deviation per vital type (over per-time means) and the
    weekly diastolic mean, in long form, from additive partials."""
    per_type = partials.groupBy(*TIME_KEYS, "vital_type").agg(
        F.sum("value_sum").alias("s"), F.sum("value_cnt").alias("n"),
        F.sum("dys_sum").alias("ds"), F.sum("dys_cnt").alias("dn"))
    per_time = per_type.groupBy(*TIME_KEYS).agg(
        F.sum("n").alias("n"), (F.sum("ds") / F.sum("dn")).alias("dys"))
    kept = per_time.where(F.col("n") > 0)
    type_means = per_type.where(F.col("n") > 0).withColumn("m", F.col("s") / F.col("n"))
    by_type = (type_means.groupBy("resident_id", "week_start", F.col("vital_type").alias("series"))
               .agg(F.avg("m").alias("mean"), F.stddev_samp("m").alias("std")))
    dys = (kept.groupBy("resident_id", "week_start")
           .agg(F.avg("dys").alias("mean"))
           .select("resident_id", "week_start", F.lit(DIASTOLIC).alias("series"), "mean",
                   F.lit(None).cast("double").alias("std")))
    return by_type.unionByName(dys)


def weekly_wide(long: DataFrame, types=None) -> DataFrame:
    """Pivot the long weekly table to ``{type}_mean``, ``{type}_std`` and
    ``dystolic_value_mean`` columns (types discovered when not given)."""
    if types is None:
        types = [r[0] for r in long.where(F.col("series") != DIASTOLIC).select("series").distinct().collect()]
    aggs = []
    for t, stem in column_stems(types).items():
        hit = F.col("series") == t
        aggs += [F.max(F.when(hit, F.col("mean"))).alias(f"{stem}_mean"),
                 F.max(F.when(hit, F.col("std"))).alias(f"{stem}_std")]
    aggs.append(F.max(F.when(F.col("series") == DIASTOLIC, F.col("mean"))).alias(f"{DIASTOLIC}_mean"))
    return long.groupBy("resident_id", "week_start").agg(*aggs)


class WeeklyVitalsStore:
    """Stored weekly vitals under ``root``: ``partials/`` by week and batch, ``weekly/`` by week."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.partials_path = f"{self.root}/partials"
        self.weekly_path = f"{self.root}/weekly"

    def apply(self, raw_batch: DataFrame, batch_id: int) -> None:
        """Fold one batch of raw vitals rows in; safe to repeat for the same id."""
        batch = resolve_columns(raw_batch, TABLE_SPECS["vitals"], "vitals")
        write_keyed_batch(vitals_partials(batch), self.partials_path, "week_start", batch_id)
        partials = self.spark.read.schema(PARTIALS).parquet(self.partials_path)
        touched = partials.where(F.col("batch_id") == batch_id).select("week_start").distinct()
        affected = partials.join(touched, "week_start", "left_semi").drop("batch_id")
        replace_partitions(weekly_long(affected), self.weekly_path, "week_start")

    def result(self) -> DataFrame:
        if not path_exists(self.spark, self.weekly_path):
            raise FileNotFoundError(f"no weekly vitals stored under {self.root}")
        return weekly_wide(self.spark.read.schema(WEEKLY).parquet(self.weekly_path))


def run_vitals_stream(spark: SparkSession, landing_dir: str, root: str, schema,
                      files_per_batch: int = 1) -> WeeklyVitalsStore:
    """Process every vitals file that has landed in ``landing_dir`` (Parquet, in
    arrival order) and stop; progress is checkpointed under ``root`` so the next
    call resumes after the last committed micro-batch."""
    store = WeeklyVitalsStore(spark, root)
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))
    query = (stream.writeStream.foreachBatch(lambda df, batch_id: store.apply(df, batch_id))
             .option("checkpointLocation", f"{store.root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store
