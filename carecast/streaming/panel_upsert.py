"""Incremental maintenance of the stored labelled panel.

Vitals and incident reports arrive in batches and are kept by week and batch. A panel row
depends on the resident's vitals of its week and on their incidents in the week of the next
row, and enrolments alone decide which row is next. So a batch changes only the rows whose
vitals week or next week it touches: those are computed anew from the stored records of
their residents and weeks, and merged into the week partitions that hold them.

The merged partitions are written aside before they replace the old ones, and a commit
marker per batch follows. A restarted job skips committed batches and finishes one that
stopped half way; applying a batch twice changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecast.functions.calendar import week_start
from carecast.operators.claims import valid_incidents, weekly_primary_types
from carecast.operators.panel import NO_CLAIM, TARGET, TYPE_TARGET
from carecast.operators.stays import WINDOW_END, WINDOW_START, stay_windows, week_spine
from carecast.operators.vitals import DIASTOLIC, discover_vital_types, order_vital_types, weekly_vitals
from carecast.session import stored
from carecast.sources.tables import TABLE_SPECS, load_table, resolve_columns, write_table
from carecast.streaming.common import path_exists, read_keyed, replace_partitions, write_keyed_batch

KEYS = ["resident_id", "week_start"]


class PanelStore:
    """A stored panel under ``root`` kept equal to a full build over all batches.

    Enrolments are read from ``static_dir`` and must stay the same for the life of a store.
    """

    def __init__(self, spark: SparkSession, root: str, static_dir: str, start: dt.date = WINDOW_START,
                 end: dt.date = WINDOW_END):
        self.spark, self.root, self.static_dir = spark, root.rstrip("/"), static_dir
        self.start, self.end = start, end
        self.vitals_path = f"{self.root}/vitals"
        self.incidents_path = f"{self.root}/incidents"
        self.panel_path = f"{self.root}/panel"
        self.merged_path = f"{self.root}/merged"
        self.commits_path = f"{self.root}/commits"

    def committed(self, batch_id: int) -> bool:
        return path_exists(self.spark, f"{self.commits_path}/batch_id={int(batch_id)}/_SUCCESS")

    def _spine(self) -> DataFrame:
        """Spine rows that get a label, each with the week of the resident's next row."""
        spine = week_spine(stay_windows(load_table(self.spark, self.static_dir, "residents")), self.start, self.end)
        mine = Window.partitionBy("resident_id")
        order = mine.orderBy(F.col("week_start"), F.col("facility_id").asc_nulls_first())
        return (spine.withColumns({"next_week": F.lead("week_start").over(order), "_latest": F.max("week_start").over(mine)})
                .where(F.col("week_start") < F.col("_latest")).drop("_latest"))

    def _add_records(self, batch_id: int, raw: DataFrame, table: str, at: str, path: str) -> DataFrame:
        """Store a batch's rows by week; returns all stored rows."""
        rows = resolve_columns(raw, TABLE_SPECS[table], table).withColumn("week_start", week_start(at))
        rows = rows.where(F.col("resident_id").isNotNull() & F.col("week_start").between(F.lit(self.start), F.lit(self.end)))
        write_keyed_batch(rows, path, "week_start", batch_id)
        return read_keyed(rows, path)

    def _merged(self, batch_id: int, vitals: DataFrame, incidents: DataFrame) -> DataFrame:
        """The week partitions that a batch changes, with its changes merged in."""
        spine, started = self._spine(), path_exists(self.spark, self.panel_path)
        if started:
            read, reported = (r.where(F.col("batch_id") == batch_id).select(*KEYS).distinct() for r in (vitals, incidents))
            before = reported.withColumnRenamed("week_start", "next_week")
            changed = spine.join(read, KEYS, "left_semi").select(*KEYS).union(
                spine.join(before, ["resident_id", "next_week"], "left_semi").select(*KEYS))
        else:
            changed = spine.select(*KEYS)
        changed = stored(changed.distinct(), "changed-weeks")
        # week partitions without a changed row are not read
        own_vitals = vitals.join(changed, KEYS, "left_semi").drop("week_start", "batch_id")
        rows = spine.join(changed, KEYS, "left_semi")
        follows = rows.select("resident_id", F.col("next_week").alias("week_start")).distinct()
        types = weekly_primary_types(valid_incidents(incidents.join(follows, KEYS, "left_semi")).drop("week_start"))
        new = (rows.join(weekly_vitals(own_vitals, discover_vital_types(own_vitals)), KEYS, "left")
               .join(types.withColumnRenamed("week_start", "next_week"), ["resident_id", "next_week"], "left")
               .withColumns({TARGET: F.col("incident_type_primary").isNotNull().cast("tinyint"),
                             TYPE_TARGET: F.coalesce("incident_type_primary", F.lit(NO_CLAIM))})
               .drop("next_week", "incident_type_primary"))
        if not started:
            return new
        panel = self.spark.read.option("mergeSchema", "true").parquet(self.panel_path)
        others = panel.join(changed.select("week_start").distinct(), "week_start", "left_semi").join(changed, KEYS, "left_anti")
        return others.unionByName(new, allowMissingColumns=True)

    def apply_batch(self, batch_id: int, vitals: DataFrame, incidents: DataFrame, force: bool = False) -> bool:
        """Merge one batch of raw vitals and incident rows; returns False when the
        batch was already committed (``force`` re-applies it, which is harmless)."""
        if self.committed(batch_id) and not force:
            return False
        ready = f"{self.merged_path}/batch_id={int(batch_id)}"
        if force or not path_exists(self.spark, f"{ready}/_SUCCESS"):
            all_vitals = self._add_records(batch_id, vitals, "vitals", "measured_at", self.vitals_path)
            all_incidents = self._add_records(batch_id, incidents, "incidents", "occurred_at", self.incidents_path)
            write_table(self._merged(batch_id, all_vitals, all_incidents), ready)
        replace_partitions(self.spark.read.parquet(ready), self.panel_path, "week_start")
        self.spark.createDataFrame([(int(batch_id),)], "batch_id int").write.mode("overwrite") \
            .parquet(f"{self.commits_path}/batch_id={int(batch_id)}")
        return True

    def result(self) -> DataFrame:
        """The stored panel in panel column order (types never seen are absent)."""
        panel = self.spark.read.option("mergeSchema", "true").parquet(self.panel_path)
        types = order_vital_types([c[:-5] for c in panel.columns
                                   if c.endswith("_mean") and c != f"{DIASTOLIC}_mean"])
        vital_cols = [f"{t}_{s}" for t in types for s in ("mean", "std")] + [f"{DIASTOLIC}_mean"]
        head = ["resident_id", "facility_id", "week_start", "week_end", "resident_age"]
        return panel.select(*head, *vital_cols, TARGET, TYPE_TARGET)
