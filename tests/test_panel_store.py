"""Merging arrivals into the stored panel. The late reading is made up for the test."""

import datetime as dt
import os

from pyspark.sql import functions as F

from carecast.plans.panel import panel_frame
from carecast.sources.tables import read_table
from carecast.streaming.panel_upsert import PanelStore
from tests.compare import rows_of


def written(root):
    return {folder: sorted(files) for folder, _, files in os.walk(f"{root}/panel") if "week_start=" in folder}


def test_a_reading_of_one_resident_changes_one_week(spark, small_dir, tmp_path):
    vitals, incidents = (read_table(spark, small_dir, n) for n in ("vitals", "incidents"))
    store = PanelStore(spark, str(tmp_path), small_dir)
    store.apply_batch(0, vitals, incidents)
    panel = panel_frame(spark, small_dir)
    assert rows_of([r.asDict() for r in store.result().collect()], panel.columns) == \
        rows_of([r.asDict() for r in panel.collect()], panel.columns)

    row, before = panel.orderBy("resident_id", "week_start").first(), written(tmp_path)
    at = dt.datetime.combine(row.week_start, dt.time(9)) + dt.timedelta(days=2)
    late = vitals.limit(1).withColumns({"resident_id": F.lit(row.resident_id), "vital_type": F.lit("pulse"),
                                        "value": F.lit("61"), "measured_at": F.lit(at).cast("timestamp_ntz")})
    store.apply_batch(1, late, incidents.limit(0))
    after = written(tmp_path)
    assert {f.rsplit("=", 1)[1] for f in after if after[f] != before.get(f)} == {str(row.week_start)}
    same = store.result().where(~((F.col("resident_id") == row.resident_id) & (F.col("week_start") == row.week_start)))
    assert same.exceptAll(panel).isEmpty() and store.result().count() == panel.count()
    assert store.apply_batch(1, late, incidents.limit(0)) is False
