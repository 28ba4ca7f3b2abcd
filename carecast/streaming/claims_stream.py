"""Weekly claim summaries kept current from a stream of incident reports.

Reports are stored per micro-batch (raw canonical rows under the batch id).  A
batch touches the weeks of its own rows and of every stored row sharing one of
its incident ids (an incident's hospital links are taken over all its rows).
Those weeks are recomputed exactly from all stored reports, with injuries and
hospital events read whole, and replaced in the weekly table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecast.functions.calendar import week_start
from carecast.operators.claims import enrich_incidents, valid_incidents, weekly_claims
from carecast.sources.tables import TABLE_SPECS, load_table, resolve_columns
from carecast.streaming.common import path_exists, read_keyed, replace_partitions, write_keyed_batch


class WeeklyClaimsStore:
    """Stored weekly claims under ``root``: ``reports/`` by week and batch, ``weekly/`` by week."""

    def __init__(self, spark: SparkSession, root: str, static_dir: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.static_dir = static_dir
        self.reports_path = f"{self.root}/reports"
        self.weekly_path = f"{self.root}/weekly"

    def _static(self):
        return tuple(load_table(self.spark, self.static_dir, n)
                     for n in ("injuries", "hospital_admissions", "hospital_transfers"))

    def apply(self, raw_batch: DataFrame, batch_id: int) -> None:
        """Fold one batch of raw incident reports in; safe to repeat for the same id."""
        batch = valid_incidents(resolve_columns(raw_batch, TABLE_SPECS["incidents"], "incidents"))
        batch = batch.withColumn("week_start", week_start("occurred_at"))
        write_keyed_batch(batch, self.reports_path, "week_start", batch_id)
        reports = read_keyed(batch, self.reports_path)
        new_ids = reports.where(F.col("batch_id") == batch_id).select("incident_id").distinct()
        # weeks of every stored report sharing an id with this batch
        weeks = reports.join(new_ids, "incident_id", "left_semi").select("week_start").distinct()
        # a semi-join on the partition column: only those weeks are read
        in_weeks = reports.join(weeks, "week_start", "left_semi")
        related = reports.join(in_weeks.select("incident_id").distinct(), "incident_id", "left_semi") \
            .drop("batch_id", "week_start")
        enriched = enrich_incidents(related, *self._static())
        updated = weekly_claims(enriched.join(weeks, "week_start", "left_semi"))
        replace_partitions(updated, self.weekly_path, "week_start")

    def result(self) -> DataFrame:
        if not path_exists(self.spark, self.weekly_path):
            raise FileNotFoundError(f"no weekly claims stored under {self.root}")
        stored = self.spark.read.parquet(self.weekly_path)
        cols = ["resident_id", "week_start", "week_end", "claim_count", "incident_type_list",
                "incident_type_primary", "injury_count_sum", "admission_count_sum", "transfer_count_sum",
                "had_injury_week", "had_admission_week", "had_transfer_week", "is_claim_week"]
        return stored.select(*cols)


def run_claims_stream(spark: SparkSession, landing_dir: str, root: str, static_dir: str, schema,
                      files_per_batch: int = 1) -> WeeklyClaimsStore:
    """Process every incidents file landed in ``landing_dir`` and stop; the
    checkpoint under ``root`` makes the next call resume after the last batch."""
    store = WeeklyClaimsStore(spark, root, static_dir)
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))
    query = (stream.writeStream.foreachBatch(lambda df, batch_id: store.apply(df, batch_id))
             .option("checkpointLocation", f"{store.root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store
