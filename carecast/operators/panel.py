"""Resident-week panel: join weekly features to the spine and attach next-week targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NO_CLAIM = "NoClaim"
TARGET = "target_claim_next_week"
TYPE_TARGET = "target_claim_type_next_week"
SPINE_COLUMNS = ("resident_id", "facility_id", "week_start", "week_end", "resident_age")


def assemble_panel(spine: DataFrame, weekly_vitals: DataFrame, weekly_claims: DataFrame) -> DataFrame:
    """Left-join weekly vitals and the claim count and commonest type to the spine.

    Events outside stay weeks vanish; claim-free weeks get ``claim_count`` 0 and
    ``incident_type_primary`` NoClaim.  Vitals are not carried forward.
    """
    claims = weekly_claims.select("resident_id", "week_start", "claim_count", "incident_type_primary")
    joined = (spine.join(weekly_vitals, ["resident_id", "week_start"], "left")
              .join(claims, ["resident_id", "week_start"], "left"))
    spine_cols = [c for c in spine.columns]
    vital_cols = [c for c in weekly_vitals.columns if c not in ("resident_id", "week_start")]
    ordered = joined.select(*spine_cols, *vital_cols, "claim_count", "incident_type_primary")
    return ordered.fillna({"claim_count": 0, "incident_type_primary": NO_CLAIM})


def next_week_targets(panel: DataFrame, keep_unlabelled: bool = False, strict: bool = False) -> DataFrame:
    """Targets from the resident's next row (ordered by week, then facility with
    nulls first): whether it has a claim, and its commonest claim type.

    Every row in the resident's latest week is then dropped, because its next
    week is not known yet, unless ``keep_unlabelled``.  With ``strict`` only a next row
    exactly seven days later counts; a week before a gap between stays, or repeated by an
    overlapping stay's row, then has no claim.  The window is partitioned
    by resident, so one resident's rows (at most one per stay and week) stay in
    one task.
    """
    by_resident = Window.partitionBy("resident_id")
    ordered = by_resident.orderBy(F.col("week_start"), F.col("facility_id").asc_nulls_first())
    nxt_count = F.lead("claim_count").over(ordered)
    nxt_type = F.lead("incident_type_primary").over(ordered)
    if strict:
        follows = F.lead("week_start").over(ordered) == F.date_add("week_start", 7)
        nxt_count, nxt_type = F.when(follows, nxt_count), F.when(follows, nxt_type)
    out = (panel
           .withColumn(TARGET, F.coalesce((nxt_count > 0).cast("tinyint"), F.lit(0).cast("tinyint")))
           .withColumn(TYPE_TARGET, F.coalesce(nxt_type, F.lit(NO_CLAIM)))
           .withColumn("_latest", F.max("week_start").over(by_resident)))
    if not keep_unlabelled:
        out = out.where(F.col("week_start") < F.col("_latest"))
    return out.drop("_latest")


def latest_weeks(panel: DataFrame) -> DataFrame:
    """Rows in each resident's newest week (whose target is not known yet)."""
    by_resident = Window.partitionBy("resident_id")
    return (panel.withColumn("_latest", F.max("week_start").over(by_resident))
            .where(F.col("week_start") == F.col("_latest")).drop("_latest"))


def calendar_week_targets(spine: DataFrame, weekly_types: DataFrame) -> DataFrame:
    """Targets of each resident's weeks from the calendar week right after, at any facility.

    A week gets a row only if the resident is in care in the next one too, so gaps between
    stays label nothing, and repeated or overlapping stays count once.
    """
    weeks = spine.select("resident_id", "week_start").distinct()
    follows = F.lead("week_start").over(Window.partitionBy("resident_id").orderBy("week_start"))
    known = weeks.withColumn("_next", follows).where(F.col("_next") == F.date_add("week_start", 7))
    after = weekly_types.select("resident_id", F.col("week_start").alias("_next"), "incident_type_primary")
    return known.join(after, ["resident_id", "_next"], "left").select(
        "resident_id", "week_start", F.col("incident_type_primary").isNotNull().cast("tinyint").alias(TARGET),
        F.coalesce("incident_type_primary", F.lit(NO_CLAIM)).alias(TYPE_TARGET))
