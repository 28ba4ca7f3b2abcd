"""Incident enrichment (injuries, hospital links) and weekly claim summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecast.functions.calendar import week_end, week_start
from carecast.functions.text import clean_label

LOOKAHEAD = "INTERVAL 7 DAYS"


def valid_incidents(incidents: DataFrame) -> DataFrame:
    """Incident rows that can become claims: id, resident and time present."""
    return incidents.where(F.col("incident_id").isNotNull() & F.col("resident_id").isNotNull()
                           & F.col("occurred_at").isNotNull())


def incident_status(incidents: DataFrame) -> DataFrame:
    """Each incident row with the first reason it cannot become a claim (or null)."""
    reason = (F.when(F.col("incident_id").isNull(), F.lit("missing_id"))
              .when(F.col("resident_id").isNull(), F.lit("missing_resident"))
              .when(F.col("occurred_at").isNull(), F.lit("missing_time")))
    return incidents.withColumn("reason", reason)


def injury_counts(incidents: DataFrame, injuries: DataFrame) -> DataFrame:
    """Distinct injuries per distinct incident id; 0 when none are recorded.

    Injuries are reduced to one count per incident before the join, so the join
    input is one row per incident on both sides.
    """
    per_incident = (injuries.where(F.col("incident_id").isNotNull())
                    .groupBy("incident_id")
                    .agg(F.countDistinct("injury_id").alias("injury_count")))
    ids = incidents.where(F.col("incident_id").isNotNull()).select("incident_id").distinct()
    return (ids.join(per_incident, "incident_id", "left")
            .select("incident_id", F.coalesce("injury_count", F.lit(0)).cast("long").alias("injury_count")))


def interval_links(incidents: DataFrame, events: DataFrame, event_id: str,
                   count_name: str, first_name: str) -> DataFrame:
    """Per incident id, the distinct hospital events of the same resident that are
    under way at the incident time or start within seven days after it.

    Facilities must agree unless either is null.  The join is an equi-join on the
    resident with a range residual; repeated incident and event rows are removed
    first so that each (incident, event) pair is tested once.  Adaptive execution
    splits a resident that dominates either side.
    """
    inc = (valid_incidents(incidents)
           .select("incident_id", "resident_id", F.col("facility_id").alias("inc_facility"),
                   F.col("occurred_at").alias("t"))
           .distinct())
    ev = (events.where(F.col("resident_id").isNotNull() & F.col("effective_date").isNotNull())
          .select(F.col(event_id).alias("event_id"), "resident_id",
                  F.col("facility_id").alias("ev_facility"),
                  F.col("effective_date").alias("ev_start"), F.col("ineffective_date").alias("ev_end"))
          .distinct())
    t, s, e = F.col("t"), F.col("ev_start"), F.col("ev_end")
    same_place = (F.col("inc_facility").isNull() | F.col("ev_facility").isNull()
                  | (F.col("inc_facility") == F.col("ev_facility")))
    in_time = (((s <= t) & (e.isNull() | (e >= t)))
               | ((s >= t) & (s <= t + F.expr(LOOKAHEAD))))
    pairs = inc.join(ev, (inc["resident_id"] == ev["resident_id"]) & same_place & in_time, "inner")
    return (pairs.groupBy("incident_id")
            .agg(F.countDistinct("event_id").alias(count_name), F.min("ev_start").alias(first_name)))


def enrich_incidents(incidents: DataFrame, injuries: DataFrame, admissions: DataFrame,
                     transfers: DataFrame) -> DataFrame:
    """Every usable incident row with its cleaned type, week, injury count and
    hospital links; each incident is a claim."""
    base = valid_incidents(incidents)
    inj = (injuries.where(F.col("incident_id").isNotNull()).groupBy("incident_id")
           .agg(F.countDistinct("injury_id").alias("injury_count")))
    adm = interval_links(base, admissions, "admission_id", "admission_count", "first_admission_at")
    trf = interval_links(base, transfers, "transfer_id", "transfer_count", "first_transfer_at")
    joined = (base.join(inj, "incident_id", "left")
              .join(adm, "incident_id", "left")
              .join(trf, "incident_id", "left"))
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("long")
              for c in ("injury_count", "admission_count", "transfer_count")}
    return (joined.select(
        "incident_id", "resident_id", "facility_id",
        F.col("occurred_at").alias("incident_at"),
        clean_label("incident_type").alias("incident_type"),
        counts["injury_count"].alias("injury_count"),
        counts["admission_count"].alias("admission_count"),
        counts["transfer_count"].alias("transfer_count"),
        "first_admission_at", "first_transfer_at",
        (counts["injury_count"] > 0).cast("tinyint").alias("had_injury"),
        (counts["admission_count"] > 0).cast("tinyint").alias("had_admission"),
        (counts["transfer_count"] > 0).cast("tinyint").alias("had_transfer"),
        F.lit(1).cast("tinyint").alias("is_claim"),
        week_start("occurred_at").alias("week_start"))
        .withColumn("week_end", week_end("week_start")))


def weekly_claims(enriched: DataFrame) -> DataFrame:
    """Per resident and week: distinct incidents, sorted type list, commonest type
    (smallest on ties), outcome sums and flags."""
    listed = F.when(F.lower(F.col("incident_type")) != "nan", F.col("incident_type"))
    type_list = F.array_join(F.array_sort(F.collect_set(listed)), "|")
    return (enriched.groupBy("resident_id", "week_start")
            .agg(F.countDistinct("incident_id").alias("claim_count"),
                 type_list.alias("_types"),
                 F.mode("incident_type", deterministic=True).alias("incident_type_primary"),
                 F.sum("injury_count").cast("long").alias("injury_count_sum"),
                 F.sum("admission_count").cast("long").alias("admission_count_sum"),
                 F.sum("transfer_count").cast("long").alias("transfer_count_sum"),
                 F.max("had_injury").cast("tinyint").alias("had_injury_week"),
                 F.max("had_admission").cast("tinyint").alias("had_admission_week"),
                 F.max("had_transfer").cast("tinyint").alias("had_transfer_week"))
            .select("resident_id", "week_start", week_end("week_start").alias("week_end"),
                    "claim_count",
                    F.when(F.col("_types") == "", F.lit("Unknown")).otherwise(F.col("_types"))
                    .alias("incident_type_list"),
                    "incident_type_primary", "injury_count_sum", "admission_count_sum",
                    "transfer_count_sum", "had_injury_week", "had_admission_week",
                    "had_transfer_week", F.lit(1).cast("tinyint").alias("is_claim_week")))


def weekly_primary_types(incidents: DataFrame) -> DataFrame:
    """The commonest cleaned type of each resident's incidents per week (smallest on ties)."""
    typed = valid_incidents(incidents).select("resident_id", week_start("occurred_at").alias("week_start"),
                                              clean_label("incident_type").alias("incident_type"))
    return (typed.groupBy("resident_id", "week_start")
            .agg(F.mode("incident_type", deterministic=True).alias("incident_type_primary")))


def unexplained_events(events: DataFrame, incidents: DataFrame, days: int = 7) -> DataFrame:
    """Hospital events that no incident of the resident explains, with the latest earlier incident.

    ``events`` has ``source``, ``event_id``, ``resident_id``, ``facility_id`` and ``effective_date``, all
    but the facility set. An incident explains what starts up to ``days`` days after it, if the
    facilities agree or one is unknown. Events and incidents are put in one order of time per
    resident, so each event looks back once however many incidents there are.
    """
    reports = (incidents.where(F.col("resident_id").isNotNull() & F.col("occurred_at").isNotNull())
               .select("resident_id", "facility_id", F.col("occurred_at").alias("at"), F.col("occurred_at").alias("reported"))
               .distinct())
    both = events.withColumn("at", F.col("effective_date")).unionByName(reports, allowMissingColumns=True)
    # an incident at the very time of the event comes first
    order = [F.col("at"), F.col("source").isNotNull()]
    so_far = (Window.unboundedPreceding, Window.currentRow)
    anywhere = Window.partitionBy("resident_id").orderBy(*order).rowsBetween(*so_far)
    here = Window.partitionBy("resident_id", "facility_id").orderBy(*order).rowsBetween(*so_far)
    seen = both.withColumns({
        "last_incident_at": F.max("reported").over(anywhere),
        "_unplaced": F.max(F.when(F.col("facility_id").isNull(), F.col("reported"))).over(anywhere),
        "_here": F.max("reported").over(here)})
    matching = F.when(F.col("facility_id").isNull(), F.col("last_incident_at")).otherwise(F.greatest("_unplaced", "_here"))
    explained = F.coalesce(matching >= F.col("effective_date") - F.expr(f"INTERVAL {int(days)} DAYS"), F.lit(False))
    return seen.where(F.col("source").isNotNull() & ~explained).select(*events.columns, "last_incident_at")
