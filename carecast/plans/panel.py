"""Feature-store jobs: stays, spine, weekly vitals, enriched incidents, weekly
claims and the labelled resident-week panel, plus entry-data checks.

Each job takes the SparkSession and the folder holding the source tables and
returns a DataFrame; ``build_weekly_panel_job`` also writes the panel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecast.functions.calendar import week_start as week_of
from carecast.functions.text import clean_label
from carecast.operators import claims as claim_ops
from carecast.operators import panel as panel_ops
from carecast.operators import stays as stay_ops
from carecast.operators import vitals as vital_ops
from carecast.plans import sqlparts as q
from carecast.sources.tables import load_table, write_table

PANEL_TABLES = ("residents", "vitals", "incidents", "injuries", "hospital_admissions",
                "hospital_transfers")


# --- entry checks -----------------------------------------------------------------

def validate_vitals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vitals rows the weekly features cannot use, with the first failing reason."""
    status = vital_ops.vital_value_status(load_table(spark, source_dir, "vitals"))
    return status.where(F.col("reason").isNotNull()).select("vital_id", "resident_id", "measured_at", "reason")


def validate_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incident reports that cannot become claims, with the first failing reason."""
    status = claim_ops.incident_status(load_table(spark, source_dir, "incidents"))
    return status.where(F.col("reason").isNotNull()).select("incident_id", "resident_id", "reported_at", "reason")


def validate_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrolments that cannot form a stay window, with the reason."""
    return stay_ops.rejected_stays(load_table(spark, source_dir, "residents"))


def split_clean_and_quarantine(status: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write passing rows (reason null) and failing rows with reasons to two tables."""
    write_table(status.where(F.col("reason").isNull()).drop("reason"), clean_path)
    write_table(status.where(F.col("reason").isNotNull()), quarantine_path)


def validate_job(spark: SparkSession, source_dir: str, out_dir: str) -> None:
    """Entry check of vitals, incidents and enrolments: clean and quarantine tables.

    Vitals and incidents keep the source columns that no job declares, such as descriptions.
    """
    split_clean_and_quarantine(vital_ops.vital_value_status(load_table(spark, source_dir, "vitals", keep_others=True)),
                               f"{out_dir}/vitals_clean", f"{out_dir}/vitals_quarantine")
    split_clean_and_quarantine(claim_ops.incident_status(load_table(spark, source_dir, "incidents", keep_others=True)),
                               f"{out_dir}/incidents_clean", f"{out_dir}/incidents_quarantine")
    write_table(validate_stays(spark, source_dir), f"{out_dir}/stays_quarantine")


def clean_incident_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw incident types with their cleaned label and row count."""
    inc = load_table(spark, source_dir, "incidents")
    return (inc.groupBy(F.col("incident_type").alias("raw_type"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("raw_type", clean_label("raw_type").alias("label"), "rows"))


# --- stays and spine --------------------------------------------------------------

def stay_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stay windows of all enrolments."""
    return stay_ops.stay_windows(load_table(spark, source_dir, "residents"))


def resident_week_spine(spark: SparkSession, source_dir: str,
                        start: dt.date = stay_ops.WINDOW_START, end: dt.date = stay_ops.WINDOW_END) -> DataFrame:
    """One row per stay and week within the model window, with the age that week."""
    return stay_ops.week_spine(stay_windows(spark, source_dir), start, end)


# --- vitals -----------------------------------------------------------------------

def vitals_per_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean value per vital type for each resident and measurement time."""
    return vital_ops.vitals_per_timestamp(load_table(spark, source_dir, "vitals"))


def weekly_vitals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly means and sample deviations of per-time vital means, over all time."""
    return vital_ops.weekly_vitals(load_table(spark, source_dir, "vitals"))


# --- incidents --------------------------------------------------------------------

def _incident_inputs(spark, source_dir):
    return tuple(load_table(spark, source_dir, n)
                 for n in ("incidents", "injuries", "hospital_admissions", "hospital_transfers"))


def incident_injury_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct injuries per incident id."""
    return claim_ops.injury_counts(load_table(spark, source_dir, "incidents"),
                                   load_table(spark, source_dir, "injuries"))


def incident_admission_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hospital admissions under way at, or starting within 7 days after, each incident."""
    return claim_ops.interval_links(load_table(spark, source_dir, "incidents"),
                                    load_table(spark, source_dir, "hospital_admissions"),
                                    "admission_id", "admission_count", "first_admission_at")


def incident_transfer_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hospital transfers under way at, or starting within 7 days after, each incident."""
    return claim_ops.interval_links(load_table(spark, source_dir, "incidents"),
                                    load_table(spark, source_dir, "hospital_transfers"),
                                    "transfer_id", "transfer_count", "first_transfer_at")


def enriched_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every usable incident with cleaned type, week, injuries and hospital links."""
    return claim_ops.enrich_incidents(*_incident_inputs(spark, source_dir))


def weekly_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim summaries per resident and week, over all time."""
    return claim_ops.weekly_claims(enriched_incidents(spark, source_dir))


# --- panel ------------------------------------------------------------------------

def panel_from_tables(residents: DataFrame, vitals: DataFrame, incidents: DataFrame, injuries: DataFrame,
                      admissions: DataFrame, transfers: DataFrame, start: dt.date = stay_ops.WINDOW_START,
                      end: dt.date = stay_ops.WINDOW_END, keep_unlabelled: bool = False,
                      keep_claim_columns: bool = False, vital_types=None, strict: bool = False) -> DataFrame:
    """The labelled resident-week panel from canonical source frames, as one lazy plan.

    Weekly vitals and claims are computed only for weeks inside the window: the
    week range becomes a raw time filter that reaches the Parquet scans.
    """
    lo = stay_ops._first_monday_on_or_after(start)
    hi = stay_ops._last_monday_on_or_before(end)
    spine = stay_ops.week_spine(stay_ops.stay_windows(residents), start, end)
    wv = vital_ops.weekly_vitals(vitals, types=vital_types, week_range=(lo, hi))
    enriched = claim_ops.enrich_incidents(incidents, injuries, admissions, transfers)
    wc = claim_ops.weekly_claims(enriched.where(F.col("week_start").between(F.lit(lo), F.lit(hi))))
    joined = panel_ops.assemble_panel(spine, wv, wc)
    labelled = panel_ops.next_week_targets(joined, keep_unlabelled=keep_unlabelled, strict=strict)
    if keep_claim_columns:
        return labelled
    return labelled.drop("claim_count", "incident_type_primary")


def panel_frame(spark: SparkSession, source_dir: str, start: dt.date = stay_ops.WINDOW_START,
                end: dt.date = stay_ops.WINDOW_END, keep_unlabelled: bool = False,
                keep_claim_columns: bool = False, strict: bool = False) -> DataFrame:
    """The labelled resident-week panel built from the tables in ``source_dir``.

    ``strict`` is that of :func:`carecast.operators.panel.next_week_targets`."""
    residents = load_table(spark, source_dir, "residents")
    vitals = load_table(spark, source_dir, "vitals")
    return panel_from_tables(residents, vitals, *_incident_inputs(spark, source_dir), start=start, end=end,
                             keep_unlabelled=keep_unlabelled, keep_claim_columns=keep_claim_columns, strict=strict)


def build_weekly_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled resident-week panel over the default window (2023-10-01 to 2024-12-30)."""
    return panel_frame(spark, source_dir)


def build_weekly_panel_job(spark: SparkSession, source_dir: str, out_path: str,
                           start: dt.date = stay_ops.WINDOW_START,
                           end: dt.date = stay_ops.WINDOW_END) -> DataFrame:
    """Build the panel from ``source_dir`` for weeks in ``[start, end]`` and write it
    to ``out_path``, replacing the previous table.  Returns the written table."""
    write_table(panel_frame(spark, source_dir, start, end), out_path)
    return spark.read.parquet(out_path)


def facility_week_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly claim burden per facility over the model window."""
    spine = resident_week_spine(spark, source_dir)
    wc = weekly_claims(spark, source_dir).select(
        "resident_id", "week_start", "claim_count", "had_admission_week", "had_transfer_week")
    joined = spine.join(wc, ["resident_id", "week_start"], "left")
    hosp = ((F.col("had_admission_week") == 1) | (F.col("had_transfer_week") == 1))
    return (joined.groupBy("facility_id", "week_start")
            .agg(F.count(F.lit(1)).alias("resident_weeks"),
                 F.countDistinct("resident_id").alias("residents"),
                 F.count(F.when(F.col("claim_count") > 0, 1)).alias("claim_weeks"),
                 F.coalesce(F.sum("claim_count"), F.lit(0)).cast("long").alias("incidents"),
                 F.count(F.when(hosp, 1)).alias("hospital_incident_weeks"))
            .withColumn("claim_rate", F.col("claim_weeks") / F.col("resident_weeks")))


# --- reference SQL (DuckDB) -------------------------------------------------------

VALIDATE_VITALS_SQL = f"""
SELECT vital_id, resident_id, measured_at,
       CASE WHEN resident_id IS NULL THEN 'missing_resident'
            WHEN measured_at IS NULL THEN 'missing_time'
            WHEN vital_type IS NULL THEN 'missing_type'
            ELSE 'bad_value' END AS reason
FROM vitals
WHERE resident_id IS NULL OR measured_at IS NULL OR vital_type IS NULL OR {q.num('value')} IS NULL
"""

VALIDATE_INCIDENTS_SQL = """
SELECT incident_id, resident_id, reported_at,
       CASE WHEN incident_id IS NULL THEN 'missing_id'
            WHEN resident_id IS NULL THEN 'missing_resident'
            ELSE 'missing_time' END AS reason
FROM incidents
WHERE incident_id IS NULL OR resident_id IS NULL OR occurred_at IS NULL
"""

VALIDATE_STAYS_SQL = """
WITH cut AS (SELECT max(greatest(admission_date, discharge_date, deceased_date)) AS cutoff
             FROM residents WHERE admission_date IS NOT NULL),
s AS (SELECT resident_id, admission_date,
             CASE WHEN admission_date IS NOT NULL
                  THEN coalesce(least(discharge_date, deceased_date), cutoff) END AS end_date
      FROM residents CROSS JOIN cut)
SELECT resident_id, admission_date, end_date,
       CASE WHEN admission_date IS NULL THEN 'missing_admission' ELSE 'end_before_admission' END AS reason
FROM s WHERE admission_date IS NULL OR end_date < admission_date
"""

CLEAN_INCIDENT_TYPES_SQL = f"""
SELECT incident_type AS raw_type, {q.clean_label('incident_type')} AS label, count(*) AS rows
FROM incidents GROUP BY incident_type
"""

STAY_WINDOWS_SQL = f"""
WITH {q.STAYS_CTE}
SELECT * FROM stays
"""

RESIDENT_WEEK_SPINE_SQL = f"""
WITH {q.SPINE_CTE}
SELECT * FROM spine
"""

VITALS_PER_TIMESTAMP_SQL = f"""
WITH {q.PER_TIME_CTE}
SELECT * FROM per_time
"""

WEEKLY_VITALS_SQL = f"""
WITH {q.WEEKLY_VITALS_CTE}
SELECT * FROM weekly_vitals
"""

INCIDENT_INJURY_COUNTS_SQL = f"""
WITH {q.INJURY_COUNTS_CTE}
SELECT * FROM inj_counts
"""

INCIDENT_ADMISSION_LINKS_SQL = f"""
WITH {q.ADMISSION_LINKS_CTE}
SELECT incident_id, CAST(admission_count AS BIGINT) AS admission_count, first_admission_at FROM adm_links
"""

INCIDENT_TRANSFER_LINKS_SQL = f"""
WITH {q.TRANSFER_LINKS_CTE}
SELECT incident_id, CAST(transfer_count AS BIGINT) AS transfer_count, first_transfer_at FROM trf_links
"""

ENRICHED_INCIDENTS_SQL = f"""
WITH {q.ENRICHED_CTE}
SELECT * FROM enriched
"""

WEEKLY_CLAIMS_SQL = f"""
WITH {q.WEEKLY_CLAIMS_CTE}
SELECT * FROM weekly_claims
"""

BUILD_WEEKLY_PANEL_SQL = f"""
WITH {q.PANEL_CTE}
SELECT * FROM panel
"""

FACILITY_WEEK_CLAIMS_SQL = f"""
WITH {q.SPINE_CTE},
{q.WEEKLY_CLAIMS_CTE}
SELECT s.facility_id, s.week_start, count(*) AS resident_weeks,
       count(DISTINCT s.resident_id) AS residents,
       count(*) FILTER (WHERE c.claim_count > 0) AS claim_weeks,
       CAST(coalesce(sum(c.claim_count), 0) AS BIGINT) AS incidents,
       count(*) FILTER (WHERE c.had_admission_week = 1 OR c.had_transfer_week = 1) AS hospital_incident_weeks,
       count(*) FILTER (WHERE c.claim_count > 0) / count(*) AS claim_rate
FROM spine s LEFT JOIN weekly_claims c USING (resident_id, week_start)
GROUP BY s.facility_id, s.week_start
"""
