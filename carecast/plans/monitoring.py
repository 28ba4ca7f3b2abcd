"""Jobs that watch facilities, residents and models: exposure, hospital events that nobody
reported, trends in vital signs, strict week labels and drift of the model features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecast.functions.calendar import elapsed_days, week_start
from carecast.functions.claims import claim_cost, normalize_claim_type
from carecast.operators import claims as claim_ops
from carecast.operators import drift, exposure
from carecast.operators import features as fx
from carecast.operators import panel as panel_ops
from carecast.operators import stays as stay_ops
from carecast.operators import vitals as vital_ops
from carecast.operators.costing import cents
from carecast.plans import sqlparts as q
from carecast.plans.panel import panel_frame, resident_week_spine
from carecast.plans.strategies import latest_reports
from carecast.session import stored
from carecast.sources.tables import load_table


def unreported_hospital_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hospital admissions and transfers that no incident of the week before explains."""
    def events(table: str, source: str, event_id: str) -> DataFrame:
        rows = load_table(spark, source_dir, table).where("resident_id is not null and effective_date is not null")
        return rows.select(F.lit(source).alias("source"), F.col(event_id).cast("long").alias("event_id"), "resident_id", "facility_id",
                           "effective_date").dropDuplicates(["event_id"])

    both = events("hospital_admissions", "admission", "admission_id").unionByName(
        events("hospital_transfers", "transfer", "transfer_id"))
    return claim_ops.unexplained_events(both, load_table(spark, source_dir, "incidents"))


def vital_trend_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each resident's weekly vitals beside their own four preceding weeks."""
    return vital_ops.vital_trends(load_table(spark, source_dir, "vitals"))


def strict_week_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next-week targets taken from the calendar week right after, never from beyond a gap."""
    return panel_ops.calendar_week_targets(resident_week_spine(spark, source_dir),
                                           claim_ops.weekly_primary_types(load_table(spark, source_dir, "incidents")))


def facility_exposure_report(spark: SparkSession, source_dir: str, first=stay_ops.WINDOW_START,
                             last=stay_ops.WINDOW_END) -> DataFrame:
    """Resident-days, admissions, departures, incidents and claim cost per facility and month.

    Covers the days from ``first`` to ``last``; rates relate to resident-days and are null without any.
    """
    key = ["facility_id", "month_start"]
    left = F.coalesce("discharge_date", "deceased_date").isNotNull().alias("left")
    residents = load_table(spark, source_dir, "residents")
    stays = stay_ops.stay_windows(residents, keep=[left])
    reports = (latest_reports(load_table(spark, source_dir, "incidents"))
               .where(F.to_date("occurred_at").between(F.lit(first), F.lit(last)))
               .groupBy("facility_id", F.trunc(F.to_date("occurred_at"), "month").alias("month_start"))
               .agg(F.count(F.lit(1)).alias("incidents"),
                    cents(claim_cost(normalize_claim_type("incident_type"))).alias("claim_cost")))
    parts = [exposure.resident_days(stays, first, last),
             exposure.monthly_events(stays, "admission_date", "admissions", first, last),
             exposure.monthly_events(stays.where("left"), "end_date", "departures", first, last), reports]
    counts = ["resident_days", "admissions", "departures", "incidents"]
    # facilities may be null, so the parts are stacked and summed instead of joined
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    days = F.nullif(F.col("resident_days"), F.lit(0))
    return (stacked.groupBy(*key).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts],
                                      F.coalesce(F.sum("claim_cost"), F.lit(0.0)).alias("claim_cost"))
            .where("resident_days > 0 or incidents > 0")
            .withColumns({"incidents_per_1000_days": 1000 * F.col("incidents") / days,
                          "cost_per_day": F.col("claim_cost") / days}))


def lost_record_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What becomes of every vitals row and incident report on its way into the labelled panel.

    The first fate that applies counts: a failed entry check, a week outside the window, no stay
    that week, a week at the edge of the resident's time in care (the latest has no target yet, and
    incidents of the earliest are no week's target), or kept.
    """
    by_resident = Window.partitionBy("resident_id")
    weeks = (resident_week_spine(spark, source_dir).select("resident_id", "week_start").distinct()
             .withColumns({"first_week": F.min("week_start").over(by_resident), "last_week": F.max("week_start").over(by_resident)}))

    def fates(status: DataFrame, source: str, at: str, edge: str) -> DataFrame:
        rows = status.select("resident_id", "facility_id", "reason", week_start(at).alias("week_start"))
        inside = F.col("week_start").between(F.lit(stay_ops.WINDOW_START), F.lit(stay_ops.WINDOW_END))
        fate = (F.when(F.col("reason").isNotNull(), F.col("reason")).when(~inside, "outside_window")
                .when(F.col(edge).isNull(), "no_stay").when(F.col("week_start") == F.col(edge), "edge_week").otherwise("kept"))
        return (rows.join(weeks, ["resident_id", "week_start"], "left")
                .groupBy(F.lit(source).alias("source"), "facility_id", fate.alias("fate"))
                .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("resident_id").alias("residents")))

    return fates(vital_ops.vital_value_status(load_table(spark, source_dir, "vitals")), "vitals", "measured_at",
                 "last_week").unionByName(
        fates(claim_ops.incident_status(load_table(spark, source_dir, "incidents")), "incidents", "occurred_at", "first_week"))


def return_to_hospital_curve(spark: SparkSession, source_dir: str, first=stay_ops.WINDOW_START,
                             end=dt.date(2024, 12, 31)) -> DataFrame:
    """Share of each facility's new residents not yet returned to hospital, by days since admission.

    Stays that begin from ``first`` to before ``end`` are watched until they end or ``end`` comes.
    Those that leave early count only while watched.
    """
    midnight = F.lit(end).cast("timestamp_ntz")
    stays = (stay_ops.stay_windows(load_table(spark, source_dir, "residents"))
             .select("resident_id", "facility_id", "admission_date", "end_date").distinct()
             .where((F.col("admission_date") >= F.lit(first).cast("timestamp_ntz")) & (F.col("admission_date") < midnight))
             .withColumn("watched", F.least("end_date", midnight)))
    events = [load_table(spark, source_dir, t).select("resident_id", F.col("facility_id").alias("at"), "effective_date")
              for t in ("hospital_admissions", "hospital_transfers")]
    same_place = F.col("facility_id").isNull() | F.col("at").isNull() | (F.col("facility_id") == F.col("at"))
    returns = (stays.join(events[0].union(events[1]).distinct(), "resident_id")
               .where(same_place & F.col("effective_date").between(F.col("admission_date"), F.col("watched")))
               .groupBy("resident_id", "facility_id", "admission_date", "end_date").agg(F.min("effective_date").alias("back")))
    # facilities may be null, so returns are stacked on their stays instead of joined
    whole = ["resident_id", "facility_id", "admission_date", "end_date"]
    ends = stays.unionByName(returns, allowMissingColumns=True).groupBy(*whole).agg(
        F.max("watched").alias("watched"), F.max("back").alias("back"))
    length = elapsed_days("admission_date", F.coalesce("back", "watched")).cast("int")
    days = (ends.groupBy("facility_id", length.alias("day"))
            .agg(F.count(F.lit(1)).alias("stays"), F.count("back").alias("returns")))
    start = days.select("facility_id").distinct().select("facility_id", F.lit(0).alias("day"), F.lit(0).alias("stays"),
                                                         F.lit(0).alias("returns"))
    # at most one row per facility and day of the window
    days = days.unionByName(start).groupBy("facility_id", "day").agg(F.sum("stays").alias("stays"), F.sum("returns").alias("returns"))
    by_day = Window.partitionBy("facility_id").orderBy("day")
    later = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = days.withColumn("at_risk", F.sum("stays").over(later))
    return (at_risk.withColumn("share_not_returned", F.product(1 - F.col("returns") / F.col("at_risk")).over(so_far))
            .where("day = 0 or returns > 0").select("facility_id", "day", "at_risk", "returns", "share_not_returned"))


def feature_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the numeric model features of later weeks still look as they did in training."""
    panel = fx.with_split(stored(panel_frame(spark, source_dir), "panel"))
    return drift.feature_drift(panel, fx.feature_columns(panel)[0])


# --- reference SQL (DuckDB) -------------------------------------------------------

UNREPORTED_HOSPITAL_EVENTS_SQL = """
WITH e AS (
  SELECT DISTINCT 'admission' AS source, admission_id AS event_id, resident_id, facility_id, effective_date
  FROM hospital_admissions
  UNION ALL
  SELECT DISTINCT 'transfer', transfer_id, resident_id, facility_id, effective_date FROM hospital_transfers)
SELECT e.*, (SELECT max(i.occurred_at) FROM incidents i
             WHERE i.resident_id = e.resident_id AND i.occurred_at <= e.effective_date) AS last_incident_at
FROM e
WHERE e.resident_id IS NOT NULL AND e.effective_date IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM incidents i
  WHERE i.resident_id = e.resident_id
    AND (i.facility_id IS NULL OR e.facility_id IS NULL OR i.facility_id = e.facility_id)
    AND i.occurred_at <= e.effective_date AND e.effective_date <= i.occurred_at + INTERVAL 7 DAY)
"""

VITAL_TREND_FEATURES_SQL = f"""
WITH {q.WEEKLY_VITALS_CTE},
m AS (SELECT resident_id, week_start, replace(name, '_mean', '') AS vital_type, mean_value
      FROM (UNPIVOT (SELECT resident_id, week_start, {', '.join(f'{t}_mean' for t in q.VITAL_TYPES)} FROM weekly_vitals)
            ON COLUMNS('_mean$') INTO NAME name VALUE mean_value)
      WHERE mean_value IS NOT NULL)
SELECT a.resident_id, a.week_start, a.vital_type, a.mean_value,
       max(b.mean_value) FILTER (WHERE b.week_start = a.week_start - 7) AS previous_mean,
       CAST(count(b.mean_value) AS INTEGER) AS baseline_weeks, avg(b.mean_value) AS baseline_mean,
       CASE WHEN avg(b.mean_value) <> 0 THEN a.mean_value / avg(b.mean_value) END AS baseline_ratio
FROM m a LEFT JOIN m b ON a.resident_id = b.resident_id AND a.vital_type = b.vital_type
  AND b.week_start IN (a.week_start - 7, a.week_start - 14, a.week_start - 21, a.week_start - 28)
GROUP BY a.resident_id, a.week_start, a.vital_type, a.mean_value
"""

STRICT_WEEK_TARGETS_SQL = f"""
WITH {q.SPINE_CTE},
{q.WEEKLY_CLAIMS_CTE},
w AS (SELECT DISTINCT resident_id, week_start FROM spine)
SELECT a.resident_id, a.week_start, CAST(c.resident_id IS NOT NULL AS TINYINT) AS target_claim_next_week,
       coalesce(c.incident_type_primary, 'NoClaim') AS target_claim_type_next_week
FROM w a JOIN w b ON a.resident_id = b.resident_id AND b.week_start = a.week_start + 7
LEFT JOIN weekly_claims c ON c.resident_id = a.resident_id AND c.week_start = a.week_start + 7
"""

FACILITY_EXPOSURE_REPORT_SQL = f"""
WITH {q.STAYS_CTE.replace('AS end_date, date_of_birth', 'AS end_date, coalesce(discharge_date, deceased_date) IS NOT NULL AS gone', 1)},
covered AS (SELECT unnest(generate_series(DATE '2023-10-01', DATE '2024-12-30', INTERVAL 1 DAY))::DATE AS day),
days AS (SELECT s.facility_id, date_trunc('month', c.day)::DATE AS month_start, count(DISTINCT (s.resident_id, c.day)) AS n
         FROM stays s JOIN covered c ON c.day BETWEEN s.admission_date::DATE AND s.end_date::DATE GROUP BY ALL),
adm AS (SELECT facility_id, date_trunc('month', admission_date)::DATE AS month_start,
               count(DISTINCT (resident_id, admission_date)) AS n
        FROM stays WHERE admission_date::DATE BETWEEN DATE '2023-10-01' AND DATE '2024-12-30' GROUP BY ALL),
dep AS (SELECT facility_id, date_trunc('month', end_date)::DATE AS month_start, count(DISTINCT (resident_id, end_date)) AS n
        FROM stays WHERE gone AND end_date::DATE BETWEEN DATE '2023-10-01' AND DATE '2024-12-30' GROUP BY ALL),
one AS (SELECT *, {q.claim_type('incident_type')} AS ct FROM (
    SELECT *, row_number() OVER (PARTITION BY incident_id
                                 ORDER BY reported_at DESC NULLS LAST, incident_type ASC NULLS LAST) AS r
    FROM incidents WHERE incident_id IS NOT NULL AND occurred_at IS NOT NULL)
  WHERE r = 1 AND occurred_at::DATE BETWEEN DATE '2023-10-01' AND DATE '2024-12-30'),
inc AS (SELECT facility_id, date_trunc('month', occurred_at)::DATE AS month_start, count(*) AS n,
               round(sum({q.claim_cost('ct')}), 2) AS cost FROM one GROUP BY ALL),
k AS (SELECT facility_id, month_start FROM days UNION SELECT facility_id, month_start FROM inc)
SELECT k.facility_id, k.month_start, coalesce(d.n, 0) AS resident_days, coalesce(a.n, 0) AS admissions,
       coalesce(p.n, 0) AS departures, coalesce(i.n, 0) AS incidents, coalesce(i.cost, 0) AS claim_cost,
       CASE WHEN d.n > 0 THEN 1000.0 * coalesce(i.n, 0) / d.n END AS incidents_per_1000_days,
       CASE WHEN d.n > 0 THEN coalesce(i.cost, 0) / d.n END AS cost_per_day
FROM k
LEFT JOIN days d ON d.month_start = k.month_start AND d.facility_id IS NOT DISTINCT FROM k.facility_id
LEFT JOIN adm a ON a.month_start = k.month_start AND a.facility_id IS NOT DISTINCT FROM k.facility_id
LEFT JOIN dep p ON p.month_start = k.month_start AND p.facility_id IS NOT DISTINCT FROM k.facility_id
LEFT JOIN inc i ON i.month_start = k.month_start AND i.facility_id IS NOT DISTINCT FROM k.facility_id
"""

LOST_RECORD_REPORT_SQL = f"""
WITH {q.SPINE_CTE},
w AS (SELECT DISTINCT resident_id, week_start, min(week_start) OVER r AS first_week, max(week_start) OVER r AS last_week
      FROM spine WINDOW r AS (PARTITION BY resident_id)),
v AS (SELECT 'vitals' AS source, v.facility_id, v.resident_id,
        CASE WHEN v.resident_id IS NULL THEN 'missing_resident' WHEN measured_at IS NULL THEN 'missing_time'
             WHEN vital_type IS NULL THEN 'missing_type' WHEN {q.num('value')} IS NULL THEN 'bad_value'
             WHEN {q.week('measured_at')} NOT BETWEEN DATE '2023-10-01' AND DATE '2024-12-30' THEN 'outside_window'
             WHEN w.week_start IS NULL THEN 'no_stay' WHEN w.week_start = last_week THEN 'edge_week' ELSE 'kept' END AS fate
      FROM vitals v LEFT JOIN w ON w.resident_id = v.resident_id AND w.week_start = {q.week('measured_at')}),
i AS (SELECT 'incidents' AS source, i.facility_id, i.resident_id,
        CASE WHEN incident_id IS NULL THEN 'missing_id' WHEN i.resident_id IS NULL THEN 'missing_resident'
             WHEN occurred_at IS NULL THEN 'missing_time'
             WHEN {q.week('occurred_at')} NOT BETWEEN DATE '2023-10-01' AND DATE '2024-12-30' THEN 'outside_window'
             WHEN w.week_start IS NULL THEN 'no_stay' WHEN w.week_start = first_week THEN 'edge_week' ELSE 'kept' END AS fate
      FROM incidents i LEFT JOIN w ON w.resident_id = i.resident_id AND w.week_start = {q.week('occurred_at')})
SELECT source, facility_id, fate, count(*) AS rows, count(DISTINCT resident_id) AS residents
FROM (SELECT * FROM v UNION ALL SELECT * FROM i) GROUP BY ALL
"""

RETURN_TO_HOSPITAL_CURVE_SQL = f"""
WITH {q.STAYS_CTE},
s AS (SELECT DISTINCT resident_id, facility_id, admission_date, end_date, least(end_date, TIMESTAMP '2024-12-31') AS watched
      FROM stays WHERE admission_date >= TIMESTAMP '2023-10-01' AND admission_date < TIMESTAMP '2024-12-31'),
e AS (SELECT resident_id, facility_id, effective_date FROM hospital_admissions
      UNION ALL SELECT resident_id, facility_id, effective_date FROM hospital_transfers),
b AS (SELECT s.*, (SELECT min(effective_date) FROM e WHERE e.resident_id = s.resident_id
                   AND (e.facility_id IS NULL OR s.facility_id IS NULL OR e.facility_id = s.facility_id)
                   AND effective_date BETWEEN s.admission_date AND s.watched) AS back FROM s),
l AS (SELECT facility_id, back, {q.floor_days('admission_date', 'coalesce(back, watched)')} AS length FROM b),
d AS (SELECT DISTINCT facility_id, length AS day FROM l WHERE back IS NOT NULL UNION SELECT DISTINCT facility_id, 0 FROM l),
r AS (SELECT d.facility_id, CAST(day AS INTEGER) AS day, count(*) FILTER (WHERE length >= day) AS at_risk,
             count(*) FILTER (WHERE length = day AND back IS NOT NULL) AS returns
      FROM d JOIN l ON l.facility_id IS NOT DISTINCT FROM d.facility_id GROUP BY ALL)
SELECT *, product(1 - returns / at_risk) OVER (PARTITION BY facility_id ORDER BY day) AS share_not_returned FROM r
"""
