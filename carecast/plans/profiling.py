"""Profiling jobs over the raw source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecast.functions.calendar import age_years, elapsed_days
from carecast.functions.text import parse_decimal
from carecast.operators import profile
from carecast.plans import sqlparts as q
from carecast.sources.tables import read_table

MAIN_TIME = {
    "residents": "admission_date", "vitals": "measured_at", "incidents": "occurred_at",
    "injuries": None, "hospital_admissions": "effective_date", "hospital_transfers": "effective_date",
    "adl_responses": "assessment_date",
}
RESIDENT_TABLES = ("residents", "vitals", "incidents", "hospital_admissions", "hospital_transfers",
                   "adl_responses")
MISSINGNESS_TABLES = tuple(MAIN_TIME) + ("strategy_predictions",)
VOLUME_TABLES = ("residents", "vitals", "incidents", "hospital_admissions")


def table_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct residents and facilities, and time span of each raw table."""
    return profile.union_all([profile.table_summary(read_table(spark, source_dir, n), n, t)
                              for n, t in MAIN_TIME.items()])


def resident_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct residents per table, and how many of them have an enrolment."""
    tables = {n: read_table(spark, source_dir, n, ["resident_id"]) for n in RESIDENT_TABLES}
    return profile.entity_coverage(tables, tables["residents"])


def column_missingness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent null per column of each raw table, ranked within the table."""
    return profile.union_all([profile.missingness(read_table(spark, source_dir, n), n)
                              for n in MISSINGNESS_TABLES])


def monthly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per calendar month of enrolments, vitals, incidents and admissions."""
    return profile.union_all([profile.monthly_volume(read_table(spark, source_dir, n), n, MAIN_TIME[n])
                              for n in VOLUME_TABLES])


def top_incident_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 15 commonest raw incident types."""
    return profile.top_values(read_table(spark, source_dir, "incidents"), "incident_type", 15)


def top_incident_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 15 commonest incident locations."""
    return profile.top_values(read_table(spark, source_dir, "incidents"), "incident_location", 15)


def top_vital_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 15 commonest vital types."""
    return profile.top_values(read_table(spark, source_dir, "vitals"), "vital_type", 15)


def incident_weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents per weekday, Monday first."""
    return profile.weekday_profile(spark, read_table(spark, source_dir, "incidents"), "occurred_at")


def incident_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents per hour of the day."""
    return profile.hour_profile(spark, read_table(spark, source_dir, "incidents"), "occurred_at")


def vital_value_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fifty-bin histograms of all numeric vital values and of diastolic values."""
    vit = read_table(spark, source_dir, "vitals")
    long = vit.select(F.explode(F.array(
        F.struct(F.lit("value").alias("series"), parse_decimal("value").alias("v")),
        F.struct(F.lit("dystolic_value").alias("series"), parse_decimal("dystolic_value").alias("v")))).alias("s")) \
        .select("s.*")
    return profile.histogram(long, "v", 50, by=["series"])


def age_at_admission_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age at admission in forty bins."""
    res = read_table(spark, source_dir, "residents")
    return profile.histogram(res, age_years("date_of_birth", "admission_date"), 40)


def length_of_stay_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from admission to discharge: 40-bin histogram (clipped at 0), median, p90."""
    res = read_table(spark, source_dir, "residents").where(
        F.col("admission_date").isNotNull() & F.col("discharge_date").isNotNull())
    los = res.select(elapsed_days("admission_date", "discharge_date").alias("los"))
    return profile.distribution_profile(los, "los", 40, clip_low=0)


def _vitals_per_resident_counts(spark, source_dir):
    vit = read_table(spark, source_dir, "vitals", ["resident_id"])
    return vit.where(F.col("resident_id").isNotNull()).groupBy("resident_id").agg(F.count(F.lit(1)).alias("n"))


def vitals_per_resident(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vitals rows per resident: 50-bin histogram, median and p90."""
    return profile.distribution_profile(_vitals_per_resident_counts(spark, source_dir), "n", 50)


def approx_vitals_per_resident_quantiles(spark: SparkSession, source_dir: str,
                                         accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of vitals rows per resident (rank error 1/accuracy)."""
    qs = (0.5, 0.9, 0.99)
    counts = _vitals_per_resident_counts(spark, source_dir)
    agg = counts.agg(F.percentile_approx("n", list(qs), accuracy).alias("_q"),
                     F.count(F.lit(1)).alias("residents"))
    return profile.union_all([agg.select(F.lit(x).alias("quantile"), F.col("_q")[i].cast("long").alias("value"),
                                         "residents") for i, x in enumerate(qs)])


# --- reference SQL (DuckDB) -------------------------------------------------------

def _summary_row(name, has_res, has_fac, time):
    res = "count(DISTINCT resident_id)" if has_res else "CAST(NULL AS BIGINT)"
    fac = "count(DISTINCT facility_id)" if has_fac else "CAST(NULL AS BIGINT)"
    t = time or "CAST(NULL AS TIMESTAMP)"
    return (f"SELECT '{name}' AS table_name, count(*) AS rows, {res} AS residents, {fac} AS facilities, "
            f"min({t}) AS first_at, max({t}) AS last_at FROM {name}")


TABLE_SUMMARIES_SQL = "\nUNION ALL\n".join(
    _summary_row(n, n != "injuries", n != "injuries", t) for n, t in MAIN_TIME.items())

RESIDENT_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS residents, "
    f"count(*) FILTER (WHERE resident_id IN (SELECT resident_id FROM residents)) AS in_enrolments "
    f"FROM (SELECT DISTINCT resident_id FROM {n} WHERE resident_id IS NOT NULL)" for n in RESIDENT_TABLES)

MONTHLY_VOLUME_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, CAST(date_trunc('month', {MAIN_TIME[n]}) AS DATE) AS month_start, "
    f"count(*) AS rows FROM {n} WHERE {MAIN_TIME[n]} IS NOT NULL GROUP BY 2" for n in VOLUME_TABLES)


def _top_sql(table, col, k):
    return f"""
SELECT value, rows, CAST(row_number() OVER (ORDER BY rows DESC, value) AS INTEGER) AS rank FROM (
  SELECT coalesce({col}, 'Unknown') AS value, count(*) AS rows FROM {table} GROUP BY 1)
ORDER BY rows DESC, value LIMIT {k}
"""


TOP_INCIDENT_TYPES_SQL = _top_sql("incidents", "incident_type", 15)
TOP_INCIDENT_LOCATIONS_SQL = _top_sql("incidents", "incident_location", 15)
TOP_VITAL_TYPES_SQL = _top_sql("vitals", "vital_type", 15)

INCIDENT_WEEKDAY_PROFILE_SQL = """
WITH d AS (SELECT * FROM (VALUES ('Monday', 1), ('Tuesday', 2), ('Wednesday', 3), ('Thursday', 4),
                                 ('Friday', 5), ('Saturday', 6), ('Sunday', 7)) t(weekday, day_number)),
c AS (SELECT isodow(occurred_at) AS day_number, count(*) AS rows FROM incidents
      WHERE occurred_at IS NOT NULL GROUP BY 1)
SELECT weekday, CAST(day_number AS INTEGER) AS day_number, rows FROM d LEFT JOIN c USING (day_number)
"""

INCIDENT_HOUR_PROFILE_SQL = """
WITH h AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24)),
c AS (SELECT hour(occurred_at) AS hour, count(*) AS rows FROM incidents WHERE occurred_at IS NOT NULL GROUP BY 1)
SELECT hour, coalesce(rows, 0) AS rows FROM h LEFT JOIN c USING (hour)
"""


def _hist_sql(values_sql: str, bins: int, by: str | None = None) -> str:
    g = f"{by}, " if by else ""
    j = f"USING ({by})" if by else "ON true"

    def edge(i):
        return f"(CASE WHEN {i} >= {bins} THEN hi ELSE lo + ({i}) * ((hi - lo) / {bins}) END)"

    return f"""
WITH v AS ({values_sql}),
s AS (SELECT {g}CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM v WHERE x IS NOT NULL AND NOT isnan(x) {'GROUP BY ' + by if by else ''}),
g0 AS (SELECT {g}x, lo, hi, CAST(floor((x - lo) * ({bins}.0 / (hi - lo))) AS BIGINT) AS guess
       FROM v JOIN s {j} WHERE x IS NOT NULL AND NOT isnan(x)),
g1 AS (SELECT *, CASE WHEN guess >= {bins} THEN {bins - 1} ELSE guess END AS i0 FROM g0),
g2 AS (SELECT *, CASE WHEN x < {edge('i0')} THEN i0 - 1 ELSE i0 END AS i1 FROM g1),
g3 AS (SELECT *, CASE WHEN x >= {edge('i1 + 1')} AND i1 <> {bins - 1} THEN i1 + 1 ELSE i1 END AS i2 FROM g2),
b AS (SELECT {g}i2 + 1 AS bin, count(*) AS rows FROM g3 GROUP BY ALL),
grid AS (SELECT {g}lo, hi, CAST(range AS INTEGER) AS bin FROM s CROSS JOIN range(1, {bins + 1}))
SELECT {'grid.' + by + ', ' if by else ''}grid.bin, {edge('grid.bin - 1')} AS lower, {edge('grid.bin')} AS upper,
       coalesce(b.rows, 0) AS rows
FROM grid LEFT JOIN b ON grid.bin = b.bin {('AND grid.' + by + ' = b.' + by) if by else ''}
"""


VITAL_VALUE_HISTOGRAM_SQL = _hist_sql(
    f"SELECT 'value' AS series, {q.num('value')} AS x FROM vitals UNION ALL "
    f"SELECT 'dystolic_value', {q.num('dystolic_value')} FROM vitals", 50, "series")

AGE_AT_ADMISSION_HISTOGRAM_SQL = _hist_sql(
    f"SELECT {q.floor_days('date_of_birth', 'admission_date')} / 365.25 AS x FROM residents", 40)


def _profile_sql(values_sql: str, bins: int, clip: bool) -> str:
    hist_values = f"SELECT greatest(x, 0) AS x FROM ({values_sql})" if clip else values_sql
    return f"""
SELECT 'bin' AS kind, bin, lower, upper, rows FROM ({_hist_sql(hist_values, bins)})
UNION ALL SELECT 'median', NULL, quantile_cont(x, 0.5), NULL, NULL FROM ({values_sql})
UNION ALL SELECT 'p90', NULL, quantile_cont(x, 0.9), NULL, NULL FROM ({values_sql})
"""


LENGTH_OF_STAY_PROFILE_SQL = _profile_sql(
    f"SELECT CAST({q.floor_days('admission_date', 'discharge_date')} AS DOUBLE) AS x FROM residents "
    f"WHERE admission_date IS NOT NULL AND discharge_date IS NOT NULL", 40, True)

VITALS_PER_RESIDENT_SQL = _profile_sql(
    "SELECT CAST(count(*) AS DOUBLE) AS x FROM vitals WHERE resident_id IS NOT NULL GROUP BY resident_id", 50, False)


def missingness_sql(con_columns: dict) -> str:
    """Reference SQL for column_missingness given each table's column names."""
    selects = []
    for table, columns in con_columns.items():
        for c in columns:
            selects.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                           f"100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) AS null_pct FROM {table}")
    body = "\nUNION ALL\n".join(selects)
    return f"""
SELECT *, CAST(row_number() OVER (PARTITION BY table_name ORDER BY null_pct DESC, column_name) AS INTEGER) AS rank
FROM ({body})
"""


COLUMNS = {
    "residents": ("resident_id", "facility_id", "admission_date", "discharge_date", "deceased_date", "date_of_birth"),
    "vitals": ("vital_id", "resident_id", "facility_id", "measured_at", "created_at", "vital_type", "value",
               "dystolic_value"),
    "incidents": ("incident_id", "resident_id", "facility_id", "occurred_at", "reported_at", "incident_type",
                  "incident_location", "description"),
    "injuries": ("injury_id", "incident_id", "injury_type", "body_part", "severity"),
    "hospital_admissions": ("admission_id", "resident_id", "facility_id", "effective_date", "ineffective_date",
                            "admission_reason"),
    "hospital_transfers": ("transfer_id", "resident_id", "facility_id", "effective_date", "ineffective_date",
                           "destination"),
    "adl_responses": ("adl_response_id", "resident_id", "facility_id", "assessment_date", "activity", "category",
                      "response", "adl_change", "response_status"),
    "strategy_predictions": ("strategy", "split", "resident_id", "week_start", "y_claim_true", "p_claim_pred",
                             "y_claim_pred", "y_type_true", "y_type_pred"),
}

COLUMN_MISSINGNESS_SQL = missingness_sql(COLUMNS)
