"""DuckDB SQL fragments shared by the reference SQL kept beside each job.

The reference SQL states each result independently of Spark so that tests can
compare the two engines on the same Parquet tables.
"""

# Unicode white space (same class as carecast.functions.text.SPACE_CLASS).
WS = (r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
      r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def clean_label(x: str, default: str = "Unknown") -> str:
    return f"coalesce(nullif({strip(x)}, ''), '{default}')"


def num(x: str) -> str:
    s = strip(f"CAST({x} AS VARCHAR)")
    return f"(CASE WHEN regexp_full_match({s}, '{DECIMAL}') THEN TRY_CAST({s} AS DOUBLE) END)"


def week(ts: str) -> str:
    return f"CAST(date_trunc('week', {ts}) AS DATE)"


def floor_days(a: str, b: str) -> str:
    return (f"CAST(floor((epoch_us(CAST({b} AS TIMESTAMP)) - epoch_us(CAST({a} AS TIMESTAMP)))"
            f" / 86400000000.0) AS BIGINT)")


def claim_type(x: str) -> str:
    t = f"lower({strip(x)})"
    return (f"(CASE WHEN {x} IS NULL OR {t} IN ('', 'nan', 'none', 'noclaim') THEN 'NoClaim' "
            f"WHEN {t} LIKE '%fall%' THEN 'falls' "
            f"WHEN {t} LIKE '%medication%' THEN 'medication errors' "
            f"WHEN {t} LIKE '%pressure%' OR {t} LIKE '%wound%' THEN 'wounds / pressure injuries' "
            f"WHEN {t} LIKE '%rth%' OR {t} LIKE '%return%' OR {t} LIKE '%hospital%' "
            f"THEN 'return-to-hospital (rth) events' "
            f"WHEN {t} LIKE '%elop%' OR {t} LIKE '%wander%' THEN 'elopement / wandering' "
            f"WHEN {t} LIKE '%altercation%' OR {t} LIKE '%fight%' THEN 'altercations' "
            f"ELSE 'Unknown' END)")


def claim_cost(ct: str) -> str:
    return (f"(CASE {ct} WHEN 'NoClaim' THEN 0.0 WHEN 'falls' THEN 3500.0 "
            f"WHEN 'medication errors' THEN 5000.0 WHEN 'wounds / pressure injuries' THEN 4000.0 "
            f"WHEN 'return-to-hospital (rth) events' THEN 20000.0 "
            f"WHEN 'elopement / wandering' THEN 2500.0 WHEN 'altercations' THEN 2500.0 "
            f"ELSE 281000.0 / 44.0 END)")


VITAL_TYPES = ("bp", "pulse", "temperature", "respiration", "oxygen_saturation",
               "weight", "blood_sugar", "pain")

STAYS_CTE = """stay_cut AS (
  SELECT max(greatest(admission_date, discharge_date, deceased_date)) AS cutoff
  FROM residents WHERE admission_date IS NOT NULL),
stays AS (
  SELECT resident_id, facility_id, admission_date,
         coalesce(least(discharge_date, deceased_date), cutoff) AS end_date, date_of_birth
  FROM residents CROSS JOIN stay_cut
  WHERE admission_date IS NOT NULL
    AND coalesce(least(discharge_date, deceased_date), cutoff) >= admission_date)"""

SPINE_CTE = STAYS_CTE + f""",
spine_all AS (
  SELECT resident_id, facility_id, date_of_birth,
         CAST(unnest(generate_series({week('admission_date')}, {week('end_date')}, INTERVAL 7 DAY)) AS DATE)
           AS week_start
  FROM stays),
spine AS (
  SELECT resident_id, facility_id, week_start, CAST(week_start + INTERVAL 6 DAY AS DATE) AS week_end,
         {floor_days('date_of_birth', 'week_start')} / 365.25 AS resident_age
  FROM spine_all WHERE week_start BETWEEN DATE '2023-10-01' AND DATE '2024-12-30')"""

_type_avgs = ",\n         ".join(
    f"avg(CASE WHEN vital_type = '{t}' THEN num END) AS {t}" for t in VITAL_TYPES)

PER_TIME_CTE = f"""vit AS (
  SELECT resident_id, measured_at, vital_type, dystolic_value, {num('value')} AS num
  FROM vitals
  WHERE resident_id IS NOT NULL AND measured_at IS NOT NULL AND vital_type IS NOT NULL),
per_time AS (
  SELECT resident_id, measured_at,
         {_type_avgs},
         avg(dystolic_value) AS dystolic_value
  FROM vit GROUP BY resident_id, measured_at HAVING count(num) > 0)"""

_week_aggs = ",\n         ".join(
    f"avg({t}) AS {t}_mean, stddev_samp({t}) AS {t}_std" for t in VITAL_TYPES)

WEEKLY_VITALS_CTE = PER_TIME_CTE + f""",
weekly_vitals AS (
  SELECT resident_id, {week('measured_at')} AS week_start,
         {_week_aggs},
         avg(dystolic_value) AS dystolic_value_mean
  FROM per_time GROUP BY 1, 2)"""


def _links_cte(name: str, table: str, id_col: str, count_name: str, first_name: str) -> str:
    return f"""{name} AS (
  SELECT i.incident_id, count(DISTINCT e.{id_col}) AS {count_name},
         min(e.effective_date) AS {first_name}
  FROM incidents i JOIN {table} e ON i.resident_id = e.resident_id
  WHERE i.incident_id IS NOT NULL AND i.resident_id IS NOT NULL AND i.occurred_at IS NOT NULL
    AND e.effective_date IS NOT NULL
    AND (i.facility_id IS NULL OR e.facility_id IS NULL OR i.facility_id = e.facility_id)
    AND ((e.effective_date <= i.occurred_at
          AND (e.ineffective_date IS NULL OR e.ineffective_date >= i.occurred_at))
         OR (e.effective_date >= i.occurred_at
             AND e.effective_date <= i.occurred_at + INTERVAL 7 DAY))
  GROUP BY i.incident_id)"""


ADMISSION_LINKS_CTE = _links_cte("adm_links", "hospital_admissions", "admission_id",
                                 "admission_count", "first_admission_at")
TRANSFER_LINKS_CTE = _links_cte("trf_links", "hospital_transfers", "transfer_id",
                                "transfer_count", "first_transfer_at")

INJURY_COUNTS_CTE = """inj_counts AS (
  SELECT i.incident_id, CAST(count(DISTINCT j.injury_id) AS BIGINT) AS injury_count
  FROM (SELECT DISTINCT incident_id FROM incidents WHERE incident_id IS NOT NULL) i
  LEFT JOIN injuries j ON j.incident_id = i.incident_id
  GROUP BY i.incident_id)"""

ENRICHED_CTE = ",\n".join([INJURY_COUNTS_CTE, ADMISSION_LINKS_CTE, TRANSFER_LINKS_CTE]) + f""",
enriched AS (
  SELECT i.incident_id, i.resident_id, i.facility_id, i.occurred_at AS incident_at,
         {clean_label('i.incident_type')} AS incident_type,
         coalesce(j.injury_count, 0) AS injury_count,
         CAST(coalesce(a.admission_count, 0) AS BIGINT) AS admission_count,
         CAST(coalesce(t.transfer_count, 0) AS BIGINT) AS transfer_count,
         a.first_admission_at, t.first_transfer_at,
         CAST(coalesce(j.injury_count, 0) > 0 AS TINYINT) AS had_injury,
         CAST(coalesce(a.admission_count, 0) > 0 AS TINYINT) AS had_admission,
         CAST(coalesce(t.transfer_count, 0) > 0 AS TINYINT) AS had_transfer,
         CAST(1 AS TINYINT) AS is_claim,
         {week('i.occurred_at')} AS week_start,
         CAST({week('i.occurred_at')} + INTERVAL 6 DAY AS DATE) AS week_end
  FROM incidents i
  LEFT JOIN inj_counts j ON j.incident_id = i.incident_id
  LEFT JOIN adm_links a ON a.incident_id = i.incident_id
  LEFT JOIN trf_links t ON t.incident_id = i.incident_id
  WHERE i.incident_id IS NOT NULL AND i.resident_id IS NOT NULL AND i.occurred_at IS NOT NULL)"""

WEEKLY_CLAIMS_CTE = ENRICHED_CTE + """,
type_counts AS (
  SELECT resident_id, week_start, incident_type, count(*) AS n
  FROM enriched GROUP BY ALL),
primary_type AS (
  SELECT resident_id, week_start, incident_type AS incident_type_primary FROM (
    SELECT *, row_number() OVER (PARTITION BY resident_id, week_start
                                 ORDER BY n DESC, incident_type) AS rn
    FROM type_counts) WHERE rn = 1),
weekly_claims AS (
  SELECT e.resident_id, e.week_start, CAST(e.week_start + INTERVAL 6 DAY AS DATE) AS week_end,
         count(DISTINCT incident_id) AS claim_count,
         coalesce(nullif(string_agg(DISTINCT CASE WHEN lower(incident_type) <> 'nan'
                                                THEN incident_type END, '|'
                                    ORDER BY CASE WHEN lower(incident_type) <> 'nan'
                                                  THEN incident_type END), ''), 'Unknown')
           AS incident_type_list,
         any_value(p.incident_type_primary) AS incident_type_primary,
         CAST(sum(injury_count) AS BIGINT) AS injury_count_sum,
         CAST(sum(admission_count) AS BIGINT) AS admission_count_sum,
         CAST(sum(transfer_count) AS BIGINT) AS transfer_count_sum,
         max(had_injury) AS had_injury_week, max(had_admission) AS had_admission_week,
         max(had_transfer) AS had_transfer_week, CAST(1 AS TINYINT) AS is_claim_week
  FROM enriched e JOIN primary_type p USING (resident_id, week_start)
  GROUP BY e.resident_id, e.week_start)"""

_panel_vitals = ", ".join(f"v.{t}_mean, v.{t}_std" for t in VITAL_TYPES)

PANEL_CTE = ",\n".join([SPINE_CTE, WEEKLY_VITALS_CTE.replace("vit AS (", "vit AS (", 1),
                        WEEKLY_CLAIMS_CTE]) + f""",
joined AS (
  SELECT s.*, {_panel_vitals}, v.dystolic_value_mean,
         coalesce(c.claim_count, 0) AS claim_count,
         coalesce(c.incident_type_primary, 'NoClaim') AS incident_type_primary
  FROM spine s
  LEFT JOIN weekly_vitals v USING (resident_id, week_start)
  LEFT JOIN weekly_claims c USING (resident_id, week_start)),
labelled AS (
  SELECT *,
         CAST(coalesce(lead(claim_count) OVER w > 0, false) AS TINYINT) AS target_claim_next_week,
         coalesce(lead(incident_type_primary) OVER w, 'NoClaim') AS target_claim_type_next_week,
         max(week_start) OVER (PARTITION BY resident_id) AS latest_week
  FROM joined
  WINDOW w AS (PARTITION BY resident_id ORDER BY week_start, facility_id NULLS FIRST)),
panel AS (
  SELECT * EXCLUDE (claim_count, incident_type_primary, latest_week)
  FROM labelled WHERE week_start < latest_week)"""
