"""Entry points that read and write tables, run end to end on sf0.01."""

import pytest
from pyspark.sql import functions as F
from carecast.plans import panel
from carecast.sources.tables import load_table


def test_missing_required_column_fails(spark, sf_dir):
    raw = spark.read.parquet(f"{sf_dir}/residents.parquet").drop("admission_date")
    from carecast.sources.tables import TABLE_SPECS, resolve_columns
    with pytest.raises(ValueError):
        resolve_columns(raw, TABLE_SPECS["residents"], "residents")


def test_alternative_time_column_is_used(spark, sf_dir):
    from carecast.sources.tables import TABLE_SPECS, resolve_columns
    raw = spark.read.parquet(f"{sf_dir}/vitals.parquet").drop("measured_at")
    got = resolve_columns(raw, TABLE_SPECS["vitals"], "vitals")
    assert got.where(F.col("measured_at") != F.col("created_at")).count() == 0


def test_text_times_parse_with_bad_values_null(spark):
    from carecast.sources.tables import TABLE_SPECS, resolve_columns
    # made-up enrolment rows with times stored as text
    raw = spark.createDataFrame([("r1", "2024-01-02 10:00:00"), ("r2", "not a date"), ("r3", "05/02/2024")],
                                "resident_id string, admission_date string")
    rows = {r.resident_id: r.admission_date for r in resolve_columns(raw, TABLE_SPECS["residents"]).collect()}
    assert rows["r2"] is None and rows["r1"].hour == 10 and rows["r3"].month == 5


def test_load_table_keeps_declared_schema(spark, sf_dir):
    df = load_table(spark, sf_dir, "hospital_admissions")
    assert df.columns == ["admission_id", "resident_id", "facility_id", "effective_date", "ineffective_date"]


def test_validate_job_splits_rows(spark, sf_dir, tmp_path):
    out = str(tmp_path / "checked")
    panel.validate_job(spark, sf_dir, out)
    n_vitals = spark.read.parquet(f"{sf_dir}/vitals.parquet").count()
    clean = spark.read.parquet(f"{out}/vitals_clean").count()
    bad = spark.read.parquet(f"{out}/vitals_quarantine")
    assert clean + bad.count() == n_vitals
    assert bad.count() == panel.validate_vitals(spark, sf_dir).count()
    n_inc = spark.read.parquet(f"{sf_dir}/incidents.parquet").count()
    assert (spark.read.parquet(f"{out}/incidents_clean").count()
            + spark.read.parquet(f"{out}/incidents_quarantine").count()) == n_inc
    assert spark.read.parquet(f"{out}/stays_quarantine").count() == panel.validate_stays(spark, sf_dir).count()
