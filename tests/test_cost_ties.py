"""Ties between strategies, repeated resident-weeks and free-text vital types."""

import datetime as dt

from carecast.operators import vitals

WEEK = dt.date(2024, 1, 1)
KEYS = "split string, resident_id string, week_start date, "


def test_vital_type_with_a_dot(spark):
    v = spark.createDataFrame([("r", "o2.sat", dt.datetime(2024, 1, 1, 5), "97", None)],
                              "resident_id string, vital_type string, measured_at timestamp_ntz, value string, "
                              "dystolic_value double")
    assert vitals.weekly_vitals(v).first()["o2.sat_mean"] == 97.0
