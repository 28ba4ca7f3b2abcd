"""Properties that must hold whatever the data: time-zone and partitioning
invariance, no influence of later rows on earlier weeks, strict parsing."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from carecast.functions.text import parse_decimal
from carecast.operators import vitals as V
from carecast.plans import panel as P
from carecast.sources.tables import load_table
from tests.compare import rows_of


def _rows(df):
    return rows_of([r.asDict() for r in df.collect()], df.columns)


def test_results_ignore_session_time_zone(spark, sf_dir):
    jobs = (P.resident_week_spine, P.weekly_vitals, P.enriched_incidents, P.build_weekly_panel)
    base = [_rows(j(spark, sf_dir)) for j in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = [_rows(j(spark, sf_dir)) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other


def test_results_ignore_partitioning(spark, sf_dir):
    vit = load_table(spark, sf_dir, "vitals")
    a = _rows(V.weekly_vitals(vit))
    b = _rows(V.weekly_vitals(vit.repartition(13, "vital_type")))
    assert a == b


def test_later_rows_leave_earlier_weeks_alone(spark, sf_dir):
    vit = load_table(spark, sf_dir, "vitals")
    cut = dt.datetime(2024, 6, 3)
    types = V.discover_vital_types(vit)
    changed = vit.withColumn("value", F.when(F.col("measured_at") >= F.lit(cut), F.lit("999"))
                             .otherwise(F.col("value")))
    before = V.weekly_vitals(vit, types).where(F.col("week_start") < F.lit(cut.date()))
    after = V.weekly_vitals(changed, types).where(F.col("week_start") < F.lit(cut.date()))
    assert _rows(before) == _rows(after)


_PY_NUMERAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _python_parse(text):
    if text is None:
        return None
    stripped = text.strip()
    return float(stripped) if _PY_NUMERAL.fullmatch(stripped) else None


def test_parse_decimal_matches_plain_rule(spark):
    rng = random.Random(11)
    alphabet = list("0123456789+-.eE ") + ["\t", " ", "a", "n", "/", ","]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 7))) for _ in range(2000)]
    texts += [None, "NaN", "inf", "-Infinity", "1e5", "  .5  ", "5.", "1.2.3", "--1"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_decimal("t").alias("v")).collect()}
    for i, t in enumerate(texts):
        want = _python_parse(t)
        assert got[i] == want or (want is not None and abs(got[i] - want) <= 1e-12 * max(1.0, abs(want))), (t, got[i], want)
