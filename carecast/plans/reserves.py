"""What-if questions about claim costs: other prices, and claims that are still unreported."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecast.functions.claims import CLAIM_COSTS, CLAIM_TYPE_RULES, NO_CLAIM, claim_cost, normalize_claim_type
from carecast.operators import costing
from carecast.plans import sqlparts as q
from carecast.plans.strategies import ROW_COSTS_CTE, latest_reports, predictions
from carecast.sources.tables import load_table

# Each priced claim type at half and at double its cost, and one scenario that changes nothing.
SCENARIOS = tuple((t, f) for t in CLAIM_COSTS if t != NO_CLAIM for f in (0.5, 2.0)) + (("none", 1.0),)


def strategy_cost_sensitivity(spark: SparkSession, source_dir: str, scenarios=SCENARIOS, costs=CLAIM_COSTS,
                              rules=CLAIM_TYPE_RULES) -> DataFrame:
    """Whether the cheapest strategy stays the cheapest when claim types cost more or less.

    ``scenarios`` lists (claim type, factor); ``costs`` and ``rules`` replace the assumed prices and the
    spellings of each type.
    """
    costed = costing.row_costs(predictions(spark, source_dir), rules=rules, costs=costs)
    totals = (costed.groupBy("strategy", "split", F.col("y_type_true_norm").alias("type"))
              .agg(F.sum(F.col("strategy_cost").cast("decimal(24,8)")).cast("double").alias("cost")))
    # from here on a row per strategy, split, type and scenario
    each = F.explode(F.array(*[F.struct(F.lit(t).alias("claim_type"), F.lit(float(f)).alias("factor")) for t, f in scenarios]))
    priced = totals.select("*", each.alias("s")).select("*", "s.*")
    cost = F.when(F.col("type") == F.col("claim_type"), F.col("cost") * F.col("factor")).otherwise(F.col("cost"))

    def of_split(split: str):
        return F.round(F.coalesce(F.sum(F.when(F.col("split") == split, cost)), F.lit(0.0)), 2).alias(f"{split}_cost")

    scenario = Window.partitionBy("claim_type", "factor")
    rank = F.row_number().over(scenario.orderBy("val_cost", "strategy")).cast("int")
    usual = costing.rank_strategies(costed).where("rank = 1").select("strategy").scalar()
    return (priced.groupBy("claim_type", "factor", "strategy")
            .agg(of_split("val"), of_split("test"), F.max(F.col("split") == "val").alias("_ranked")).where("_ranked").drop("_ranked")
            .withColumn("val_rank", rank)
            .withColumn("choice_holds", F.first("strategy").over(scenario.orderBy("val_rank")) == usual))


def late_claim_reserve(spark: SparkSession, source_dir: str, first: dt.date = dt.date(2023, 10, 1),
                       end: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Money to set aside per month of occurrence for incidents that are not reported yet.

    Counts what was reported before ``end``. Each month's cost grows by the factors by which the
    costs of older months grew at the same age. Costs reach the driver by month and delay only.
    """
    months = (end.year - first.year) * 12 + end.month - first.month
    known = load_table(spark, source_dir, "incidents").where(
        F.col("incident_id").isNotNull() & F.col("occurred_at").isNotNull()
        & (F.col("reported_at") < F.lit(end).cast("timestamp_ntz")))
    times = known.groupBy("incident_id").agg(F.min("occurred_at").alias("at"), F.min("reported_at").alias("told"))
    prices = latest_reports(known).select("incident_id", claim_cost(normalize_claim_type("incident_type")).alias("cost"))

    def month(c: str):
        return (F.year(c) - first.year) * 12 + F.month(c) - first.month

    cells = (times.join(prices, "incident_id")
             .select(month("at").alias("m"), F.greatest(month("told") - month("at"), F.lit(0)).alias("delay"), "cost")
             .where(F.col("m").between(0, months - 1)).groupBy("m", "delay")
             .agg(F.count(F.lit(1)).alias("incidents"), F.sum(F.col("cost").cast("decimal(24,8)")).cast("double").alias("cost"))
             .collect())

    def reported(m: int, delay: int) -> float:
        return sum(c["cost"] for c in cells if c["m"] == m and c["delay"] <= delay)

    growth = []
    for d in range(months - 1):
        older = range(months - 1 - d)
        before = sum(reported(m, d) for m in older)
        growth.append(sum(reported(m, d + 1) for m in older) / before if before else 1.0)
    rows = []
    for m in range(months):
        age = months - 1 - m
        now = expected = reported(m, age)
        for factor in growth[age:]:
            expected *= factor
        start = dt.date(first.year + (first.month - 1 + m) // 12, (first.month - 1 + m) % 12 + 1, 1)
        rows.append((start, sum(c["incidents"] for c in cells if c["m"] == m), round(now, 2), round(expected, 2),
                     round(round(expected, 2) - round(now, 2), 2)))
    return spark.createDataFrame(rows, "month_start date, incidents long, reported_cost double, expected_cost double, reserve double")


# --- reference SQL (DuckDB) -------------------------------------------------------

STRATEGY_COST_SENSITIVITY_SQL = f"""
WITH {ROW_COSTS_CTE},
sc AS (SELECT * FROM (VALUES {', '.join(f"('{t}', {f}::DOUBLE)" for t, f in SCENARIOS)}) v(claim_type, factor)),
p AS (SELECT claim_type, factor, strategy, split,
             strategy_cost * CASE WHEN y_type_true_norm = claim_type THEN factor ELSE 1 END AS cost FROM costed CROSS JOIN sc),
t AS (SELECT claim_type, factor, strategy, round(coalesce(sum(cost) FILTER (WHERE split = 'val'), 0), 2) AS val_cost,
             round(coalesce(sum(cost) FILTER (WHERE split = 'test'), 0), 2) AS test_cost
      FROM p GROUP BY ALL HAVING count(*) FILTER (WHERE split = 'val') > 0),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY claim_type, factor ORDER BY val_cost, strategy) AS INTEGER) AS val_rank FROM t)
SELECT r.*, w.strategy = (SELECT strategy FROM r WHERE claim_type = 'none' AND val_rank = 1) AS choice_holds
FROM r JOIN r w ON w.claim_type = r.claim_type AND w.factor = r.factor AND w.val_rank = 1
"""

LATE_CLAIM_RESERVE_SQL = f"""
WITH k AS (SELECT * FROM incidents WHERE incident_id IS NOT NULL AND occurred_at IS NOT NULL AND reported_at < TIMESTAMP '2025-01-01'),
one AS (SELECT incident_id, {q.claim_type('incident_type')} AS ct FROM (
          SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY reported_at DESC, incident_type ASC NULLS LAST) AS r FROM k)
        WHERE r = 1),
i AS (SELECT incident_id, date_diff('month', DATE '2023-10-01', min(occurred_at)) AS m,
             greatest(date_diff('month', min(occurred_at), min(reported_at)), 0) AS delay FROM k GROUP BY incident_id),
c AS (SELECT m, delay, {q.claim_cost('ct')} AS cost FROM i JOIN one USING (incident_id) WHERE m BETWEEN 0 AND 14),
tri AS (SELECT a.m, b.d, coalesce((SELECT sum(cost) FROM c WHERE c.m = a.m AND c.delay <= b.d), 0) AS cost
        FROM range(15) a(m) CROSS JOIN range(15) b(d)),
g AS (SELECT x.d, CASE WHEN sum(x.cost) > 0 THEN sum(y.cost) / sum(x.cost) ELSE 1 END AS growth
      FROM tri x JOIN tri y ON y.m = x.m AND y.d = x.d + 1 WHERE 14 - x.m >= x.d + 1 GROUP BY x.d),
e AS (SELECT m, cost, cost * coalesce((SELECT product(growth) FROM g WHERE g.d >= 14 - m), 1) AS expected
      FROM tri WHERE d = 14 - m)
SELECT CAST(DATE '2023-10-01' + to_months(CAST(m AS INTEGER)) AS DATE) AS month_start,
       (SELECT count(*) FROM c WHERE c.m = e.m) AS incidents, round(cost, 2) AS reported_cost, round(expected, 2) AS expected_cost,
       round(round(expected, 2) - round(cost, 2), 2) AS reserve FROM e
"""
