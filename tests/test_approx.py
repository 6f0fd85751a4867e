"""Sketch aggregates are checked against exact answers computed in Spark."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.operators import approx as A
from strata.plans import analytics as P
from strata.plans import approx as X
from strata.plans.model import SourceModel


def test_weekly_active_users_within_bound(spark, sf001):
    est = X.approx_weekly_active_users(spark, sf001)
    exact = P.user_weekly_kpis(spark, sf001)
    e = exact.withColumnRenamed("total_streams", "exact_streams")
    cond = [est[c].eqNullSafe(e[c]) for c in ("year", "week", "subscription_type")]
    joined = est.join(e, cond, "full").collect()
    assert joined
    for r in joined:
        assert r.total_streams is not None and r.weekly_active_users is not None
        assert r.total_streams == r.exact_streams
        assert abs(r.approx_active_users - r.weekly_active_users) <= 0.05 * r.weekly_active_users


def test_distinct_listeners_within_bound(spark, sf001):
    plays = SourceModel(spark, sf001).plays().where(F.col("user_id").isNotNull())
    exact = plays.groupBy("track_id").agg(F.count_distinct("user_id").alias("n"),
                                          F.count(F.lit(1)).alias("p"))
    est = X.approx_distinct_listeners_per_track(spark, sf001)
    rows = est.join(exact, est.track_id.eqNullSafe(exact.track_id), "full").collect()
    assert rows
    for r in rows:
        assert r.plays == r.p
        assert abs(r.approx_listeners - r.n) <= 0.05 * r.n


def test_percentile_rank_bounds(spark, sf001):
    est = {r.device_type: r for r in X.approx_listen_duration_percentiles(spark, sf001).collect()}
    plays = SourceModel(spark, sf001).plays()
    values = {}
    for r in plays.select("device_type", "listen_duration").collect():
        values.setdefault(r.device_type, []).append(r.listen_duration)
    assert set(est) == set(values)
    for device, vals in values.items():
        vals = sorted(v for v in vals if v is not None)
        n = len(vals)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(est[device], name)
            if n == 0:
                assert v is None
                continue
            assert v in vals
            below = sum(1 for x in vals if x < v)
            at_or_below = sum(1 for x in vals if x <= v)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_sketches_of_small_groups_stay_small(spark):
    """One task can hold the sketches of far more keys than it could at their full size."""
    rows = spark.range(200_000).selectExpr("id % 50000 AS k", "id AS v").coalesce(1)
    est = A.approx_distinct_per_key(rows, "k", "v", "n", "rows")
    assert est.agg(F.min("n"), F.max("n"), F.sum("rows")).first()[:] == (4, 4, 200_000)
    plan = est._jdf.queryExecution().executedPlan().toString()
    assert "hllsketchagg" in plan.replace("_", "").lower()
