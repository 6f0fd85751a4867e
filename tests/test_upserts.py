"""Changes merged into a table that keeps the latest row per key."""

from __future__ import annotations

from strata.operators import scd
from strata.session import Workspace
from strata.streaming.gold import CdcTarget, stage_upsert

SCHEMA = "v string, k bigint, seq bigint, w int"
STORED = [("a", 1, 5, 1), ("b", 2, 5, None), (None, 3, 5, 1), ("d", 4, 5, 9), ("é", 5, 5, 1)]
CHANGES = [("z", 1, 4, 1), ("b", 2, 5, 0), ("", 3, 5, None), ("d", 4, 6, None), ("d", 4, 6, 2), ("z", 6, 1, 1),
           ("z", None, 9, 1), ("z", 1, None, 1)]


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_upsert_keeps_the_row_that_one_pass_over_everything_keeps(spark):
    stored, changes = spark.createDataFrame(STORED, SCHEMA), spark.createDataFrame(CHANGES, SCHEMA)
    got = scd.upsert(stored, changes, "k", "seq")
    want = scd.latest_per_key(stored.unionByName(changes), "k", "seq")
    assert got.count() == 6 and rows(got.select(stored.columns)) == rows(want)
    assert {r.k for r in got.where(scd.CHANGED).collect()} == {1, 2, 3, 4, 6}
    assert rows(got.where(f"{scd.BEFORE} IS NOT NULL").select(f"{scd.BEFORE}.*")) == set(STORED[:4])
    assert rows(scd.upsert(None, changes, "k", "seq").select(stored.columns)) == rows(scd.latest_per_key(changes, "k", "seq"))


def test_what_a_batch_changed_is_known_without_another_join(spark):
    ws = Workspace.create(spark, "upserts")
    target = CdcTarget("t", "", ws.table("gold", "t"), ws.path("t"), "", ["k"], "seq", 1)
    stage_upsert(spark, target, spark.createDataFrame(STORED, SCHEMA)).publish(0)
    upsert = stage_upsert(spark, target, spark.createDataFrame(CHANGES, SCHEMA))
    assert rows(upsert.old) == set(STORED[:4])
    assert rows(upsert.new) == {("a", 1, 5, 1), ("b", 2, 5, 0), ("", 3, 5, None), ("d", 4, 6, 2), ("z", 6, 1, 1)}
    for changed in (upsert.new, upsert.old):
        assert "Join" not in changed._jdf.queryExecution().optimizedPlan().toString()
    upsert.publish(1)
    assert spark.read.table(target.table).columns == ["v", "k", "seq", "w"] and target.store(spark).read_rows().count() == 6
