"""Bucketed tables: what an update rewrites, removes and shows."""

from __future__ import annotations

import os

from strata.operators import scd
from strata.session import Workspace
from strata.streaming import buckets
from strata.streaming.gold import CdcTarget, apply_batch

SCHEMA = "k int, seq int, v string"


def make_target(ws, **kwargs):
    return CdcTarget("t", "", ws.table("gold", "t"), ws.path("gold", "t"), ws.path("cp"), ["k"], "seq", **kwargs)


def test_one_key_batch_rewrites_one_bucket(spark):
    target = make_target(Workspace.create(spark, "buckets"), buckets=8)
    rows = [(k, 1, "a") for k in range(200)]
    apply_batch(spark, target, spark.createDataFrame(rows, SCHEMA), 0)
    before = target.store(spark).manifest()
    assert len(before.folders) == 8
    reader = spark.read.table(target.table)
    apply_batch(spark, target, spark.createDataFrame([(5, 2, "b")], SCHEMA), 1)
    after = target.store(spark).manifest()
    assert after.number == before.number + 1
    assert len(set(after.folders.items()) - set(before.folders.items())) == 1
    assert reader.count() == 200  # a query that began before still finds its files
    assert {tuple(r) for r in spark.read.table(target.table).where("k = 5").collect()} == {
        (5, 1, "a", 1, 2), (5, 2, "b", 2, None)}
    assert spark.read.table(target.table).count() == 201


def test_folders_that_no_recent_version_needs_are_removed(spark):
    target = make_target(Workspace.create(spark, "removal"), buckets=1, scd_type=1)
    for batch in range(6):
        apply_batch(spark, target, spark.createDataFrame([(1, batch, "v")], SCHEMA), batch)
    held = [f for f in os.listdir(target.root) if f.startswith("rows_")
            and any(name.startswith(buckets.BUCKET_COL) for name in os.listdir(os.path.join(target.root, f)))]
    assert len(held) == buckets.KEPT_VERSIONS
    assert [tuple(r) for r in spark.read.table(target.table).collect()] == [(1, 5, "v")]
    apply_batch(spark, target, spark.createDataFrame([(None, 1, "v"), (1, None, "v")], SCHEMA), 6)
    assert target.store(spark).last_batch() == 6 and spark.read.table(target.table).count() == 1


def test_deletes_end_versions_in_any_order(spark):
    changes = [(1, 10, "a"), (1, 20, "gone"), (1, 30, "b"), (1, 5, "gone"), (2, 1, "a"), (2, 2, "gone"), (3, 1, "gone")]
    want = {(1, 10, "a", 10, 20), (1, 30, "b", 30, None), (2, 1, "a", 1, 2)}
    for order in (changes, changes[::-1], changes[3:] + changes[:3]):
        target = make_target(Workspace.create(spark, "deletes"), buckets=2, deletes="v = 'gone'")
        for batch, change in enumerate([order[:3], order[3:], order[:2]]):
            apply_batch(spark, target, spark.createDataFrame(change, SCHEMA), batch)
        assert {tuple(r) for r in spark.read.table(target.table).collect()} == want
        assert {tuple(r) for r in target.store(spark).read_rows().collect()} == want


def test_table_without_rows(spark):
    target = make_target(Workspace.create(spark, "no_rows"))
    apply_batch(spark, target, spark.createDataFrame([], SCHEMA), 0)
    assert spark.read.table(target.table).collect() == [] == target.store(spark).read_rows().collect()
    apply_batch(spark, target, spark.createDataFrame([(1, 1, "a")], SCHEMA), 1)
    assert spark.read.table(target.table).count() == 1


def test_rows_gathered_by_key_are_stored_without_another_shuffle(spark):
    ws, jobs = Workspace.create(spark, "gathered"), {}
    rows = scd.latest_per_key(spark.range(1000).selectExpr("int(id % 300) AS k", "int(id) AS seq", "'a' AS v"), "k", "seq")
    for gathered in (False, True):
        table = buckets.BucketedTable(spark, ws.table("gold", f"t_{gathered}"), ws.path("gold", f"t_{gathered}"), ["k"], 4)
        spark.sparkContext.setJobGroup(table.root, "store rows")
        folder = table.stage(rows, gathered)
        jobs[gathered] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(table.root))
        assert table.read_staged(folder, rows.schema).exceptAll(rows).count() == 0
    assert jobs[True] < jobs[False]
