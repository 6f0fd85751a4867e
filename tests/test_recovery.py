"""Streams over tables of many files, sessions that restart and runs that stop half-way."""

from __future__ import annotations

import os

import pytest

from strata.plans import silver
from strata.session import Workspace
from strata.sources.tables import STREAM, USER
from strata.streaming import gold, kpis
from strata.streaming.buckets import BucketedTable
from strata.streaming.silver import FileSource


@pytest.fixture()
def part_files(spark, sf0001, tmp_path):
    """User and play tables stored as folders of part files."""
    for table in ("dim_user", "fact_stream"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(
            str(tmp_path / f"{table}.parquet"))
    return str(tmp_path)


def test_tables_of_part_files_are_streamed_whole(spark, sf0001, part_files):
    for job, table in ((silver.silver_fact, "fact_stream"), (silver.table_append_sink, "fact_stream")):
        want = spark.read.parquet(f"{sf0001}/{table}.parquet")
        got = job(spark, part_files)
        assert got.count() == want.count()
        assert got.exceptAll(want.select(got.columns)).isEmpty()
    one, many = silver.silver_user(spark, sf0001), silver.silver_user(spark, part_files)
    assert one.count() == many.count()


def test_old_files_are_read(spark, tmp_path):
    folder = str(tmp_path / "landing")
    for start in (0, 3):
        spark.range(start, start + 3).coalesce(1).write.mode("append").parquet(folder)
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    os.utime(os.path.join(folder, parts[0]), (10 ** 9, 10 ** 9))
    ws = Workspace.create(spark, "old_files")
    stream = FileSource(folder).stream(spark, spark.read.parquet(folder).schema, max_files_per_trigger=1)
    stream.writeStream.format("parquet").option("checkpointLocation", ws.path("cp")) \
        .trigger(availableNow=True).start(ws.path("out")).awaitTermination()
    assert spark.read.parquet(ws.path("out")).count() == 6


@pytest.mark.parametrize("scd_type", [1, 2])
def test_target_outlives_the_catalog(spark, scd_type):
    ws = Workspace.create(spark, "restart")
    log = ws.table("staging", "log")

    def target():
        return gold.CdcTarget("t", log, ws.table("gold", "t"), ws.path("gold", "t"), ws.path("cp"),
                              ["k"], "seq", scd_type)

    for batch, rows in enumerate([[(1, 1, "a"), (2, 1, "b")], [(2, 2, "c")]]):
        new = spark.createDataFrame(rows, "k int, seq int, v string")
        new.write.mode("append").option("path", ws.path("log")).saveAsTable(log.replace("`", ""))
        gold.apply_batch(spark, target(), new, batch)
        spark.sql(f"DROP VIEW {target().table}")  # as in a new session with an in-memory catalog
    want = {(1, 1, "a"), (2, 2, "c")} if scd_type == 1 else {(1, 1, "a"), (2, 1, "b"), (2, 2, "c")}
    assert {(r.k, r.seq, r.v) for r in gold.finish_target(spark, target()).collect()} == want
    assert {(r.k, r.seq, r.v) for r in spark.read.table(target().table).collect()} == want
    assert target().store(spark).last_batch() == 1


@pytest.mark.parametrize("stop", [1, 2, 3])
def test_weekly_kpis_after_a_stop_between_publishes(spark, sf0001, monkeypatch, stop):
    ws = Workspace.create(spark, "kpi_stop")

    def target(name, entity, scd_type):
        return gold.CdcTarget(name, ws.table("staging", name), ws.table("gold", name), ws.path("gold", name),
                              ws.path("cp", name), [entity.key], entity.sequence, scd_type)

    def table(name, key, buckets):
        return BucketedTable(spark, ws.table("gold", name), ws.path("gold", name), [key], buckets)

    state = kpis.WeeklyKpiState(target("plays", STREAM, 1), target("users", USER, 2),
                                table("cells", "user_id", 4), table("kpis", "year", 1))
    users = spark.read.parquet(f"{sf0001}/dim_user.parquet")
    kpis.apply_users(spark, state, users, 0)
    plays = spark.read.parquet(f"{sf0001}/fact_stream.parquet").where("stream_timestamp is not null")
    early = plays.where("stream_timestamp < timestamp_ntz'2025-08-01'")
    late = plays.where("not stream_timestamp < timestamp_ntz'2025-08-01'")
    kpis.apply_plays(spark, state, early, 0)

    calls, publish = [], BucketedTable.publish

    def stopping(*args):
        calls.append(args)
        if len(calls) == stop:
            raise RuntimeError("stopped")
        publish(*args)

    monkeypatch.setattr(BucketedTable, "publish", stopping)
    with pytest.raises(RuntimeError):
        kpis.apply_plays(spark, state, late, 1)
    monkeypatch.undo()
    kpis.apply_plays(spark, state, late, 1)
    want = kpis.kpis_from_cells(
        kpis.cells_of(kpis.with_cell(gold.scd.latest_per_key(plays, [STREAM.key], STREAM.sequence))),
        gold.scd.open_versions(spark.read.table(state.users.table)))
    # In a new session, the newest figures are found again.
    spark.sql(f"DROP VIEW {state.kpis.name}")
    got = table("kpis", "year", 1).read_rows()
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()
