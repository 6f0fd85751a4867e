"""Tables that later runs continue: stored KPIs, dashboards, silver tables, deduplicated plays."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import analytics as P
from strata.plans import silver as V
from strata.session import Workspace
from strata.sources import schemas
from strata.sources.schemas import SourceReplacedError
from strata.sources.tables import STREAM
from strata.streaming import silver as S
from strata.streaming.silver import FileSource
from tests.oracle import assert_same_rows, duckdb_rows

DASHBOARDS = [
    (P.weekly_user_summary_dashboard, "user_weekly_kpis", P.USER_WEEKLY_KPIS_SQL,
     lambda r: (r.week, r.subscription_type is not None, r.subscription_type or "")),
    (P.top_tracks_dashboard, "top_tracks_per_country", P.TOP_TRACKS_PER_COUNTRY_SQL,
     lambda r: (r.country is not None, r.country or "", r.rank)),
    (P.avg_listen_duration_dashboard, "avg_listen_duration_per_device", P.AVG_LISTEN_DURATION_PER_DEVICE_SQL,
     lambda r: (r.device_type is not None, r.device_type or "")),
    (P.most_streamed_weekly_dashboard, "most_streamed_tracks_per_week", P.MOST_STREAMED_TRACKS_PER_WEEK_SQL, None),
]


def forget(spark, ws, layer, name):
    """Drop the catalog entry only, as a new session with a fresh catalog would lack it."""
    spark.sql(f"DROP TABLE {ws.table(layer, name)}")


@pytest.mark.parametrize("dashboard,table,sql,order", DASHBOARDS, ids=[d[1] for d in DASHBOARDS])
def test_dashboard_reads_the_stored_kpi(spark, sf0001, dashboard, table, sql, order):
    ws = Workspace.open(spark, sf0001)
    getattr(P, table)(spark, sf0001)
    getattr(P, table)(spark, sf0001)
    assert spark.sql(f"SHOW TABLES IN `{ws.database('gold')}` LIKE '{table}'").count() == 1
    for _ in range(2):
        shown = dashboard(spark, sf0001)
        assert all("fact_stream" not in path for path in shown.inputFiles())
        assert_same_rows(shown, sf0001, sql)
        rows = shown.collect()
        assert order is None or rows == sorted(rows, key=order)
        forget(spark, ws, "gold", table)


def test_refresh_replaces_stored_kpis(spark, sf0001):
    assert_same_rows(P.refresh_stored_kpis(spark, sf0001), sf0001, P.USER_WEEKLY_KPIS_SQL)


def test_second_silver_run_appends_nothing(spark, sf0001):
    _, pairs = duckdb_rows(sf0001, "SELECT DISTINCT artist_id, updated_at FROM dim_artist")
    assert V.silver_artist(spark, sf0001).count() == len(pairs)
    assert V.silver_artist(spark, sf0001).count() == len(pairs)
    forget(spark, Workspace.open(spark, sf0001), "silver", "silver_artist")
    assert V.silver_artist(spark, sf0001).count() == len(pairs)


def test_dedup_drops_repeats_and_keeps_late_plays(spark, tmp_path):
    def land(*plays):
        rows = [(key, 1, track, 0, 1, "phone", time, dt.datetime(2025, 6, 1)) for key, track, time in plays]
        spark.createDataFrame(rows, STREAM.schema).write.mode("append").parquet(str(tmp_path / "plays"))

    ws = Workspace.create(spark, "dedup_test")
    source = FileSource(str(tmp_path / "plays"))
    noon = dt.datetime(2025, 6, 1, 12)
    land((1, 10, noon), (1, 10, noon), (2, 10, None), (None, 10, noon), (None, 11, noon))
    V.dedup_plays(spark, source, ws)
    land((1, 20, noon + dt.timedelta(hours=2)), (3, 20, noon - dt.timedelta(days=40)), (2, 20, None), (4, 20, None))
    got = V.dedup_plays(spark, source, ws)
    assert sorted((r.stream_id or 0, r.track_id) for r in got.collect()) == [
        (0, 10), (0, 11), (1, 10), (2, 10), (3, 20), (4, 20)]
    assert V.dedup_plays(spark, source, ws).count() == 6


def test_replaced_and_removed_source_files_are_noticed(spark, sf0001, tmp_path):
    source = spark.read.parquet(f"{sf0001}/dim_date.parquet")
    source.limit(100).coalesce(1).write.parquet(str(tmp_path / "part"))
    one = tmp_path / "one" / "dim_date.parquet"
    one.parent.mkdir()

    def deliver(rows):
        folder = tmp_path / f"delivery_{rows.count()}"
        rows.coalesce(1).write.parquet(str(folder))
        one.write_bytes(next(folder.glob("part-*")).read_bytes())

    deliver(source.limit(100))
    assert V.silver_date(spark, str(one.parent)).count() == 100
    deliver(source)
    for _ in range(2):
        assert V.silver_date(spark, str(one.parent)).count() == source.count()
    many = str(tmp_path / "many")
    source.limit(50).write.parquet(f"{many}/dim_date.parquet")
    assert V.silver_date(spark, many).count() == 50
    source.limit(70).write.mode("append").parquet(f"{many}/dim_date.parquet")
    assert V.silver_date(spark, many).count() == 120
    source.write.mode("overwrite").parquet(f"{many}/dim_date.parquet")
    assert V.silver_date(spark, many).count() == source.count()


def test_stream_refuses_a_replaced_load(spark, tmp_path):
    ws = Workspace.create(spark, "replaced_load")
    folder = tmp_path / "loads"
    spark.range(3).coalesce(1).write.parquet(str(folder))
    flow = S.SilverFlow("loads", FileSource(str(folder)), ws.table("silver", "loads"), ws.path("silver", "loads"),
                        ws.path("cp"), ws.path("schemas"))
    S.run(spark, flow)
    part = next(folder.glob("part-*"))
    part.write_bytes(part.read_bytes() + b" ")
    with pytest.raises(SourceReplacedError):
        S.run(spark, flow)


def test_only_new_files_are_asked_for_their_schema(spark, tmp_path, monkeypatch):
    asked = []
    infer = schemas.infer_schema
    monkeypatch.setattr(schemas, "infer_schema", lambda s, paths, glob=None: asked.append(paths) or infer(s, paths, glob))
    store = schemas.SchemaStore(spark, str(tmp_path / "schema"))
    bronze = str(tmp_path / "bronze")
    spark.range(3).write.parquet(f"{bronze}/load1")
    assert schemas.evolve(spark, bronze, store).names == ["id"]
    spark.range(3).selectExpr("id", "'x' AS added").write.parquet(f"{bronze}/load2")
    for _ in range(2):
        assert schemas.evolve(spark, bronze, store).names == ["id", "added"]
    assert asked == [[bronze], [f"{bronze}/load2"]]


def test_greatest_row_of_a_pair_stays(spark, tmp_path):
    ws = Workspace.create(spark, "pairs")
    flow = S.SilverFlow("pairs", FileSource(str(tmp_path / "in")), ws.table("silver", "pairs"), ws.path("silver", "pairs"),
                        ws.path("cp"), ws.path("schemas"), dedup_keys=["k", "t"])
    for rows in ([(1, 1, "a"), (1, 1, "b"), (1, 1, None), (None, None, "x"), (None, None, "y")],
                 [(1, 1, "c"), (None, None, "z"), (1, None, "n"), (2, 1, "m")]):
        spark.createDataFrame(rows, "k int, t int, v string").repartition(3).write.mode("append").parquet(str(tmp_path / "in"))
        S.run(spark, flow)
    S.run(spark, flow)
    got = [tuple(r) for r in spark.read.table(flow.table).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, [(1, 1, "b"), (None, None, "y"), (1, None, "n"), (2, 1, "m")]))


def test_drifting_loads_are_rescued_once(spark, tmp_path):
    ws = Workspace.create(spark, "rescue")
    schema = spark.range(0).selectExpr("id", "CAST(id AS INT) AS n").schema
    flow = S.SilverFlow("rescue", FileSource(str(tmp_path / "in")), ws.table("silver", "rescue"),
                        ws.path("silver", "rescue"), ws.path("cp"), "", schema=schema, rescue=True)
    (tmp_path / "in").mkdir()
    S.run(spark, flow)
    assert spark.read.table(flow.table).count() == 0
    loads = [["id", "CAST(id AS INT) AS n"], ["id", "IF(id = 1, 'x', '7') AS n", "'new' AS more"], ["CAST(id AS STRING) AS id"]]
    for number, columns in enumerate(loads):
        spark.range(1, 3).selectExpr(*columns).write.parquet(str(tmp_path / "in" / f"load{number}"))
        if number != 1:
            S.run(spark, flow)
    S.append_rescued(spark, flow, spark.createDataFrame([], "path string"), 0)
    assert sorted(map(repr, map(tuple, spark.read.table(flow.table).collect()))) == sorted(map(repr, [
        (1, 1, None), (2, 2, None), (1, None, '{"n":"x","more":"new"}'), (2, 7, '{"more":"new"}'),
        (1, None, None), (2, None, None)]))
