"""Listener jobs, late rows and the quarantine against reference SQL and the source rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators import listeners as O
from strata.plans import listeners as L
from strata.plans import quality as Q
from strata.sources.tables import ENTITIES, read_table
from tests.oracle import assert_same_rows

CASES = [
    (L.play_time_subscription_kpis, L.PLAY_TIME_SUBSCRIPTION_KPIS_SQL),
    (L.weekly_listener_retention, L.WEEKLY_LISTENER_RETENTION_SQL),
    (L.yearly_listener_recap, L.YEARLY_LISTENER_RECAP_SQL),
    (L.device_listen_normalized, L.DEVICE_LISTEN_NORMALIZED_SQL),
    (L.artist_genre_changes_per_month, L.ARTIST_GENRE_CHANGES_PER_MONTH_SQL),
    (Q.late_rows_per_day, Q.LATE_ROWS_PER_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)
    assert_same_rows(job(spark, odd), odd, sql)


def test_quarantined_rows_can_be_restored(spark, odd):
    quarantine = Q.quarantine_rejected_rows(spark, odd)
    for e in ENTITIES:
        source = read_table(spark, odd, e.table)
        rejected = source.where(F.col(e.key).isNull() | F.col(e.sequence).isNull())
        restored = quarantine.where(F.col("table_name") == e.table).select(
            F.from_json("record", source.schema).alias("row")).select("row.*")
        assert sorted(map(repr, restored.collect())) == sorted(map(repr, rejected.collect()))
    assert quarantine.where("not missing_key and not missing_change").isEmpty()


def test_retention_without_a_later_week_or_without_plays(spark):
    plays = spark.sql("select 1L as user_id, timestamp_ntz'2025-01-01 10:00:00' as stream_timestamp")
    assert O.weekly_retention(plays).collect() == []
    assert O.weekly_retention(plays.where("false")).collect() == []


def test_devices_differ_by_inner_white_space_only(spark):
    rows = [("　Smart TV ", 10), ("smart tv", 30), ("smart  tv", 5), (" \t", None), (None, 1)]
    got = O.avg_listen_per_device(spark.createDataFrame(rows, "device_type string, listen_duration int"))
    assert {tuple(r) for r in got.collect()} == {("smart tv", 20.0), ("smart  tv", 5.0), ("", None), (None, 1.0)}


def test_recap_groups_plays_without_names(spark):
    plays = spark.createDataFrame([(1, 7, 5, 10), (2, 7, 5, None), (3, 7, 6, 1), (4, 8, None, 2)],
                                  "stream_id long, user_id long, track_id long, listen_duration int") \
        .selectExpr("*", "timestamp_ntz'2025-03-01 00:00:00' AS stream_timestamp")
    tracks = spark.createDataFrame([(5, "Five", 1), (6, "Six", 2)], "track_id long, track_name string, artist_id long")
    artists = spark.createDataFrame([(1, "One")], "artist_id long, artist_name string")
    recap = O.yearly_recap(plays, tracks, artists)
    assert sorted(map(tuple, recap.collect()), key=lambda r: r[1]) == [
        (2025, 7, 3, 11, 2, 5, "Five", 1, "One"), (2025, 8, 1, 2, 0, None, None, None, None)]
    plan = recap._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.split("\n") if "Aggregate" in line and "track_name" in line]
