"""KPI jobs against their reference SQL at sf0.01."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from strata.operators import analytics as A
from strata.plans import analytics as P
from strata.plans.model import SourceModel
from tests.oracle import assert_same_rows

CASES = [
    (P.user_weekly_kpis, P.USER_WEEKLY_KPIS_SQL),
    (P.user_weekly_kpis_iso_year, P.USER_WEEKLY_KPIS_ISO_YEAR_SQL),
    (P.top_tracks_per_country, P.TOP_TRACKS_PER_COUNTRY_SQL),
    (P.most_streamed_tracks_per_week, P.MOST_STREAMED_TRACKS_PER_WEEK_SQL),
    (P.avg_listen_duration_per_device, P.AVG_LISTEN_DURATION_PER_DEVICE_SQL),
    (P.daily_active_users, P.DAILY_ACTIVE_USERS_SQL),
    (P.listen_by_duration_flag, P.LISTEN_BY_DURATION_FLAG_SQL),
    (P.top_artists_per_country, P.TOP_ARTISTS_PER_COUNTRY_SQL),
    (P.subscription_changes_per_month, P.SUBSCRIPTION_CHANGES_PER_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_odd_tables(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_refresh_works_out_the_plays_once(spark, sf0001, monkeypatch):
    shared = {}

    def look(ws, frames):
        shared.update({name: "InMemoryTableScan" in f._jdf.queryExecution().executedPlan().toString()
                       for name, f in frames.items()})
        return frames
    monkeypatch.setattr(P, "refresh_kpis", look)
    P.refresh_from_source(None, SourceModel(spark, sf0001))
    assert all(shared[name] for name in ("user_weekly_kpis", "top_tracks_per_country", "avg_listen_duration_per_device"))


def test_plays_are_shuffled_by_listener_once(spark, capsys):
    plays = spark.createDataFrame([(1, 5, 30, datetime(2025, 1, 6)), (1, 5, None, datetime(2025, 1, 7)), (None, 5, 9, None)],
                                  "user_id long, track_id long, listen_duration int, stream_timestamp timestamp_ntz")
    users = spark.createDataFrame([(1, "free", "SE"), (2, "free", "SE")], "user_id long, subscription_type string, country string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for kpi, row in ((A.user_weekly_kpis, (2025, 2, "free", 1, 2, 30)), (A.top_tracks_per_country, ("SE", 5, 2, 1))):
            kpi(plays, users).explain()
            shuffles = re.findall(r"Exchange hashpartitioning\((\w+)", capsys.readouterr().out)
            assert shuffles.count("user_id") == 2 and len(shuffles) <= 4, shuffles
            assert [tuple(r) for r in kpi(plays, users).collect()] == [row]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
