"""Gold streams against the reference SQL of the batch model."""

from __future__ import annotations

import pytest

from strata.plans import gold as G
from tests.oracle import assert_same_rows

CASES = [
    (G.gold_dim_user, G.GOLD_DIM_USER_REFERENCE_SQL),
    (G.gold_dim_artist, G.GOLD_DIM_ARTIST_REFERENCE_SQL),
    (G.gold_dim_track, G.GOLD_DIM_TRACK_REFERENCE_SQL),
    (G.gold_dim_date, G.GOLD_DIM_DATE_REFERENCE_SQL),
    (G.gold_fact_stream, G.GOLD_FACT_STREAM_REFERENCE_SQL),
    (G.scd2_late_changes, G.SCD2_LATE_CHANGES_SQL),
    (G.gold_layer_run, G.GOLD_LAYER_RUN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:5], ids=[c[0].__name__ for c in CASES[:5]])
def test_odd_tables(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_medallion_end_to_end(spark, sf001):
    from strata.plans import pipeline
    assert_same_rows(pipeline.medallion_end_to_end(spark, sf001), sf001,
                     pipeline.MEDALLION_END_TO_END_SQL)


def test_streaming_user_weekly_kpis(spark, sf001):
    from strata.plans import analytics
    assert_same_rows(G.streaming_user_weekly_kpis(spark, sf001), sf001,
                     analytics.USER_WEEKLY_KPIS_SQL)


def test_bounded_state_dedup(spark, sf001):
    from strata.plans import silver
    got = silver.bounded_state_dedup(spark, sf001)
    plays = spark.read.parquet(f"{sf001}/fact_stream.parquet")
    assert got.where("stream_id IS NOT NULL").count() == plays.where("stream_id IS NOT NULL").select(
        "stream_id").distinct().count() < plays.count()
    assert got.exceptAll(plays).count() == 0


def test_repeats_within_a_batch_end_after_the_delay(spark, tmp_path):
    from strata.streaming.kpis import append_new_rows, read_appended
    rows = spark.sql("""SELECT id, CAST(time AS TIMESTAMP) AS time FROM VALUES
        (1, '2024-01-01 00:00:00'), (1, '2024-01-01 20:00:00'), (1, '2024-01-02 16:00:00'), (1, '2024-01-03 16:00:00'),
        (2, '2024-01-01 00:00:00'), (2, '2024-01-03 00:00:00'), (2, '2024-01-03 00:00:00'), (3, NULL), (3, NULL),
        (3, '2024-01-01 00:00:00'), (NULL, NULL), (NULL, NULL) AS t(id, time)""")
    append_new_rows(spark, rows, 0, str(tmp_path / "plays"), "id", "time")
    got = read_appended(spark, str(tmp_path / "plays"), rows.schema).selectExpr("id", "date_format(time, 'dd HH') AS time")
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, [
        (1, "01 00"), (1, "02 16"), (2, "01 00"), (2, "03 00"), (3, None), (3, "01 00"), (None, None), (None, None)]))
