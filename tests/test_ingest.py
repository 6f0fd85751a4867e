"""Ingest jobs: reference SQL at sf0.01 plus hand-made watermark cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import ingest as I
from strata.session import RECOMMENDED_CONF, configure
from strata.sources import fs
from strata.sources.ingest import  extract
from tests.oracle import assert_same_rows

CASES = [
    (I.ingest_all_tables, I.INGEST_ALL_TABLES_SQL),
    (I.ingest_one_table, I.INGEST_ONE_TABLE_SQL),
    (I.incremental_extract, I.INCREMENTAL_EXTRACT_SQL),
    (I.backfill_extract, I.BACKFILL_EXTRACT_SQL),
    (I.watermark_roundtrip, I.WATERMARK_ROUNDTRIP_SQL),
    (I.empty_load_skip, I.EMPTY_LOAD_SKIP_SQL),
    (I.bronze_parquet_sink, I.BRONZE_PARQUET_SINK_SQL),
    (I.source_table_scan, I.SOURCE_TABLE_SCAN_SQL),
    (I.ingest_retry_after_failure, I.INGEST_RETRY_AFTER_FAILURE_SQL),
    (I.typed_source_load, I.TYPED_SOURCE_LOAD_SQL),
    (I.rows_missed_by_watermark, I.ROWS_MISSED_BY_WATERMARK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def _changes(spark):
    rows = [(1, dt.datetime(2020, 1, 9)), (2, dt.datetime(2020, 1, 10)),
            (3, dt.datetime(2020, 1, 11)), (4, None)]
    return spark.createDataFrame(rows, "k bigint, ts timestamp_ntz")


def test_strict_greater_and_null(spark):
    got = extract(_changes(spark), "ts", "2020-01-10 00:00:00").collect()
    assert [r.k for r in got] == [3]


def test_jdbc_filter_is_pushed(spark, sf001):
    df = I.source_table_scan(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "updated_at" in plan.split("PushedFilters")[1][:300]


def test_multi_run_schedule(spark, sf001):
    got = I.multi_run_incremental_ingest(spark, sf001).orderBy("run_cut").collect()
    assert len(got) == 82
    marks = [r.watermark_after for r in got]
    assert marks == sorted(marks)
    plays = spark.read.parquet(f"{sf001}/fact_stream.parquet")
    # each run copies exactly the rows committed since the previous run past the old watermark
    prev_cut, prev_mark = None, dt.datetime(2025, 12, 1)
    for r in got[:10]:
        window = plays.where(F.col("loaded_at") <= F.lit(r.run_cut))
        if prev_cut is not None:
            window = window.where(F.col("loaded_at") > F.lit(prev_cut))
        expected = window.where(F.col("stream_timestamp") > F.lit(prev_mark)).count()
        assert r.rows_copied == expected
        prev_cut, prev_mark = r.run_cut, r.watermark_after


def test_configure_sets_every_setting(spark):
    session = spark.newSession()
    configure(session)
    assert {key: session.conf.get(key) for key in RECOMMENDED_CONF} == RECOMMENDED_CONF
