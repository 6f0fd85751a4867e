"""Silver streams: reference SQL where the result is fixed, row checks where a
deduplication survivor may be any of its pair's rows."""

from __future__ import annotations

import pytest

from strata.plans import silver as V
from strata.sources.tables import USER, read_entity
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (V.silver_track, V.SILVER_TRACK_REFERENCE_SQL),
    (V.silver_date, V.SILVER_DATE_SQL),
    (V.silver_fact, V.SILVER_FACT_SQL),
    (V.silver_layer_run, V.SILVER_LAYER_RUN_SQL),
    (V.table_append_sink, V.TABLE_APPEND_SINK_SQL),
    (V.table_stream_source, V.TABLE_STREAM_SOURCE_SQL),
    (V.file_stream_source, V.FILE_STREAM_SOURCE_SQL),
    (V.per_table_schema_isolation, V.PER_TABLE_SCHEMA_ISOLATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


def _check_pairs(spark, folder, df, keys):
    source = read_entity(spark, folder, USER)
    assert df.columns == source.columns
    _, expected = duckdb_rows(folder, f"SELECT DISTINCT {', '.join(keys)} FROM dim_user")
    got = [tuple(r) for r in df.select(*keys).collect()]
    assert len(got) == len(set(got)) == len(expected)
    assert set(got) == set(expected)
    assert df.exceptAll(source.distinct()).count() == 0


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_silver_user_pairs(spark, folder_name):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    _check_pairs(spark, folder, V.silver_user(spark, folder), ["user_id", "updated_at"])


def test_silver_resume_after_stop(spark, sf001):
    _check_pairs(spark, sf001, V.silver_resume_after_stop(spark, sf001),
                 ["user_id", "updated_at"])


def test_silver_user_key_only(spark, sf001):
    _check_pairs(spark, sf001, V.silver_user_key_only(spark, sf001), ["user_id"])
