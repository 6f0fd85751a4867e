"""Quality jobs and dimension read-outs against their reference SQL."""

from __future__ import annotations

import pytest

from strata.plans import dimensions as D
from strata.plans import quality as Q
from strata.sources.tables import USER, read_entity
from tests.oracle import assert_same_rows

CASES = [
    (Q.primary_key_violations, Q.PRIMARY_KEY_VIOLATIONS_SQL),
    (Q.email_validity, Q.EMAIL_VALIDITY_SQL),
    (Q.expectation_failure_counts, Q.EXPECTATION_FAILURE_COUNTS_SQL),
    (Q.orphan_plays, Q.ORPHAN_PLAYS_SQL),
    (Q.date_key_mismatches, Q.DATE_KEY_MISMATCHES_SQL),
    (D.current_users, D.CURRENT_USERS_REFERENCE_SQL),
    (D.closed_track_versions, D.CLOSED_TRACK_VERSIONS_SQL),
    (D.track_key_history, D.TRACK_KEY_HISTORY_SQL),
    (D.star_join_plays, D.STAR_JOIN_PLAYS_SQL),
    (D.plays_with_versions_at_play_time, D.PLAYS_WITH_VERSIONS_AT_PLAY_TIME_SQL),
    (D.scd2_with_untracked_columns, D.SCD2_WITH_UNTRACKED_COLUMNS_SQL),
    (D.layer_row_counts, D.LAYER_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_uppercase_user_names_leaves_the_rest(spark, odd):
    source = read_entity(spark, odd, USER)
    got = Q.uppercase_user_names(spark, odd)
    assert got.columns == source.columns
    expected = sorted((repr(r.asDict() | {"user_name": r.user_name and r.user_name.upper()}) for r in source.collect()))
    assert sorted(repr(r.asDict()) for r in got.collect()) == expected
