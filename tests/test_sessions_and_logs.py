"""Listening sessions, the rule log and recovery of missed rows, for any split into batches."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from strata.operators.reconcile import missing_rows
from strata.plans import ingest, listeners, quality
from strata.session import Workspace
from strata.sources.tables import STREAM
from strata.streaming import sessions
from strata.streaming.buckets import BucketedTable
from strata.streaming.gold import scd
from strata.streaming.rule_log import KEYS, add_counts, count_rules
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("job,sql", [
    (listeners.listening_sessions, listeners.LISTENING_SESSIONS_SQL),
    (quality.rule_counts_per_load, quality.RULE_COUNTS_PER_LOAD_SQL)], ids=["sessions", "rules"])
def test_matches_reference_sql(spark, sf0001, odd, job, sql):
    assert_same_rows(job(spark, sf0001), sf0001, sql)
    assert_same_rows(job(spark, odd), odd, sql)


def test_sessions_merge_split_and_move_between_batches(spark):
    start, rng = dt.datetime(2025, 1, 1, 23), random.Random(3)
    plays = [(rng.randrange(25), rng.choice([1, 1, 2, None]), rng.choice([7, 8, None]), 0, rng.choice([10, None]), "phone",
              start + dt.timedelta(minutes=15 * rng.randrange(20)), start) for _ in range(80)]
    want = sessions.sessions_of(scd.latest_per_key(
        spark.createDataFrame(plays, STREAM.schema), STREAM.key, STREAM.sequence).where("user_id IS NOT NULL"))
    state = listeners.session_state(Workspace.create(spark, "sessions"), buckets=2)
    for number, part in enumerate([plays[:30], plays[30:40], plays[10:20], plays[40:], []]):
        for _ in range(1 + number % 2):
            sessions.apply_plays(spark, state, spark.createDataFrame(part, STREAM.schema), number)
    assert sorted(map(repr, state.sessions.read_rows().collect())) == sorted(map(repr, want.collect()))


def test_tasks_that_cut_sessions_grow_with_the_plays(spark, monkeypatch):
    start, cut, tasks = dt.datetime(2025, 1, 1), sessions.sessions_of, []
    plays = [(n, n, 7, 0, 10, "phone", start, start) for n in range(200)]
    monkeypatch.setattr(sessions, "PLAYS_PER_TASK", 10)
    monkeypatch.setattr(sessions, "sessions_of", lambda rows: tasks.append(rows.rdd.getNumPartitions()) or cut(rows))
    state = listeners.session_state(Workspace.create(spark, "session_tasks"), buckets=2)
    sessions.apply_plays(spark, state, spark.createDataFrame(plays, STREAM.schema), 0)
    assert tasks == [21] and state.sessions.read_rows().count() == 200


def test_rule_log_counts_each_batch_once(spark):
    ws = Workspace.create(spark, "rules")
    rules = {"valid_k": F.col("k").isNotNull(), "small": F.col("k") < 3}
    rows = spark.createDataFrame([(1,), (None,), (5,)], "k int")
    for number in range(4):
        # A new object each time, as after a restart; the third batch comes twice.
        for _ in range(1 + (number == 2)):
            log = BucketedTable(spark, ws.table("gold", "log"), ws.path("log"), KEYS, buckets=2)
            add_counts(log, count_rules(rows, "t", F.lit(None).cast("date"), rules), number, "t")
    add_counts(log, count_rules(rows, "u", F.lit(None).cast("date"), rules), 0, "u")
    assert {tuple(r) for r in log.read_rows().collect()} == {
        ("t", None, "valid_k", 8, 4), ("t", None, "small", 4, 8), ("u", None, "valid_k", 2, 1), ("u", None, "small", 1, 2)}


def test_missing_rows_respect_repeats_and_nulls(spark):
    day = dt.datetime(2025, 1, 1)
    rows = [(1, None, day), (1, None, day), (2, "a", day), (3, "b", None), (4, "c", day + dt.timedelta(days=1))]
    source = spark.createDataFrame(rows, "k int, v string, t timestamp_ntz")
    held = spark.createDataFrame([rows[0], rows[2], rows[4], (9, "gone", day)], source.schema)
    assert sorted(map(repr, map(tuple, missing_rows(source, held, "t").collect()))) == sorted(map(repr, [rows[1], rows[3]]))
    assert missing_rows(source, source, "t").isEmpty()


def test_recovery_after_the_daily_schedule(spark, sf0001):
    assert_same_rows(ingest.recover_missed_plays(spark, sf0001), sf0001, ingest.RECOVER_MISSED_PLAYS_SQL)
