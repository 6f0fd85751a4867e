"""Hand-made edge cases for the operators, and order/split independence of SCD."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions.columns import (duration_bucket, email_is_valid, iso_week_year,
                                      upper_full, week_of_year, calendar_year)
from strata.operators import analytics as A
from strata.operators import scd
from strata.operators.joins import JoinEntry, star_join, version_at
from strata.session import Workspace
from strata.streaming.gold import CdcTarget, apply_batch

SCHEMA = "k bigint, v string, seq bigint"


def _rows(df, *cols):
    rows = [tuple(r) for r in df.select(*cols).collect()]
    return sorted(rows, key=lambda t: tuple((x is not None, x) for x in t))


def test_scd2_late_row_is_spliced(spark):
    first = spark.createDataFrame([(1, "A", 10), (1, "C", 30)], SCHEMA)
    late = spark.createDataFrame([(1, "B", 20)], SCHEMA)
    h = scd.scd2_history(first.unionByName(late), "k", "seq")
    assert _rows(h, "v", scd.START_AT, scd.END_AT) == [("A", 10, 20), ("B", 20, 30), ("C", 30, None)]


def test_scd2_untracked_sequence_splits_version(spark):
    rows = spark.createDataFrame([(1, "A", 10), (1, "A", 30)], SCHEMA)
    h1 = scd.scd2_history_untracked(rows, "k", "seq", ["seq"])
    assert _rows(h1, "v", scd.START_AT, scd.END_AT) == [("A", 10, None)]
    h2 = scd.scd2_history_untracked(
        rows.unionByName(spark.createDataFrame([(1, "B", 20)], SCHEMA)), "k", "seq", ["seq"])
    assert _rows(h2, "v", scd.START_AT, scd.END_AT) == [("A", 10, 20), ("A", 30, None),
                                                        ("B", 20, 30)]


def test_replay_collapses_and_ties_take_greatest_row(spark):
    rows = spark.createDataFrame([(1, "A", 10), (1, "A", 10), (1, None, 10), (1, "Z", 10)], SCHEMA)
    assert _rows(scd.scd2_history(rows, "k", "seq"), "v") == [("Z",)]


def test_scd1_older_row_loses(spark):
    rows = spark.createDataFrame([(1, "B", 20), (1, "A", 10), (2, None, None)], SCHEMA)
    assert _rows(scd.latest_per_key(rows, "k", "seq"), "k", "v") == [(1, "B")]


def test_duration_buckets_null_is_high(spark):
    df = spark.createDataFrame([(149,), (150,), (300,), (301,), (None,)], "d int")
    got = [r[0] for r in df.select(duration_bucket("d")).collect()]
    assert got == ["low", "medium", "medium", "high", "high"]


def test_top_five_ties_lowest_ids(spark):
    df = spark.createDataFrame([("x", i, 3) for i in (6, 5, 4, 3, 2, 1)] + [("x", None, 3)],
                               "g string, track_id bigint, n bigint")
    top = A.top_k_per_group(df, ["g"], [F.desc("n"), F.asc_nulls_first("track_id")], 5)
    assert _rows(top, "rank", "track_id") == [(1, None), (2, 1), (3, 2), (4, 3), (5, 4)]


def test_trailing_cutoff_from_data(spark):
    ts = [dt.datetime(2020, 3, 29, 12), dt.datetime(2020, 3, 1, 0), dt.datetime(2020, 2, 29, 23, 59)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp_ntz")
    kept = [r.ts for r in A.trailing_days(df, "ts", 28).collect()]
    assert sorted(kept) == ts[1::-1]
    empty = spark.createDataFrame([], "ts timestamp_ntz")
    assert A.trailing_days(empty, "ts", 28).count() == 0


def test_year_and_week(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 12, 30),)], "d date")
    got = df.select(calendar_year("d"), week_of_year("d"), iso_week_year("d")).collect()
    assert [tuple(r) for r in got] == [(2024, 1, 2024), (2024, 1, 2025)]


def test_unmatched_play_star_join_and_version_join(spark):
    plays = spark.createDataFrame([(1, 7, dt.datetime(2020, 1, 5)), (2, 99, dt.datetime(2020, 1, 5))],
                                  "stream_id bigint, user_id bigint, ts timestamp_ntz")
    users = spark.createDataFrame([(7, "ann", dt.datetime(2020, 1, 1), None)],
                                  "user_id bigint, name string, __START_AT timestamp_ntz, "
                                  "__END_AT timestamp_ntz")
    joined = star_join([JoinEntry(plays, "f", ["f.stream_id"]),
                        JoinEntry(users, "u", ["u.user_id", "u.name"], "f.user_id = u.user_id")])
    assert _rows(joined, "stream_id", "name") == [(1, "ann"), (2, None)]
    assert plays.join(users, "user_id", "inner").count() == 1
    at = version_at(plays, users, "user_id", "ts", ["name"])
    assert _rows(at, "stream_id", "name") == [(1, "ann"), (2, None)]


def test_email_validity_cases(spark):
    # made-up addresses for the test
    values = ["a@b.co", "a@b.co\n", "a@b.co\r\n", "a@b.c", " a@b.co", "", None, "A@B.CO"]
    df = spark.createDataFrame([(v,) for v in values], "e string")
    got = [r[0] for r in df.select(email_is_valid("e")).collect()]
    assert got == [True, True, False, False, False, False, False, True]


def test_upper_full_unicode(spark):
    df = spark.createDataFrame([("straße é ",), (None,)], "n string")
    assert [r[0] for r in df.select(upper_full("n")).collect()] == ["STRASSE É ", None]


CHANGES = st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["A", "B", None]),
                             st.integers(0, 6)), min_size=1, max_size=12)


@settings(max_examples=8, deadline=None)
@given(changes=CHANGES, split=st.integers(0, 12), replay=st.booleans())
def test_scd2_independent_of_batches_order_and_replays(spark, changes, split, replay):
    whole = scd.scd2_history(spark.createDataFrame(changes, SCHEMA), "k", "seq")
    reordered = list(reversed(changes))
    parts = [reordered[:split], reordered[split:]] + ([reordered[:split]] if replay else [])
    ws = Workspace.create(spark, "batches")
    target = CdcTarget("t", "", ws.table("gold", "t"), ws.path("gold", "t"), ws.path("cp"), ["k"], "seq", buckets=2)
    for batch_id, part in enumerate(parts):
        for _ in range(1 + replay):
            apply_batch(spark, target, spark.createDataFrame(part, SCHEMA), batch_id)
    again = spark.read.table(target.table)
    cols = ["k", "v", scd.START_AT, scd.END_AT]
    assert _rows(whole, *cols) == _rows(again, *cols)
    opened = again.where(F.col(scd.END_AT).isNull()).groupBy("k").count().collect()
    assert all(r["count"] == 1 for r in opened)
