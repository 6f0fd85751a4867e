"""Read-outs of the gold dimensions: snapshots, key histories and star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import scd
from strata.operators.joins import JoinEntry, star_join, version_at
from strata.operators.quality import union_all
from strata.plans.model import (CURRENT_TRACKS_SQL, CURRENT_USERS_SQL,
                                GOLD_DIM_ARTIST_SQL, GOLD_DIM_DATE_SQL,
                                GOLD_DIM_TRACK_SQL, GOLD_DIM_USER_SQL,
                                GOLD_FACT_STREAM_SQL, SourceModel)
from strata.sources.tables import ARTIST, DATE, ENTITIES, STREAM, TRACK, USER

# Track keys whose full history the track-history report lists.
TRACK_HISTORY_KEYS = (5, 7, 46)

# User columns whose changes alone update the open version in place.
USER_UNTRACKED = ("email", "loaded_at")


def current_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The open version of every user."""
    return scd.open_versions(SourceModel(spark, sf_dir).users())


def closed_track_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Superseded versions of the track dimension."""
    return scd.closed_versions(SourceModel(spark, sf_dir).tracks())


def track_key_history(spark: SparkSession, sf_dir: str,
                      keys: tuple = TRACK_HISTORY_KEYS) -> DataFrame:
    """Every version, open or closed, of the chosen track keys."""
    return scd.key_history(SourceModel(spark, sf_dir).tracks(), TRACK.key, keys)


def scd2_with_untracked_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """User history where email or loaded_at changes alone update the open version."""
    users = SourceModel(spark, sf_dir).source(USER)
    return scd.scd2_history_untracked(users, USER.key, USER.sequence, USER_UNTRACKED)


def star_join_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plays left-joined to current listener and track names through a join spec."""
    model = SourceModel(spark, sf_dir)
    spec = [
        JoinEntry(model.plays(), "f", ["f.stream_id", "f.listen_duration"]),
        JoinEntry(model.current_users(), "u", ["u.user_id", "u.user_name"],
                  "f.user_id = u.user_id"),
        JoinEntry(model.current_tracks(), "t", ["t.track_id", "t.track_name"],
                  "f.track_id = t.track_id"),
    ]
    return star_join(spec)


def plays_with_versions_at_play_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each play with the listener and track attributes valid when it happened."""
    model = SourceModel(spark, sf_dir)
    plays = model.plays().select("stream_id", "stream_timestamp", "user_id", "track_id")
    # The latest play time over all source rows equals that of the type 1 fact (the row
    # holding it wins its key), and reads one column instead of recomputing the fact.
    latest = model.source(STREAM).select(F.max("stream_timestamp")).scalar()
    with_user = version_at(plays, model.users(), "user_id", "stream_timestamp",
                           ["subscription_type", "country"], latest=latest)
    with_track = version_at(with_user, model.tracks(), "track_id", "stream_timestamp",
                            ["duration_sec", "durationFlag"], latest=latest)
    return with_track.select("stream_id", "stream_timestamp", "user_id", "track_id",
                             "subscription_type", "country", "duration_sec", "durationFlag")


def layer_counts(frames: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """One row per (layer, entity) with the frame's row count."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(layer).alias("layer"), F.lit(entity).alias("entity"), "row_count")
              for (layer, entity), df in frames.items()]
    return union_all(counts)


def layer_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row counts of every entity in the source, silver and gold layers."""
    model = SourceModel(spark, sf_dir)
    frames: dict[tuple[str, str], DataFrame] = {}
    for e in ENTITIES:
        frames[("source", e.entity)] = model.source(e)
    for e in ENTITIES:
        frames[("silver", e.entity)] = model.silver(e)
    for e in (USER, ARTIST, TRACK, DATE):
        frames[("gold", e.entity)] = model.history(e)
    frames[("gold", STREAM.entity)] = model.plays()
    return layer_counts(frames)


CURRENT_USERS_REFERENCE_SQL = CURRENT_USERS_SQL

CLOSED_TRACK_VERSIONS_SQL = f"SELECT * FROM ({GOLD_DIM_TRACK_SQL}) WHERE __END_AT IS NOT NULL"

TRACK_KEY_HISTORY_SQL = f"SELECT * FROM ({GOLD_DIM_TRACK_SQL}) WHERE track_id IN (5, 7, 46)"

STAR_JOIN_PLAYS_SQL = (f"WITH f AS ({GOLD_FACT_STREAM_SQL}), u AS ({CURRENT_USERS_SQL}), "
                       f"t AS ({CURRENT_TRACKS_SQL}) ") + """
SELECT f.stream_id, f.listen_duration, u.user_id, u.user_name, t.track_id, t.track_name
FROM f LEFT JOIN u ON f.user_id = u.user_id LEFT JOIN t ON f.track_id = t.track_id
"""

PLAYS_WITH_VERSIONS_AT_PLAY_TIME_SQL = (f"WITH p AS ({GOLD_FACT_STREAM_SQL}), "
                                        f"u AS ({GOLD_DIM_USER_SQL}), "
                                        f"t AS ({GOLD_DIM_TRACK_SQL}) ") + """
SELECT p.stream_id, p.stream_timestamp, p.user_id, p.track_id,
       u.subscription_type, u.country, t.duration_sec, t.durationFlag
FROM p
LEFT JOIN u ON p.user_id = u.user_id AND u.__START_AT <= p.stream_timestamp
           AND (u.__END_AT IS NULL OR p.stream_timestamp < u.__END_AT)
LEFT JOIN t ON p.track_id = t.track_id AND t.__START_AT <= p.stream_timestamp
           AND (t.__END_AT IS NULL OR p.stream_timestamp < t.__END_AT)
"""

SCD2_WITH_UNTRACKED_COLUMNS_SQL = """
WITH c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, updated_at ORDER BY
      user_name DESC NULLS LAST, email DESC NULLS LAST, country DESC NULLS LAST,
      subscription_type DESC NULLS LAST, start_date DESC NULLS LAST, end_date DESC NULLS LAST,
      loaded_at DESC NULLS LAST) AS rn
    FROM dim_user WHERE user_id IS NOT NULL AND updated_at IS NOT NULL) WHERE rn = 1),
o AS (
  SELECT *, CASE WHEN lag(updated_at) OVER w IS NULL
                   OR (user_name, country, subscription_type, start_date, end_date)
                      IS DISTINCT FROM
                      (lag(user_name) OVER w, lag(country) OVER w, lag(subscription_type) OVER w,
                       lag(start_date) OVER w, lag(end_date) OVER w)
            THEN 1 ELSE 0 END AS opens
  FROM c WINDOW w AS (PARTITION BY user_id ORDER BY updated_at)),
v AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY updated_at
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ver FROM o),
g AS (
  SELECT user_id, ver,
         arg_min_null(user_name, updated_at) AS user_name, arg_max_null(email, updated_at) AS email,
         arg_min_null(country, updated_at) AS country,
         arg_min_null(subscription_type, updated_at) AS subscription_type,
         arg_min_null(start_date, updated_at) AS start_date, arg_min_null(end_date, updated_at) AS end_date,
         max(updated_at) AS updated_at, arg_max_null(loaded_at, updated_at) AS loaded_at,
         min(updated_at) AS __START_AT
  FROM v GROUP BY user_id, ver)
SELECT user_id, user_name, email, country, subscription_type, start_date, end_date,
       updated_at, loaded_at, __START_AT,
       lead(__START_AT) OVER (PARTITION BY user_id ORDER BY __START_AT) AS __END_AT
FROM g
"""

LAYER_ROW_COUNTS_SQL = f"""
SELECT 'source' AS layer, 'user' AS entity, count(*) AS row_count FROM dim_user
UNION ALL SELECT 'source', 'artist', count(*) FROM dim_artist
UNION ALL SELECT 'source', 'track', count(*) FROM dim_track
UNION ALL SELECT 'source', 'date', count(*) FROM dim_date
UNION ALL SELECT 'source', 'stream', count(*) FROM fact_stream
UNION ALL SELECT 'silver', 'user', count(*) FROM (SELECT DISTINCT user_id, updated_at FROM dim_user)
UNION ALL SELECT 'silver', 'artist', count(*)
          FROM (SELECT DISTINCT artist_id, updated_at FROM dim_artist)
UNION ALL SELECT 'silver', 'track', count(*) FROM dim_track
UNION ALL SELECT 'silver', 'date', count(*) FROM dim_date
UNION ALL SELECT 'silver', 'stream', count(*) FROM fact_stream
UNION ALL SELECT 'gold', 'user', count(*) FROM ({GOLD_DIM_USER_SQL})
UNION ALL SELECT 'gold', 'artist', count(*) FROM ({GOLD_DIM_ARTIST_SQL})
UNION ALL SELECT 'gold', 'track', count(*) FROM ({GOLD_DIM_TRACK_SQL})
UNION ALL SELECT 'gold', 'date', count(*) FROM ({GOLD_DIM_DATE_SQL})
UNION ALL SELECT 'gold', 'stream', count(*) FROM ({GOLD_FACT_STREAM_SQL})
"""
