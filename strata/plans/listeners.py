"""Listener jobs over a folder of source tables: retention, recaps, KPIs by plan at play time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import WHITE_SPACE
from strata.operators import listeners as L
from strata.operators import scd
from strata.operators.analytics import changes_per_month
from strata.plans.model import (ARTIST_COLS, CURRENT_TRACKS_SQL, GOLD_DIM_ARTIST_SQL, GOLD_DIM_USER_SQL,
                                GOLD_FACT_STREAM_SQL, SourceModel)
from strata.plans.silver import table_source
from strata.session import Workspace
from strata.sources.catalog import replace_table
from strata.sources.tables import ARTIST, STREAM, USER
from strata.streaming import sessions
from strata.streaming.buckets import BUCKETS, BucketedTable
from strata.streaming.gold import CdcTarget
from strata.streaming.sessions import SessionState


def play_time_subscription_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weekly KPIs per subscription type held when each play happened, so later changes never alter them."""
    model = SourceModel(spark, sf_dir)
    latest = model.source(STREAM).select(F.max("stream_timestamp")).scalar()
    return L.play_time_kpis(model.plays(), model.users(), latest)


def weekly_listener_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of each first-play week's listeners who play again in each later week."""
    return L.weekly_retention(SourceModel(spark, sf_dir).plays())


def yearly_listener_recap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each listener's year in review."""
    model = SourceModel(spark, sf_dir)
    return L.yearly_recap(model.plays(), model.current_tracks(), model.current(ARTIST))


def device_listen_normalized(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean listening time per device with names trimmed and in lower case, stored as its own table."""
    frame = L.avg_listen_per_device(SourceModel(spark, sf_dir).plays())
    return replace_table(Workspace.open(spark, sf_dir), "gold", "device_listen_normalized", frame)


def artist_genre_changes_per_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Genre changes per month and (from, to) pair, from the artist history."""
    changes = scd.version_changes(SourceModel(spark, sf_dir).artists(), "artist_id", "genre")
    return changes_per_month(changes, scd.START_AT).withColumnsRenamed(
        {"from_type": "from_genre", "to_type": "to_genre"})


_PLAYS = f"WITH plays AS ({GOLD_FACT_STREAM_SQL})"


def session_state(ws: Workspace, buckets: int = BUCKETS) -> SessionState:
    """The stored tables of listening sessions in a workspace."""
    def table(name: str) -> BucketedTable:
        return BucketedTable(ws.spark, ws.table("gold", name), ws.path("gold", name), [USER.key], buckets)

    plays = CdcTarget("session_plays", "", ws.table("gold", "session_plays"), ws.path("gold", "session_plays"), "",
                      [STREAM.key], STREAM.sequence, scd_type=1, buckets=buckets)
    return SessionState(plays, table("plays_by_listener"), table("listening_sessions"))


def listening_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each listener's plays grouped into sessions, with breaks of over 30 minutes between them."""
    ws = Workspace.create(spark, "listening_sessions")
    state = session_state(ws)
    sessions.start(spark, table_source(sf_dir, STREAM).stream(spark, STREAM.schema), ws.path("checkpoints", "sessions"),
                   state).awaitTermination()
    return state.sessions.read_rows()


LISTENING_SESSIONS_SQL = f"""
WITH p AS (SELECT * FROM ({GOLD_FACT_STREAM_SQL}) WHERE user_id IS NOT NULL),
o AS (SELECT *, CASE WHEN stream_timestamp <= lag(stream_timestamp) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
      FROM p WINDOW w AS (PARTITION BY user_id ORDER BY stream_timestamp)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY stream_timestamp RANGE UNBOUNDED PRECEDING) AS session FROM o)
SELECT user_id, min(stream_timestamp) AS session_start, max(stream_timestamp) AS session_end, count(*) AS plays,
       count(DISTINCT track_id) AS distinct_tracks, CAST(sum(listen_duration) AS BIGINT) AS listen_duration
FROM s GROUP BY user_id, session
"""


PLAY_TIME_SUBSCRIPTION_KPIS_SQL = _PLAYS + f", users AS ({GOLD_DIM_USER_SQL}) " + """
SELECT CAST(year(stream_timestamp) AS INT) AS year, CAST(week(stream_timestamp) AS INT) AS week,
       u.subscription_type, count(DISTINCT p.user_id) AS weekly_active_users, count(*) AS total_streams,
       CAST(sum(listen_duration) AS BIGINT) AS total_listen_duration
FROM plays p JOIN users u ON p.user_id = u.user_id AND __START_AT <= stream_timestamp
                         AND (__END_AT IS NULL OR __END_AT > stream_timestamp)
GROUP BY 1, 2, 3
"""

WEEKLY_LISTENER_RETENTION_SQL = _PLAYS + """
, active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', stream_timestamp) AS DATE) AS week
             FROM plays WHERE user_id IS NOT NULL)
, firsts AS (SELECT user_id, min(week) AS first_week FROM active GROUP BY 1)
, sizes AS (SELECT first_week, count(*) AS listeners FROM firsts GROUP BY 1)
, weeks AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM active)
, back AS (SELECT first_week, week, count(*) AS n FROM firsts JOIN active USING (user_id) GROUP BY 1, 2)
SELECT s.first_week, w.week, listeners, coalesce(n, 0) AS returning_listeners,
       coalesce(n, 0) / listeners AS retention
FROM sizes s JOIN weeks w ON w.week > s.first_week
LEFT JOIN back b ON b.first_week = s.first_week AND b.week = w.week
"""

YEARLY_LISTENER_RECAP_SQL = _PLAYS + f""", tracks AS ({CURRENT_TRACKS_SQL})
, artists AS (SELECT {', '.join(ARTIST_COLS)} FROM ({GOLD_DIM_ARTIST_SQL}) WHERE __END_AT IS NULL)""" + """
, p AS (SELECT CAST(year(stream_timestamp) AS INT) AS year, plays.*, t.artist_id
        FROM plays LEFT JOIN tracks t ON plays.track_id = t.track_id WHERE user_id IS NOT NULL)
, top_track AS (SELECT year, user_id, track_id, row_number() OVER (
                  PARTITION BY year, user_id ORDER BY count(*) DESC, track_id) AS n
                FROM p WHERE track_id IS NOT NULL GROUP BY 1, 2, 3)
, top_artist AS (SELECT year, user_id, artist_id, row_number() OVER (
                   PARTITION BY year, user_id ORDER BY count(*) DESC, artist_id) AS n
                 FROM p WHERE artist_id IS NOT NULL GROUP BY 1, 2, 3)
, totals AS (SELECT year, user_id, count(*) AS total_streams,
                    CAST(sum(listen_duration) AS BIGINT) AS total_listen_duration,
                    count(DISTINCT track_id) AS distinct_tracks FROM p GROUP BY 1, 2)
SELECT s.*, tt.track_id AS top_track_id, t.track_name AS top_track_name,
       ta.artist_id AS top_artist_id, a.artist_name AS top_artist_name
FROM totals s
LEFT JOIN top_track tt ON tt.year = s.year AND tt.user_id = s.user_id AND tt.n = 1
LEFT JOIN top_artist ta ON ta.year = s.year AND ta.user_id = s.user_id AND ta.n = 1
LEFT JOIN tracks t ON t.track_id = tt.track_id LEFT JOIN artists a ON a.artist_id = ta.artist_id
"""

DEVICE_LISTEN_NORMALIZED_SQL = _PLAYS + f"""
SELECT lower(trim(device_type, '{WHITE_SPACE}')) AS device_type, avg(listen_duration) AS avg_listen_duration
FROM plays GROUP BY 1
"""

ARTIST_GENRE_CHANGES_PER_MONTH_SQL = f"WITH h AS ({GOLD_DIM_ARTIST_SQL}) " + """
SELECT CAST(date_trunc('month', __START_AT) AS DATE) AS month, from_genre, to_genre, count(*) AS changes
FROM (SELECT __START_AT, genre AS to_genre, lag(genre) OVER w AS from_genre, row_number() OVER w AS n
      FROM h WINDOW w AS (PARTITION BY artist_id ORDER BY __START_AT))
WHERE n > 1 AND from_genre IS DISTINCT FROM to_genre GROUP BY 1, 2, 3
"""
