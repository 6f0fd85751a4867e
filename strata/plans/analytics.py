"""KPI and dashboard jobs over a folder of source tables.

Plays are the type 1 play fact and users the open versions of the user
history (``strata.plans.model``). Each KPI job stores its result as a named
gold table that every run replaces, and returns the stored table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import iso_week_year
from strata.operators import analytics as A
from strata.operators import scd
from strata.plans.model import (CURRENT_TRACKS_SQL, CURRENT_USERS_SQL,
                                GOLD_DIM_USER_SQL, GOLD_FACT_STREAM_SQL, SourceModel)
from strata.sources.catalog import replace_table, stored_table
from strata.session import Workspace

KPI_TABLES = ("user_weekly_kpis", "top_tracks_per_country",
              "most_streamed_tracks_per_week", "avg_listen_duration_per_device")


# Columns of plays that the KPIs need.
KPI_COLS = ["user_id", "track_id", "listen_duration", "device_type", "stream_timestamp"]


def kpi_frames(model: SourceModel, plays: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four stored KPIs as lazy DataFrames over one model, and over its play fact if given."""
    plays = model.plays() if plays is None else plays
    users = model.current_users()
    return {
        "user_weekly_kpis": A.user_weekly_kpis(plays, users),
        "top_tracks_per_country": A.top_tracks_per_country(plays, users),
        "most_streamed_tracks_per_week": A.most_streamed_tracks_per_week(model.recent_plays()),
        "avg_listen_duration_per_device": A.avg_listen_duration_per_device(plays),
    }


def refresh_kpis(ws: Workspace, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Recompute and replace every stored KPI table; returns the stored tables."""
    return {name: replace_table(ws, "gold", name, df) for name, df in frames.items()}


def refresh_from_source(ws: Workspace, model: SourceModel) -> dict[str, DataFrame]:
    """Refresh every KPI table; the play fact is worked out once and kept on disk for all of them."""
    plays = model.plays().select(KPI_COLS).persist(StorageLevel.DISK_ONLY)
    try:
        return refresh_kpis(ws, kpi_frames(model, plays))
    finally:
        plays.unpersist()


def _stored_kpi(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    frame = kpi_frames(SourceModel(spark, sf_dir))[name]
    return replace_table(Workspace.open(spark, sf_dir), "gold", name, frame)


def _read_kpi(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """The KPI as its last run stored it; computed only if no run has."""
    stored = stored_table(Workspace.open(spark, sf_dir), "gold", name)
    return _stored_kpi(spark, sf_dir, name) if stored is None else stored


def user_weekly_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weekly active users, plays and listening time per calendar year, ISO week and plan."""
    return _stored_kpi(spark, sf_dir, "user_weekly_kpis")


def top_tracks_per_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five most played tracks per listener country."""
    return _stored_kpi(spark, sf_dir, "top_tracks_per_country")


def most_streamed_tracks_per_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five most played tracks per week of the trailing 28 days of data."""
    return _stored_kpi(spark, sf_dir, "most_streamed_tracks_per_week")


def avg_listen_duration_per_device(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean listening time per device type as stored."""
    return _stored_kpi(spark, sf_dir, "avg_listen_duration_per_device")


def user_weekly_kpis_iso_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weekly user KPIs grouped by ISO week-numbering year, so New Year weeks stay whole."""
    model = SourceModel(spark, sf_dir)
    return A.user_weekly_kpis(model.plays(), model.current_users(), year_fn=iso_week_year)


def daily_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct listeners, plays and listening seconds per calendar day."""
    return A.daily_active_users(SourceModel(spark, sf_dir).plays())


def listen_by_duration_flag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plays, mean listening time and mean completion per track duration bucket."""
    model = SourceModel(spark, sf_dir)
    return A.listen_by_duration_flag(model.plays(), model.current_tracks())


def top_artists_per_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five most played artists per listener country."""
    model = SourceModel(spark, sf_dir)
    return A.top_artists_per_country(model.plays(), model.current_users(),
                                     model.current_tracks())


def subscription_changes_per_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Subscription-type changes per month and (from, to) pair, from the user history."""
    history = SourceModel(spark, sf_dir).users()
    changes = scd.version_changes(history, "user_id", "subscription_type")
    return A.changes_per_month(changes, scd.START_AT)


# Dashboards read the stored KPI tables in the order their views show them.

def weekly_user_summary_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored weekly user KPIs by week, then subscription type (year is not a sort key)."""
    stored = _read_kpi(spark, sf_dir, "user_weekly_kpis")
    return stored.orderBy(F.asc("week"), F.asc_nulls_first("subscription_type"))


def top_tracks_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored top tracks per country by country, then rank."""
    stored = _read_kpi(spark, sf_dir, "top_tracks_per_country")
    return stored.orderBy(F.asc_nulls_first("country"), F.asc("rank"))


def avg_listen_duration_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored mean listening time per device, by device type."""
    stored = _read_kpi(spark, sf_dir, "avg_listen_duration_per_device")
    return stored.orderBy(F.asc_nulls_first("device_type"))


def most_streamed_weekly_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored weekly top tracks of the trailing four weeks, unsorted."""
    return _read_kpi(spark, sf_dir, "most_streamed_tracks_per_week")


def refresh_stored_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh all four stored KPI tables twice; return the weekly KPIs read back.

    The second refresh replaces every table, so no row of the first remains.
    """
    ws = Workspace.open(spark, sf_dir)
    model = SourceModel(spark, sf_dir)
    refresh_from_source(ws, model)
    stored = refresh_from_source(ws, model)
    return stored["user_weekly_kpis"]


_PLAYS_USERS = (f"WITH plays AS ({GOLD_FACT_STREAM_SQL}), "
                f"users AS ({CURRENT_USERS_SQL}) ")

USER_WEEKLY_KPIS_SQL = _PLAYS_USERS + """
SELECT CAST(year(p.stream_timestamp) AS INT) AS year,
       CAST(week(p.stream_timestamp) AS INT) AS week,
       u.subscription_type,
       count(DISTINCT p.user_id) AS weekly_active_users,
       count(*) AS total_streams,
       CAST(sum(p.listen_duration) AS BIGINT) AS total_listen_duration
FROM plays p JOIN users u ON p.user_id = u.user_id
GROUP BY 1, 2, 3
"""

USER_WEEKLY_KPIS_ISO_YEAR_SQL = _PLAYS_USERS + """
SELECT CAST(isoyear(p.stream_timestamp) AS INT) AS year,
       CAST(week(p.stream_timestamp) AS INT) AS week,
       u.subscription_type,
       count(DISTINCT p.user_id) AS weekly_active_users,
       count(*) AS total_streams,
       CAST(sum(p.listen_duration) AS BIGINT) AS total_listen_duration
FROM plays p JOIN users u ON p.user_id = u.user_id
GROUP BY 1, 2, 3
"""

TOP_TRACKS_PER_COUNTRY_SQL = _PLAYS_USERS + """
SELECT country, track_id, total_streams, CAST(rnk AS INT) AS rank FROM (
  SELECT u.country, p.track_id, count(*) AS total_streams,
         row_number() OVER (PARTITION BY u.country
                            ORDER BY count(*) DESC, p.track_id ASC NULLS FIRST) AS rnk
  FROM plays p JOIN users u ON p.user_id = u.user_id
  GROUP BY u.country, p.track_id)
WHERE rnk <= 5
"""

MOST_STREAMED_TRACKS_PER_WEEK_SQL = f"WITH plays AS ({GOLD_FACT_STREAM_SQL}) " + """
, cut AS (SELECT CAST(CAST(max(stream_timestamp) AS DATE) - 28 AS TIMESTAMP) AS c FROM plays)
SELECT year, week, track_id, total_streams, CAST(rnk AS INT) AS rank FROM (
  SELECT CAST(year(stream_timestamp) AS INT) AS year, CAST(week(stream_timestamp) AS INT) AS week,
         track_id, count(*) AS total_streams,
         row_number() OVER (PARTITION BY year(stream_timestamp), week(stream_timestamp)
                            ORDER BY count(*) DESC, track_id ASC NULLS FIRST) AS rnk
  FROM plays WHERE stream_timestamp >= (SELECT c FROM cut)
  GROUP BY year(stream_timestamp), week(stream_timestamp), track_id)
WHERE rnk <= 5
"""

AVG_LISTEN_DURATION_PER_DEVICE_SQL = f"WITH plays AS ({GOLD_FACT_STREAM_SQL}) " + """
SELECT device_type, CAST(avg(listen_duration) AS DOUBLE) AS avg_listen_duration
FROM plays GROUP BY device_type
"""

DAILY_ACTIVE_USERS_SQL = f"WITH plays AS ({GOLD_FACT_STREAM_SQL}) " + """
SELECT CAST(stream_timestamp AS DATE) AS play_date, count(DISTINCT user_id) AS active_users,
       count(*) AS plays, CAST(sum(listen_duration) AS BIGINT) AS listen_seconds
FROM plays GROUP BY 1
"""

LISTEN_BY_DURATION_FLAG_SQL = (f"WITH plays AS ({GOLD_FACT_STREAM_SQL}), "
                               f"tracks AS ({CURRENT_TRACKS_SQL}) ") + """
SELECT t.durationFlag, count(*) AS plays,
       CAST(avg(p.listen_duration) AS DOUBLE) AS avg_listen_duration,
       CAST(avg(CASE WHEN t.duration_sec > 0 THEN p.listen_duration / t.duration_sec END)
            AS DOUBLE) AS avg_completion
FROM plays p JOIN tracks t ON p.track_id = t.track_id
GROUP BY t.durationFlag
"""

TOP_ARTISTS_PER_COUNTRY_SQL = (_PLAYS_USERS + f", tracks AS ({CURRENT_TRACKS_SQL}) ") + """
SELECT country, artist_id, total_streams, CAST(rnk AS INT) AS rank FROM (
  SELECT u.country, t.artist_id, count(*) AS total_streams,
         row_number() OVER (PARTITION BY u.country
                            ORDER BY count(*) DESC, t.artist_id ASC NULLS FIRST) AS rnk
  FROM plays p JOIN users u ON p.user_id = u.user_id JOIN tracks t ON p.track_id = t.track_id
  GROUP BY u.country, t.artist_id)
WHERE rnk <= 5
"""

SUBSCRIPTION_CHANGES_PER_MONTH_SQL = f"WITH h AS ({GOLD_DIM_USER_SQL}) " + """
SELECT CAST(date_trunc('month', __START_AT) AS DATE) AS month, from_type, to_type,
       count(*) AS changes
FROM (SELECT __START_AT, subscription_type AS to_type,
             lag(subscription_type) OVER (PARTITION BY user_id ORDER BY __START_AT) AS from_type,
             row_number() OVER (PARTITION BY user_id ORDER BY __START_AT) AS n
      FROM h)
WHERE n > 1 AND from_type IS DISTINCT FROM to_type
GROUP BY 1, 2, 3
"""
