"""KPI operators over plays and the listener and track dimensions.

Inputs are DataFrames with the play columns (stream_id, user_id, track_id,
listen_duration, device_type, stream_timestamp) and dimension snapshots; the
callers decide whether plays are the type 1 fact and users the open versions.

Plan notes, for large inputs:

* Plays join the listeners with few columns and before they are grouped. If the
  planner broadcasts the listeners (by their measured size), plays are combined
  map-side and shuffled once; else the shuffle for the join also serves the
  grouping by listener, and adaptive skew-join splitting takes hot keys.
* Plays are counted per track before they join the tracks, so that join never
  sees a hot track's raw plays.
* Top-k per group is ``row_number`` plus a filter, which the planner turns
  into a ``WindowGroupLimit`` that keeps k rows per group before the shuffle.
* The trailing window's cutoff is a scalar subquery over the data itself,
  never the wall clock.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import calendar_year, days_before, week_of_year


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """Number rows 1..n within each group by ``order`` and keep the first ``k``.

    Ranks never repeat: the caller's ``order`` must end with a tie-break.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))


def trailing_days(df: DataFrame, ts_col: str, days: int) -> DataFrame:
    """Rows at or after midnight ``days`` days before the date of the latest ``ts_col``.

    The cutoff comes from the data (a scalar subquery), so old data still
    yields rows and empty input yields none.
    """
    cutoff = df.select(days_before(F.max(ts_col), days)).scalar()
    return df.where(F.col(ts_col) >= cutoff.cast(df.schema[ts_col].dataType))


def user_weekly_kpis(plays: DataFrame, users: DataFrame,
                     year_fn: Callable[[Column], Column] = calendar_year,
                     ts_col: str = "stream_timestamp", user_key: str = "user_id",
                     group_col: str = "subscription_type") -> DataFrame:
    """Active users, plays and listening time per (year, week, ``group_col``).

    ``users`` has one row per user. Plays are reduced to one row per (user,
    year, week) first - the distinct count then becomes a plain count.
    """
    joined = (plays.select(user_key, year_fn(F.col(ts_col)).alias("year"),
                           week_of_year(F.col(ts_col)).alias("week"), "listen_duration")
              .join(users.select(user_key, group_col), user_key, "inner"))
    per_user_week = (joined.groupBy(user_key, "year", "week", group_col)
                     .agg(F.count(F.lit(1)).alias("plays"),
                          F.sum("listen_duration").alias("listen")))
    return (per_user_week.groupBy("year", "week", group_col)
            .agg(F.count(F.lit(1)).alias("weekly_active_users"),
                 F.sum("plays").alias("total_streams"),
                 F.sum("listen").cast("bigint").alias("total_listen_duration")))


def plays_per_country_track(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Plays counted per listener country and track; ``users`` has one row per user."""
    return (plays.select("user_id", "track_id").join(users.select("user_id", "country"), "user_id", "inner")
            .groupBy("country", "track_id").agg(F.count(F.lit(1)).alias("total_streams")))


def top_tracks_per_country(plays: DataFrame, users: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most played tracks per listener country (ties: lower track_id first)."""
    ranked = top_k_per_group(plays_per_country_track(plays, users), ["country"],
                             [F.desc("total_streams"), F.asc_nulls_first("track_id")], k)
    return ranked.select("country", "track_id", "total_streams", "rank")


def most_streamed_tracks_per_week(recent: DataFrame, k: int = 5,
                                  ts_col: str = "stream_timestamp") -> DataFrame:
    """The ``k`` most played tracks per (calendar year, ISO week) of ``recent`` plays."""
    counts = (recent.groupBy(calendar_year(F.col(ts_col)).alias("year"),
                             week_of_year(F.col(ts_col)).alias("week"), F.col("track_id"))
              .agg(F.count(F.lit(1)).alias("total_streams")))
    ranked = top_k_per_group(counts, ["year", "week"],
                             [F.desc("total_streams"), F.asc_nulls_first("track_id")], k)
    return ranked.select("year", "week", "track_id", "total_streams", "rank")


def avg_listen_duration_per_device(plays: DataFrame) -> DataFrame:
    """Unrounded mean of non-null listen_duration per device_type as stored."""
    return (plays.groupBy("device_type")
            .agg(F.avg("listen_duration").cast("double").alias("avg_listen_duration")))


def daily_active_users(plays: DataFrame, ts_col: str = "stream_timestamp") -> DataFrame:
    """Distinct listeners, plays and listening seconds per calendar day."""
    return (plays.groupBy(F.to_date(F.col(ts_col)).alias("play_date"))
            .agg(F.count_distinct("user_id").alias("active_users"),
                 F.count(F.lit(1)).alias("plays"),
                 F.sum("listen_duration").cast("bigint").alias("listen_seconds")))


def listen_by_duration_flag(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Plays, mean listening time and mean completion per track duration bucket."""
    per_track = (plays.where("track_id is not null").groupBy("track_id")
                 .agg(F.count(F.lit(1)).alias("plays"), F.count("listen_duration").alias("timed"),
                      F.sum("listen_duration").alias("listen")))
    joined = per_track.join(
        tracks.select("track_id", "duration_sec", "durationFlag"), "track_id", "inner")
    has_length = F.col("duration_sec") > 0
    completion = F.sum(F.when(has_length, F.col("listen") / F.col("duration_sec")))
    return (joined.groupBy("durationFlag")
            .agg(F.sum("plays").alias("plays"),
                 F.try_divide(F.sum("listen"), F.sum("timed")).cast("double").alias("avg_listen_duration"),
                 F.try_divide(completion, F.sum(F.when(has_length, F.col("timed"))))
                 .cast("double").alias("avg_completion")))


def top_artists_per_country(plays: DataFrame, users: DataFrame, tracks: DataFrame,
                            k: int = 5) -> DataFrame:
    """The ``k`` most played artists per listener country, through the track dimension."""
    joined = plays_per_country_track(plays, users).join(tracks.select("track_id", "artist_id"), "track_id", "inner")
    counts = joined.groupBy("country", "artist_id").agg(F.sum("total_streams").alias("total_streams"))
    ranked = top_k_per_group(counts, ["country"],
                             [F.desc("total_streams"), F.asc_nulls_first("artist_id")], k)
    return ranked.select("country", "artist_id", "total_streams", "rank")


def changes_per_month(changes: DataFrame, start_col: str) -> DataFrame:
    """Count attribute changes per month of the change and (from, to) pair."""
    return (changes.groupBy(F.trunc(F.to_date(F.col(start_col)), "month").alias("month"),
                            F.col("from_value").alias("from_type"),
                            F.col("to_value").alias("to_type"))
            .agg(F.count(F.lit(1)).alias("changes")))
