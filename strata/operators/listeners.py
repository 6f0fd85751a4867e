"""Listener operators: retention, yearly recaps and KPIs by the plan held at play time.

Plays are reduced to one row per listener and period (or track) before they
meet a dimension, so a hot track or listener is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import calendar_year, trimmed_lower, week_of_year
from strata.operators.joins import version_at
from strata.operators.scd import START_AT


def play_time_kpis(plays: DataFrame, users: DataFrame, latest=None, group_col: str = "subscription_type") -> DataFrame:
    """Active users, plays and listening time per week and the ``group_col`` valid at each play.

    ``users`` is a type 2 history. Plays that no version covers drop out; a
    listener whose value changes within a week is active in both groups.
    """
    known = version_at(plays.where("user_id is not null"), users, "user_id", "stream_timestamp",
                       [group_col, START_AT], latest=latest).where(F.col(START_AT).isNotNull())
    group = ["year", "week", group_col]
    per_user = (known.groupBy("user_id", calendar_year("stream_timestamp").alias("year"),
                              week_of_year("stream_timestamp").alias("week"), group_col)
                .agg(F.count(F.lit(1)).alias("plays"), F.sum("listen_duration").alias("listen")))
    return per_user.groupBy(*group).agg(F.count(F.lit(1)).alias("weekly_active_users"),
                                        F.sum("plays").alias("total_streams"),
                                        F.sum("listen").alias("total_listen_duration"))


def weekly_retention(plays: DataFrame) -> DataFrame:
    """How many of each first week's listeners play again in each later week, 0 included.

    Weeks start on Monday and are named by that date. The plays are read once:
    all that follows works on one row per pair of weeks.
    """
    week = F.to_date(F.date_trunc("week", "stream_timestamp"))
    listeners = (plays.where("user_id is not null").groupBy("user_id")
                 .agg(F.collect_set(week).alias("weeks")))
    active = (listeners.select(F.array_min("weeks").alias("first_week"), F.explode("weeks").alias("week"))
              .groupBy("first_week", "week").agg(F.count(F.lit(1)).alias("listeners")))
    cohorts = (active.groupBy("first_week")
               .agg(F.map_from_entries(F.collect_list(F.struct("week", "listeners"))).alias("active"),
                    F.max("week").alias("last_week")))
    # One row, so that every cohort runs up to the latest week of all.
    together = cohorts.agg(F.max("last_week").alias("latest"), F.collect_list(F.struct("first_week", "active")).alias("all"))
    spans = together.select("latest", F.inline("all")).select(
        "first_week", "active", F.explode(F.expr("sequence(first_week, latest, interval 7 days)")).alias("week"))
    returning = F.coalesce(F.col("active")[F.col("week")], F.lit(0))
    size = F.col("active")[F.col("first_week")]
    return spans.where("week > first_week").select(
        "first_week", "week", size.alias("listeners"), returning.alias("returning_listeners"),
        (returning / size).alias("retention"))


def yearly_recap(plays: DataFrame, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Each listener's year: plays, listening time, different tracks, top track and top artist.

    ``tracks`` and ``artists`` hold one row per key. Ties go to the smallest id;
    unknown tracks and artists count, without a name.
    """
    listener = ["year", "user_id"]
    per_track = (plays.where("user_id is not null")
                 .groupBy(calendar_year("stream_timestamp").alias("year"), "user_id", "track_id")
                 .agg(F.count(F.lit(1)).alias("plays"), F.sum("listen_duration").alias("listen"))
                 .join(tracks.select("track_id", "artist_id"), "track_id", "left"))
    # The least of (-plays, id) is the most played, and the smallest id among equals.
    track = F.when(F.col("track_id").isNotNull(), F.struct((-F.col("plays")).alias("rank"), "track_id"))
    artist = F.when(F.col("artist_id").isNotNull(), F.struct((-F.col("plays")).alias("rank"), "artist_id"))
    per_artist = per_track.groupBy(*listener, "artist_id").agg(
        F.sum("plays").alias("plays"), F.sum("listen").alias("listen"), F.count("track_id").alias("tracks"),
        F.min(track).alias("track"))
    recap = per_artist.groupBy(*listener).agg(
        F.sum("plays").alias("total_streams"), F.sum("listen").alias("total_listen_duration"),
        F.sum("tracks").alias("distinct_tracks"), F.min("track").alias("track"), F.min(artist).alias("artist"))
    # Names join last, so that no sort of all pairs of listener and track carries them.
    track_names = tracks.select(F.col("track_id").alias("top_track_id"), F.col("track_name").alias("top_track_name"))
    artist_names = artists.select(F.col("artist_id").alias("top_artist_id"), F.col("artist_name").alias("top_artist_name"))
    return (recap.select(*listener, "total_streams", "total_listen_duration", "distinct_tracks",
                         F.col("track.track_id").alias("top_track_id"),
                         F.col("artist.artist_id").alias("top_artist_id"))
            .join(track_names, "top_track_id", "left").join(artist_names, "top_artist_id", "left")
            .select(*listener, "total_streams", "total_listen_duration", "distinct_tracks",
                    "top_track_id", "top_track_name", "top_artist_id", "top_artist_name"))


def avg_listen_per_device(plays: DataFrame) -> DataFrame:
    """Mean listening time per device, whatever the case and outer white space of its name."""
    return (plays.groupBy(trimmed_lower("device_type").alias("device_type"))
            .agg(F.avg("listen_duration").alias("avg_listen_duration")))
