"""The warehouse model: silver cleaning and gold tables as batch functions.

These functions state what each layer holds as a pure function of the
source change logs. The streaming jobs in ``strata.streaming`` maintain the
same tables incrementally; these batch forms are what the KPIs read when
they run over a folder of source tables, and what the incremental jobs are
tested against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.functions.columns import duration_bucket, hyphens_to_spaces
from strata.operators import scd
from strata.operators.analytics import trailing_days
from strata.operators.quality import expect_or_drop
from strata.sources.tables import (ARTIST, DATE, STREAM, TRACK, USER, Entity,
                                   read_entity)

RESCUE_COL = "_rescued_data"

# Expectations applied as rows enter the user and artist staging tables, and
# again to the rows written to their type 2 targets.
USER_RULES = {"valid_user_id": "user_id IS NOT NULL"}
ARTIST_RULES = {"valid_artist_id": "artist_id IS NOT NULL"}
RULES = {USER.entity: USER_RULES, ARTIST.entity: ARTIST_RULES}

# Silver deduplication keys: key plus change column, so that later changes of
# a key still reach the history. The key alone would keep only the first
# change ever seen.
SILVER_DEDUP = {USER.entity: [USER.key, USER.sequence],
                ARTIST.entity: [ARTIST.key, ARTIST.sequence]}


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Remove columns; names that are absent are ignored."""
    return df.drop(*columns)


def clean_track(df: DataFrame) -> DataFrame:
    """Silver track rows: hyphens in track_name become spaces, durationFlag added."""
    return (drop_columns(df, [RESCUE_COL])
            .withColumn("track_name", hyphens_to_spaces("track_name"))
            .withColumn("durationFlag", duration_bucket("duration_sec")))


def staging(entity: Entity, df: DataFrame) -> DataFrame:
    """Rows as they enter an entity's gold staging table."""
    df = drop_columns(df, [RESCUE_COL])
    if entity is TRACK:
        df = clean_track(df)
    return expect_or_drop(df, RULES.get(entity.entity, {}))


def silver(entity: Entity, df: DataFrame, dedup_keys: list[str] | None = None) -> DataFrame:
    """Batch form of an entity's silver step.

    Users and artists keep one row per (key, change) pair, nulls equal to
    nulls; tracks are cleaned; calendar and plays pass through. The rescue
    column is always dropped.
    """
    df = drop_columns(df, [RESCUE_COL])
    if entity is TRACK:
        return clean_track(df)
    keys = dedup_keys if dedup_keys is not None else SILVER_DEDUP.get(entity.entity)
    return df.dropDuplicates(keys) if keys else df


def history(entity: Entity, staged: DataFrame) -> DataFrame:
    """Type 2 history of an entity from its staging rows (rules re-applied)."""
    staged = expect_or_drop(staged, RULES.get(entity.entity, {}))
    return scd.scd2_history(staged, entity.key, entity.sequence)


def current(entity: Entity, staged: DataFrame) -> DataFrame:
    """Open versions of an entity's type 2 history, one row per key."""
    staged = expect_or_drop(staged, RULES.get(entity.entity, {}))
    return scd.current_versions(staged, entity.key, entity.sequence)


def plays_fact(staged: DataFrame) -> DataFrame:
    """Type 1 play fact: the latest row per stream_id."""
    return scd.latest_per_key(staged, STREAM.key, STREAM.sequence)


class SourceModel:
    """Gold tables computed in batch from a folder of source tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def source(self, entity: Entity) -> DataFrame:
        return read_entity(self.spark, self.folder, entity)

    def silver(self, entity: Entity) -> DataFrame:
        return silver(entity, self.source(entity))

    def staged(self, entity: Entity) -> DataFrame:
        return staging(entity, self.source(entity))

    def silver_track(self) -> DataFrame:
        return clean_track(self.source(TRACK))

    def history(self, entity: Entity) -> DataFrame:
        return history(entity, self.staged(entity))

    def current(self, entity: Entity) -> DataFrame:
        return current(entity, self.staged(entity))

    def plays(self) -> DataFrame:
        return plays_fact(self.source(STREAM))

    def recent_plays(self, days: int = 28) -> DataFrame:
        """The play fact of the trailing ``days``.

        Older rows are left out before the latest row per play is found: the
        filter is on the sequence column, so it never removes a latest row only.
        """
        return plays_fact(trailing_days(self.source(STREAM), STREAM.sequence, days))

    # Named accessors, for readability at call sites.
    def users(self) -> DataFrame:
        return self.history(USER)

    def current_users(self) -> DataFrame:
        return self.current(USER)

    def artists(self) -> DataFrame:
        return self.history(ARTIST)

    def tracks(self) -> DataFrame:
        return self.history(TRACK)

    def current_tracks(self) -> DataFrame:
        return self.current(TRACK)

    def dates(self) -> DataFrame:
        return self.history(DATE)


# Reference SQL for the model, used by the tests as an independent statement
# of each table's definition. Plain SQL over views named like the source
# tables; it shares no code with the Spark jobs above.

USER_COLS = ["user_id", "user_name", "email", "country", "subscription_type",
             "start_date", "end_date", "updated_at", "loaded_at"]
ARTIST_COLS = ["artist_id", "artist_name", "genre", "country", "updated_at", "loaded_at"]
TRACK_COLS = ["track_id", "track_name", "artist_id", "album_name", "duration_sec",
              "release_date", "updated_at", "loaded_at", "durationFlag"]
DATE_COLS = ["date_key", "date", "day", "month", "year", "weekday"]
STREAM_COLS = ["stream_id", "user_id", "track_id", "date_key", "listen_duration",
               "device_type", "stream_timestamp", "loaded_at"]


def _greatest_first(cols: list[str], skip: list[str]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols if c not in skip)


def latest_row_sql(source: str, cols: list[str], partition: list[str], sequence: str) -> str:
    """One row per partition: greatest sequence, then greatest row in column order."""
    order = f"{sequence} DESC, " + _greatest_first(cols, partition + [sequence])
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in partition + [sequence])
    return (f"SELECT {', '.join(cols)} FROM (SELECT *, row_number() OVER ("
            f"PARTITION BY {', '.join(partition)} ORDER BY {order}) AS __rn "
            f"FROM ({source}) WHERE {not_null}) WHERE __rn = 1")


def history_sql(source: str, cols: list[str], key: str, sequence: str) -> str:
    """Type 2 history: one version per (key, sequence), ended by the next sequence."""
    collapsed = latest_row_sql(source, cols, [key, sequence], sequence)
    return (f"SELECT {', '.join(cols)}, {sequence} AS __START_AT, "
            f"lead({sequence}) OVER (PARTITION BY {key} ORDER BY {sequence}) AS __END_AT "
            f"FROM ({collapsed})")


def current_sql(source: str, cols: list[str], key: str, sequence: str) -> str:
    return (f"SELECT * FROM ({history_sql(source, cols, key, sequence)}) "
            f"WHERE __END_AT IS NULL")


SILVER_TRACK_SQL = (
    "SELECT track_id, replace(track_name, '-', ' ') AS track_name, artist_id, album_name, "
    "duration_sec, release_date, updated_at, loaded_at, "
    "CASE WHEN duration_sec < 150 THEN 'low' "
    "WHEN duration_sec >= 150 AND duration_sec <= 300 THEN 'medium' ELSE 'high' END "
    "AS durationFlag FROM dim_track")

GOLD_FACT_STREAM_SQL = latest_row_sql("SELECT * FROM fact_stream", STREAM_COLS,
                                      ["stream_id"], "stream_timestamp")
GOLD_DIM_USER_SQL = history_sql("SELECT * FROM dim_user WHERE user_id IS NOT NULL",
                                USER_COLS, "user_id", "updated_at")
GOLD_DIM_ARTIST_SQL = history_sql("SELECT * FROM dim_artist WHERE artist_id IS NOT NULL",
                                  ARTIST_COLS, "artist_id", "updated_at")
GOLD_DIM_TRACK_SQL = history_sql(SILVER_TRACK_SQL, TRACK_COLS, "track_id", "updated_at")
GOLD_DIM_DATE_SQL = history_sql("SELECT * FROM dim_date", DATE_COLS, "date_key", "date")

CURRENT_USERS_SQL = f"SELECT * FROM ({GOLD_DIM_USER_SQL}) WHERE __END_AT IS NULL"
CURRENT_TRACKS_SQL = f"SELECT * FROM ({GOLD_DIM_TRACK_SQL}) WHERE __END_AT IS NULL"
