"""Data-quality jobs: key constraints, rule counts, value checks and referential gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import email_is_valid, upper_full, yyyymmdd
from strata.operators import quality as Q
from strata.operators.joins import flag_missing
from strata.plans.model import (ARTIST_RULES, GOLD_FACT_STREAM_SQL, USER_RULES,
                                SourceModel)
from strata.plans.silver import table_source
from strata.session import Workspace
from strata.sources.catalog import replace_table
from strata.sources.tables import ARTIST, DATE, ENTITIES, STREAM, TRACK, USER, Entity, read_table
from strata.streaming.buckets import BucketedTable
from strata.streaming.rule_log import KEYS, run_rule_log

LATE_TABLES = (USER, ARTIST, TRACK, STREAM)


def primary_key_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Key values of each source table that are null or held by more than one row."""
    model = SourceModel(spark, sf_dir)
    reports = [Q.key_violations(model.source(e), e.key, e.table) for e in ENTITIES]
    return Q.union_all(reports)


def email_validity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct user email value, whether it is well formed, and its row count."""
    return Q.email_validity(SourceModel(spark, sf_dir).source(USER), "email")


def uppercase_user_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The user change log with user_name upper-cased (full Unicode mapping)."""
    users = SourceModel(spark, sf_dir).source(USER)
    return users.withColumn("user_name", upper_full("user_name"))


def expectation_failure_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows failing and passing each rule as they enter the user and artist dimensions."""
    model = SourceModel(spark, sf_dir)
    return Q.union_all([Q.rule_counts(model.source(USER), USER_RULES, "gold_dim_user"),
                        Q.rule_counts(model.source(ARTIST), ARTIST_RULES, "gold_dim_artist")])


def orphan_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plays whose listener or track is missing from the dimensions (any version)."""
    model = SourceModel(spark, sf_dir)
    plays = model.plays().select("stream_id", "user_id", "track_id")
    flagged = flag_missing(plays, model.source(USER), "user_id", USER.key, "missing_user")
    flagged = flag_missing(flagged, model.source(TRACK), "track_id", TRACK.key, "missing_track")
    return flagged.where(F.col("missing_user") | F.col("missing_track"))


def date_key_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plays whose date_key is null, disagrees with their timestamp, or is not in the calendar."""
    model = SourceModel(spark, sf_dir)
    plays = (model.plays()
             .select("stream_id", "date_key",
                     F.to_date("stream_timestamp").alias("play_date"),
                     yyyymmdd("stream_timestamp").alias("expected_key")))
    flagged = flag_missing(plays, model.source(DATE), "date_key", DATE.key, "__absent")
    return (flagged.withColumn("in_calendar", ~F.col("__absent"))
            .where(F.col("date_key").isNull() | (F.col("date_key") != F.col("expected_key"))
                   | F.col("__absent"))
            .select("stream_id", "date_key", "play_date", "expected_key", "in_calendar"))


def late_rows_per_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per table and commit day that nightly extracts never pick up, and how far back a backfill must reach."""
    model = SourceModel(spark, sf_dir)
    return Q.late_rows(Q.union_all([
        model.source(e).select(F.lit(e.table).alias("table_name"), F.col(e.sequence).alias("change_value"),
                               F.col(e.commit_col).alias("loaded_at")) for e in LATE_TABLES]))


def quarantine_rejected_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store every source row without a key or change value, with its reason, for repair and replay.

    The rows go to the table ``quarantine``, their number per table and rule to
    ``quarantine_counts``; each run replaces both.
    """
    ws = Workspace.open(spark, sf_dir)
    rejected = replace_table(ws, "gold", "quarantine", Q.union_all([
        Q.rejected_rows(read_table(spark, sf_dir, e.table), e.table, e.key, e.sequence, e.commit_col)
        for e in ENTITIES]))
    replace_table(ws, "gold", "quarantine_counts", rejected.groupBy("table_name").agg(
        F.count_if("missing_key").alias("missing_key"), F.count_if("missing_change").alias("missing_change")))
    return rejected


_KEY_VIOLATIONS_TEMPLATE = """
SELECT '{table}' AS table_name, CAST({key} AS BIGINT) AS key_value, count(*) AS row_count
FROM {table} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1
"""

PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    _KEY_VIOLATIONS_TEMPLATE.format(table=e.table, key=e.key) for e in ENTITIES)

def rules_by_table() -> dict[Entity, dict[str, Column]]:
    """Data-quality rules whose outcome is logged for every load of a table."""
    def filled(*columns: str) -> dict[str, Column]:
        return {f"valid_{c}": F.col(c).isNotNull() for c in columns}

    return {USER: filled("user_id") | {"valid_email": email_is_valid("email")}, ARTIST: filled("artist_id"),
            TRACK: filled("track_id"), DATE: filled("date_key"),
            STREAM: filled("user_id", "track_id", "stream_timestamp")}


def log_rules(spark: SparkSession, sf_dir: str, ws: Workspace) -> DataFrame:
    """Count the new rows of every table in the workspace's rule log, and read the log."""
    log = BucketedTable(spark, ws.table("gold", "rule_log"), ws.path("gold", "rule_log"), KEYS, buckets=4)
    for entity, rules in rules_by_table().items():
        day = F.to_date(entity.commit_col) if entity.commit_col else F.lit(None).cast("date")
        run_rule_log(spark, log, table_source(sf_dir, entity).stream(spark, entity.schema), entity.table, day, rules,
                     ws.path("checkpoints", f"rule_log_{entity.entity}"))
    return log.read_rows()


def rule_counts_per_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows that pass and fail each data-quality rule, per table and day of loading."""
    return log_rules(spark, sf_dir, Workspace.create(spark, "rule_log"))


RULE_COUNTS_PER_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {day} AS load_day, '{rule}' AS rule, count(*) FILTER (WHERE {passes}) AS passed_rows, "
    f"count(*) - count(*) FILTER (WHERE {passes}) AS failed_rows FROM {table} GROUP BY 2"
    for table, day, rule, passes in [
        ("dim_user", "CAST(loaded_at AS DATE)", "valid_user_id", "user_id IS NOT NULL"),
        ("dim_user", "CAST(loaded_at AS DATE)", "valid_email",
         "regexp_full_match(CASE WHEN suffix(email, chr(10)) THEN email[1:length(email) - 1] ELSE email END, "
         r"'[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')"),
        ("dim_artist", "CAST(loaded_at AS DATE)", "valid_artist_id", "artist_id IS NOT NULL"),
        ("dim_track", "CAST(loaded_at AS DATE)", "valid_track_id", "track_id IS NOT NULL"),
        ("dim_date", "CAST(NULL AS DATE)", "valid_date_key", "date_key IS NOT NULL"),
        ("fact_stream", "CAST(loaded_at AS DATE)", "valid_user_id", "user_id IS NOT NULL"),
        ("fact_stream", "CAST(loaded_at AS DATE)", "valid_track_id", "track_id IS NOT NULL"),
        ("fact_stream", "CAST(loaded_at AS DATE)", "valid_stream_timestamp", "stream_timestamp IS NOT NULL")])

EMAIL_VALIDITY_SQL = r"""
SELECT email,
       coalesce(regexp_full_match(
           CASE WHEN suffix(email, chr(10)) THEN email[1:length(email) - 1] ELSE email END,
           '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'), false) AS is_valid,
       count(*) AS row_count
FROM dim_user GROUP BY email
"""

EXPECTATION_FAILURE_COUNTS_SQL = """
SELECT 'gold_dim_user' AS target, 'valid_user_id' AS rule,
       count(*) FILTER (WHERE user_id IS NULL) AS failed_rows,
       count(*) FILTER (WHERE user_id IS NOT NULL) AS passed_rows
FROM dim_user
UNION ALL
SELECT 'gold_dim_artist', 'valid_artist_id',
       count(*) FILTER (WHERE artist_id IS NULL), count(*) FILTER (WHERE artist_id IS NOT NULL)
FROM dim_artist
"""

ORPHAN_PLAYS_SQL = f"WITH plays AS ({GOLD_FACT_STREAM_SQL}) " + """
SELECT stream_id, user_id, track_id,
       (user_id IS NULL OR user_id NOT IN (SELECT user_id FROM dim_user
                                           WHERE user_id IS NOT NULL)) AS missing_user,
       (track_id IS NULL OR track_id NOT IN (SELECT track_id FROM dim_track
                                             WHERE track_id IS NOT NULL)) AS missing_track
FROM plays
WHERE user_id IS NULL OR track_id IS NULL
   OR user_id NOT IN (SELECT user_id FROM dim_user WHERE user_id IS NOT NULL)
   OR track_id NOT IN (SELECT track_id FROM dim_track WHERE track_id IS NOT NULL)
"""

DATE_KEY_MISMATCHES_SQL = f"WITH plays AS ({GOLD_FACT_STREAM_SQL}) " + """
SELECT stream_id, date_key, play_date, expected_key, in_calendar FROM (
  SELECT stream_id, date_key, CAST(stream_timestamp AS DATE) AS play_date,
         CAST(year(stream_timestamp) * 10000 + month(stream_timestamp) * 100
              + day(stream_timestamp) AS INT) AS expected_key,
         coalesce(date_key IN (SELECT date_key FROM dim_date), false) AS in_calendar
  FROM plays)
WHERE date_key IS NULL OR date_key <> expected_key OR NOT in_calendar
"""

LATE_ROWS_PER_DAY_SQL = "WITH r AS (" + " UNION ALL ".join(
    f"SELECT '{e.table}' AS table_name, {e.sequence} AS change_value, loaded_at FROM {e.table}"
    for e in LATE_TABLES) + """)
, rows AS (SELECT *, date_trunc('day', loaded_at - INTERVAL 1 MICROSECOND) AS midnight FROM r)
, midnights AS (SELECT DISTINCT table_name, midnight FROM rows)
, marks AS (SELECT m.table_name, m.midnight, max(r.change_value) AS mark
            FROM midnights m JOIN r ON r.table_name = m.table_name AND r.loaded_at <= m.midnight GROUP BY 1, 2)
SELECT table_name, CAST(loaded_at AS DATE) AS commit_day, count(*) AS late_rows, min(change_value) AS oldest_change
FROM rows JOIN marks USING (table_name, midnight) WHERE change_value <= mark GROUP BY 1, 2
"""
