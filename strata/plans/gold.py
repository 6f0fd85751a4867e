"""Gold jobs: staging logs, type 1 and type 2 targets, and the whole gold layer.

Staging rows stream into append-only logs (expectations applied on entry),
and each target is maintained from its log batch by batch. The KPI tables
are then refreshed from the stored targets: plays from the type 1 fact and
listeners from the open versions of the user history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import analytics as A
from strata.operators import scd
from strata.operators.quality import expect_or_drop, union_all
from strata.plans.analytics import (AVG_LISTEN_DURATION_PER_DEVICE_SQL,
                                    MOST_STREAMED_TRACKS_PER_WEEK_SQL,
                                    TOP_TRACKS_PER_COUNTRY_SQL, USER_WEEKLY_KPIS_SQL,
                                    refresh_kpis)
from strata.plans.model import (GOLD_DIM_ARTIST_SQL, GOLD_DIM_DATE_SQL, GOLD_DIM_TRACK_SQL,
                                GOLD_DIM_USER_SQL, GOLD_FACT_STREAM_SQL, RULES, clean_track)
from strata.plans.silver import entity_flow, table_source
from strata.sources.tables import (ARTIST, DATE, ENTITIES, STREAM, TRACK, USER, Entity,
                                   read_entity)
from strata.session import Workspace
from strata.streaming import gold as G
from strata.streaming import kpis as K
from strata.streaming import silver as S
from strata.streaming.buckets import BucketedTable

# Commit time splitting the user change log into two applied batches.
LATE_SPLIT_CUT = "2025-10-01 00:00:00"

STAGING_NAMES = {USER: "user_staging", ARTIST: "artist_staging", TRACK: "track_staging",
                 DATE: "date_staging", STREAM: "fact_staging"}
TARGET_NAMES = {USER: "gold_dim_user", ARTIST: "gold_dim_artist", TRACK: "gold_dim_track",
                DATE: "gold_dim_date", STREAM: "gold_fact_stream"}


def file_rows(sf_dir: str, entity: Entity) -> Callable[[SparkSession], DataFrame]:
    """Stream an entity's source file as arriving change rows."""
    def open_stream(spark: SparkSession) -> DataFrame:
        return table_source(sf_dir, entity).stream(spark, entity.schema)
    return open_stream


def table_rows(table: str) -> Callable[[SparkSession], DataFrame]:
    """Stream the rows appended to a stored table."""
    def open_stream(spark: SparkSession) -> DataFrame:
        spark.catalog.refreshTable(table.replace("`", ""))
        return spark.readStream.table(table)
    return open_stream


def staging_flow(ws: Workspace, entity: Entity, source: Callable[[SparkSession], DataFrame],
                 clean: bool = True) -> G.StagingFlow:
    name = STAGING_NAMES[entity]
    return G.StagingFlow(
        name=name, source=source, table=ws.table("gold", name),
        table_path=ws.path("gold", name), checkpoint=ws.path("checkpoints", name),
        rules=RULES.get(entity.entity, {}),
        transform=clean_track if (entity is TRACK and clean) else (lambda df: df))


def cdc_target(ws: Workspace, entity: Entity, staging_table: str,
               deletes: str | None = None) -> G.CdcTarget:
    name = TARGET_NAMES[entity]
    return G.CdcTarget(
        name=name, staging_table=staging_table, table=ws.table("gold", name),
        root=ws.path("gold", name), checkpoint=ws.path("checkpoints", name),
        keys=[entity.key], sequence=entity.sequence,
        scd_type=1 if entity is STREAM else 2,
        rules=RULES.get(entity.entity, {}), deletes=deletes)


def record_failures(ws: Workspace, target: str, failures: dict[str, int]) -> None:
    """Append per-rule drop counts of a staging run to the gold expectation log."""
    if not failures:
        return
    rows = [(target, rule, n) for rule, n in failures.items()]
    log = ws.spark.createDataFrame(rows, "target string, rule string, dropped_rows bigint")
    log.write.mode("append").format("parquet").option(
        "path", ws.path("gold", "expectation_log")).saveAsTable(ws.table("gold", "expectation_log"))


def maintain(ws: Workspace, entity: Entity, source: Callable[[SparkSession], DataFrame],
             clean: bool = True, deletes: str | None = None) -> DataFrame:
    """Stage an entity's rows and drain them into its target; returns the target."""
    flow = staging_flow(ws, entity, source, clean)
    record_failures(ws, TARGET_NAMES[entity], G.run_staging(ws.spark, flow))
    return G.run_target(ws.spark, cdc_target(ws, entity, flow.table, deletes))


def maintain_all(ws: Workspace, sources: dict[Entity, Callable[[SparkSession], DataFrame]],
                 clean: bool = True, homes: dict[Entity, Workspace] | None = None) -> dict[Entity, DataFrame]:
    """``maintain`` for several entities, their streams running concurrently.

    ``homes`` names the workspaces of entities whose tables lie outside ``ws``.
    """
    spark, homes = ws.spark, homes or {}
    flows = {e: staging_flow(homes.get(e, ws), e, src, clean) for e, src in sources.items()}
    running = {e: G.start_staging(spark, f) for e, f in flows.items()}
    for e, q in running.items():
        q.awaitTermination()
        spark.catalog.refreshTable(flows[e].table.replace("`", ""))
        record_failures(ws, TARGET_NAMES[e], G.rule_failures(q, flows[e]))
    targets = {e: cdc_target(homes.get(e, ws), e, f.table) for e, f in flows.items()}
    for q in [G.start_target(spark, t) for t in targets.values()]:
        q.awaitTermination()
    return {e: G.finish_target(spark, t) for e, t in targets.items()}


def _gold_job(spark: SparkSession, sf_dir: str, entity: Entity) -> DataFrame:
    ws = Workspace.create(spark, TARGET_NAMES[entity])
    return maintain(ws, entity, file_rows(sf_dir, entity))


def gold_dim_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validated type 2 user dimension."""
    return _gold_job(spark, sf_dir, USER)


def gold_dim_artist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validated type 2 artist dimension."""
    return _gold_job(spark, sf_dir, ARTIST)


def gold_dim_track(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type 2 track dimension over cleaned track rows."""
    return _gold_job(spark, sf_dir, TRACK)


def gold_dim_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type 2 calendar dimension."""
    return _gold_job(spark, sf_dir, DATE)


def gold_fact_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type 1 play fact: latest row per stream_id."""
    return _gold_job(spark, sf_dir, STREAM)


def refresh_gold_kpis(ws: Workspace, targets: dict[Entity, DataFrame]) -> dict[str, DataFrame]:
    """Replace the four stored KPI tables from the stored gold targets."""
    plays = targets[STREAM]
    users = scd.open_versions(targets[USER])
    frames = {
        "user_weekly_kpis": A.user_weekly_kpis(plays, users),
        "top_tracks_per_country": A.top_tracks_per_country(plays, users),
        "most_streamed_tracks_per_week": A.most_streamed_tracks_per_week(
            A.trailing_days(plays, STREAM.sequence, 28)),
        "avg_listen_duration_per_device": A.avg_listen_duration_per_device(plays),
    }
    return refresh_kpis(ws, frames)


def run_gold_layer(ws: Workspace, silver_tables: dict[Entity, str],
                   homes: dict[Entity, Workspace] | None = None) -> dict[str, DataFrame]:
    """Stage every silver table, maintain every target, refresh the KPIs, which need users and plays."""
    homes = homes or {}
    targets = maintain_all(ws, {e: table_rows(t) for e, t in silver_tables.items()}, clean=False, homes=homes)
    tables = {STAGING_NAMES[e]: ws.spark.read.table(homes.get(e, ws).table("gold", STAGING_NAMES[e]))
              for e in silver_tables}
    tables.update({TARGET_NAMES[e]: target for e, target in targets.items()})
    tables.update(refresh_gold_kpis(ws, targets))
    return tables


def count_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([df.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count")
                      for name, df in tables.items()])


def gold_layer_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver streams, then staging, targets and KPI tables; one row count per gold table."""
    ws = Workspace.create(spark, "gold_layer_run")
    flows = {e: entity_flow(ws, e, table_source(sf_dir, e)) for e in ENTITIES}
    S.run_all(spark, list(flows.values()))
    tables = run_gold_layer(ws, {e: f.table for e, f in flows.items()})
    return count_tables(tables)


def scd2_late_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply user changes in two batches by commit time; list users with late rows."""
    ws = Workspace.create(spark, "scd2_late_changes")
    users = read_entity(spark, sf_dir, USER)
    cut = F.lit(LATE_SPLIT_CUT).cast("timestamp_ntz")
    first, second = users.where(F.col("loaded_at") <= cut), users.where(F.col("loaded_at") > cut)
    log_table = ws.table("gold", "user_changes")
    log_path = ws.path("gold", "user_changes")
    target = None
    for part in (first, second):
        part.write.mode("append").format("parquet").option("path", log_path).saveAsTable(log_table)
        target = maintain(ws, USER, table_rows(log_table))
    first_max = (first.where(F.col(USER.key).isNotNull()).groupBy(USER.key)
                 .agg(F.max(USER.sequence).alias("__first_max")))
    late_keys = (second.join(first_max, USER.key, "inner")
                 .where(F.col(USER.sequence) < F.col("__first_max"))
                 .select(USER.key).distinct())
    return target.join(late_keys, USER.key, "left_semi")


def user_history_with_deletes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """User history in which a change that carries an end date deletes its user.

    A delete ends the user's version and opens none; a later change opens one again.
    """
    ws = Workspace.create(spark, "user_history_with_deletes")
    return maintain(ws, USER, file_rows(sf_dir, USER), deletes="end_date IS NOT NULL")


def streaming_user_weekly_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weekly user KPIs maintained batch by batch from play and user change streams.

    Changes arrive in two deliveries split by commit time, with the streams
    stopped in between; the maintained table ends equal to the batch KPIs.
    """
    ws = Workspace.create(spark, "streaming_user_weekly_kpis")
    user_log, play_log = ws.table("gold", "user_changes"), ws.table("gold", "play_changes")
    state = K.WeeklyKpiState(
        plays=cdc_target(ws, STREAM, play_log), users=cdc_target(ws, USER, user_log),
        cells=BucketedTable(spark, ws.table("gold", "user_week_cells"), ws.path("gold", "cells"), [USER.key]),
        kpis=BucketedTable(spark, ws.table("gold", "user_weekly_kpis"), ws.path("gold", "kpis"), ["year"], buckets=1))
    users, plays = read_entity(spark, sf_dir, USER), read_entity(spark, sf_dir, STREAM)
    cut = F.lit(LATE_SPLIT_CUT).cast("timestamp_ntz")
    for arrived in (F.col("loaded_at") <= cut, ~(F.col("loaded_at") <= cut)):
        expect_or_drop(users.where(arrived), RULES[USER.entity]).write.mode("append") \
            .format("parquet").option("path", ws.path("gold", "user_changes")) \
            .saveAsTable(user_log)
        plays.where(arrived).write.mode("append").format("parquet") \
            .option("path", ws.path("gold", "play_changes")).saveAsTable(play_log)
        for log, fn, name in ((user_log, K.apply_users, "users"), (play_log, K.apply_plays, "plays")):
            spark.catalog.refreshTable(log.replace("`", ""))
            K.start(spark, spark.readStream.table(log), ws.path("checkpoints", f"kpi_{name}"),
                    fn, state).awaitTermination()
    return state.kpis.read_rows()


GOLD_DIM_USER_REFERENCE_SQL = GOLD_DIM_USER_SQL
GOLD_DIM_ARTIST_REFERENCE_SQL = GOLD_DIM_ARTIST_SQL
GOLD_DIM_TRACK_REFERENCE_SQL = GOLD_DIM_TRACK_SQL
GOLD_DIM_DATE_REFERENCE_SQL = GOLD_DIM_DATE_SQL
GOLD_FACT_STREAM_REFERENCE_SQL = GOLD_FACT_STREAM_SQL

SCD2_LATE_CHANGES_SQL = f"WITH h AS ({GOLD_DIM_USER_SQL}) " + """
, b1 AS (SELECT user_id, max(updated_at) AS m FROM dim_user
         WHERE loaded_at <= TIMESTAMP '2025-10-01 00:00:00' AND user_id IS NOT NULL
         GROUP BY user_id),
late AS (SELECT DISTINCT d.user_id FROM dim_user d JOIN b1 ON d.user_id = b1.user_id
         WHERE d.loaded_at > TIMESTAMP '2025-10-01 00:00:00' AND d.updated_at < b1.m)
SELECT * FROM h WHERE user_id IN (SELECT user_id FROM late)
"""

USER_HISTORY_WITH_DELETES_SQL = f"SELECT * FROM ({GOLD_DIM_USER_SQL}) WHERE end_date IS NULL"

GOLD_LAYER_RUN_SQL = f"""
SELECT 'user_staging' AS table_name, count(*) AS row_count
FROM (SELECT DISTINCT user_id, updated_at FROM dim_user WHERE user_id IS NOT NULL)
UNION ALL SELECT 'artist_staging', count(*)
FROM (SELECT DISTINCT artist_id, updated_at FROM dim_artist WHERE artist_id IS NOT NULL)
UNION ALL SELECT 'track_staging', count(*) FROM dim_track
UNION ALL SELECT 'date_staging', count(*) FROM dim_date
UNION ALL SELECT 'fact_staging', count(*) FROM fact_stream
UNION ALL SELECT 'gold_dim_user', count(*) FROM ({GOLD_DIM_USER_SQL})
UNION ALL SELECT 'gold_dim_artist', count(*) FROM ({GOLD_DIM_ARTIST_SQL})
UNION ALL SELECT 'gold_dim_track', count(*) FROM ({GOLD_DIM_TRACK_SQL})
UNION ALL SELECT 'gold_dim_date', count(*) FROM ({GOLD_DIM_DATE_SQL})
UNION ALL SELECT 'gold_fact_stream', count(*) FROM ({GOLD_FACT_STREAM_SQL})
UNION ALL SELECT 'user_weekly_kpis', count(*) FROM ({USER_WEEKLY_KPIS_SQL})
UNION ALL SELECT 'top_tracks_per_country', count(*) FROM ({TOP_TRACKS_PER_COUNTRY_SQL})
UNION ALL SELECT 'most_streamed_tracks_per_week', count(*)
FROM ({MOST_STREAMED_TRACKS_PER_WEEK_SQL})
UNION ALL SELECT 'avg_listen_duration_per_device', count(*)
FROM ({AVG_LISTEN_DURATION_PER_DEVICE_SQL})
"""
