"""Silver jobs: stream bronze files of each source table into silver tables.

Over a folder of source tables, each table's file is its bronze input (one
load holding every row). Jobs that replay arrivals land the source in loads
cut by commit time (``loaded_at``), as successive ingest runs would.
"""

from __future__ import annotations

import itertools
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.quality import union_all
from strata.plans.model import SILVER_DEDUP, SILVER_TRACK_SQL, clean_track
from strata.sources import fs
from strata.sources.ingest import BronzeSink
from strata.sources.schemas import SchemaStore
from strata.sources.tables import (ARTIST, DATE, ENTITIES, STREAM, TRACK, USER, Entity,
                                   read_entity, table_path)
from strata.session import Workspace
from strata.streaming import silver as S
from strata.streaming.kpis import append_new_rows, read_appended

# Commit times cutting the user change log into successive bronze loads.
USER_LOAD_CUTS = ("2025-04-01 00:00:00", "2025-10-01 00:00:00")
# Commit time splitting the play log into a first and a second delivery.
PLAY_FILES_CUT = "2025-07-01 00:00:00"
PLAY_TABLE_CUT = "2025-10-01 00:00:00"


def table_source(sf_dir: str, entity: Entity) -> S.FileSource:
    """An entity's table in a folder of source tables (a file, or a folder of part files)."""
    return S.FileSource(table_path(sf_dir, entity.table))


def entity_flow(ws: Workspace, entity: Entity, source: S.FileSource,
                dedup_keys: list[str] | None = None, name: str | None = None) -> S.SilverFlow:
    """The silver flow of an entity: own table, checkpoint and schema location."""
    name = name or f"silver_{entity.entity}"
    keys = SILVER_DEDUP.get(entity.entity) if dedup_keys is None else dedup_keys
    return S.SilverFlow(
        name=name, source=source, table=ws.table("silver", name),
        table_path=ws.path("silver", name), checkpoint=ws.path("checkpoints", name),
        schema_location=ws.path("schemas", name),
        transform=clean_track if entity is TRACK else (lambda df: df),
        dedup_keys=keys or None)


def _silver_job(spark: SparkSession, sf_dir: str, entity: Entity) -> DataFrame:
    """Bring an entity's lasting silver table up to date with its source and read it.

    New source files are appended. If a file was replaced or removed since an
    earlier run, the table starts anew from what the source holds now.
    """
    ws, source = Workspace.open(spark, sf_dir), table_source(sf_dir, entity)
    flow = entity_flow(ws, entity, source)
    found, first = fs.list_states(spark, source.folder), flow
    for attempt in itertools.count(1):
        seen = SchemaStore(spark, flow.schema_location).seen()
        if all(found.get(name) == state for name, state in seen.items()):
            break
        flow = replace(first, **{place: f"{getattr(first, place)}_{attempt}"
                                 for place in ("table_path", "checkpoint", "schema_location")})
    current = spark.catalog.tableExists(flow.table.replace("`", "")) and spark.sql(
        f"DESCRIBE TABLE EXTENDED {flow.table}").where("col_name = 'Location'").first()["data_type"]
    if current and current.rsplit("/", 1)[-1] != flow.table_path.rsplit("/", 1)[-1]:
        spark.sql(f"DROP TABLE {flow.table}")
    S.run(spark, flow)
    return spark.read.table(flow.table)


def silver_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Users to silver, one row per (user_id, updated_at)."""
    return _silver_job(spark, sf_dir, USER)


def silver_artist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Artists to silver, one row per (artist_id, updated_at)."""
    return _silver_job(spark, sf_dir, ARTIST)


def silver_track(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tracks to silver with cleaned names and a duration bucket; no deduplication."""
    return _silver_job(spark, sf_dir, TRACK)


def silver_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calendar rows to silver unchanged."""
    return _silver_job(spark, sf_dir, DATE)


def silver_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Play rows to silver unchanged, re-sent ids included."""
    return _silver_job(spark, sf_dir, STREAM)


def silver_user_key_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Users deduplicated on the key alone: the first row seen per user_id wins for good."""
    ws = Workspace.create(spark, "silver_user_key_only")
    flow = entity_flow(ws, USER, table_source(sf_dir, USER), dedup_keys=[USER.key],
                       name="silver_user_key_only")
    S.run(spark, flow)
    return spark.read.table(flow.table)


def silver_layer_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all five silver streams together, wait for each, and count their tables."""
    ws = Workspace.create(spark, "silver_layer_run")
    flows = {e.entity: entity_flow(ws, e, table_source(sf_dir, e)) for e in ENTITIES}
    S.run_all(spark, list(flows.values()))
    counts = [spark.read.table(f.table).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(entity).alias("entity"), "row_count")
              for entity, f in flows.items()]
    return union_all(counts)


def land_cuts(bronze: BronzeSink, df: DataFrame, table: str, cuts: tuple[str, ...],
              commit_col: str = "loaded_at"):
    """Yield after landing each successive slice of ``df`` cut at commit times.

    Slice i holds rows committed at or after cut i-1 and before cut i; the
    last slice holds the rest.
    """
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        part = df
        if lo is not None:
            part = part.where(F.col(commit_col) >= F.lit(lo).cast("timestamp_ntz"))
        if hi is not None:
            part = part.where(F.col(commit_col) < F.lit(hi).cast("timestamp_ntz"))
        yield bronze.land(part, table)


def silver_resume_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the user silver stream after each of three loads and once more with nothing new."""
    ws = Workspace.create(spark, "silver_resume_after_stop")
    bronze = BronzeSink(spark, ws.path("bronze"))
    flow = entity_flow(ws, USER, S.FileSource(bronze.table_folder(USER.table)))
    for _ in land_cuts(bronze, read_entity(spark, sf_dir, USER), USER.table, USER_LOAD_CUTS):
        S.run(spark, flow)
    S.run(spark, flow)
    return spark.read.table(flow.table)


def land_by_day(df: DataFrame, folder: str, commit_col: str = "loaded_at") -> None:
    """Append ``df`` as one Parquet file per calendar day of its commit time.

    Days become nested folders (``day=yyyy-MM-dd``) under ``folder``.
    """
    day = F.date_format(F.col(commit_col), "yyyy-MM-dd")
    (df.withColumn("day", day).repartition("day")
     .write.mode("append").partitionBy("day").parquet(folder))


def file_stream_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read daily play files from nested folders once each, across two runs."""
    ws = Workspace.create(spark, "file_stream_source")
    plays = read_entity(spark, sf_dir, STREAM)
    landing = ws.path("landing", "fact_stream")
    flow = S.SilverFlow(name="play_files", source=S.FileSource(landing),
                        table=ws.table("silver", "play_files"),
                        table_path=ws.path("silver", "play_files"),
                        checkpoint=ws.path("checkpoints", "play_files"),
                        schema_location=ws.path("schemas", "play_files"),
                        schema=STREAM.schema)
    cut = F.lit(PLAY_FILES_CUT).cast("timestamp_ntz")
    land_by_day(plays.where(F.col("loaded_at") < cut), landing)
    S.run(spark, flow)
    land_by_day(plays.where(~(F.col("loaded_at") < cut)), landing)
    S.run(spark, flow)
    return spark.read.table(flow.table)


def table_append_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream plays into a named table at an explicit path; a rerun adds nothing."""
    ws = Workspace.create(spark, "table_append_sink")
    flow = S.SilverFlow(name="plays_sink", source=table_source(sf_dir, STREAM),
                        table=ws.table("silver", "plays_sink"),
                        table_path=ws.path("tables", "plays_sink"),
                        checkpoint=ws.path("checkpoints", "plays_sink"),
                        schema_location=ws.path("schemas", "plays_sink"),
                        schema=STREAM.schema)
    S.run(spark, flow)
    S.run(spark, flow)
    return spark.read.table(flow.table)


def table_stream_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the rows appended to a stored table, picking up only new appends per run."""
    ws = Workspace.create(spark, "table_stream_source")
    plays = read_entity(spark, sf_dir, STREAM)
    stored = ws.table("silver", "plays_log")
    cut = F.lit(PLAY_TABLE_CUT).cast("timestamp_ntz")
    plays.where(F.col("loaded_at") < cut).write.format("parquet") \
        .option("path", ws.path("tables", "plays_log")).saveAsTable(stored)
    delivered = ws.table("silver", "plays_delivered")

    def drain() -> None:
        q = (spark.readStream.table(stored).writeStream.format("parquet")
             .option("checkpointLocation", ws.path("checkpoints", "plays_delivered"))
             .option("path", ws.path("tables", "plays_delivered"))
             .trigger(availableNow=True).toTable(delivered))
        q.awaitTermination()

    drain()
    plays.where(~(F.col("loaded_at") < cut)).write.mode("append").insertInto(
        stored.replace("`", ""))
    drain()
    spark.catalog.refreshTable(delivered.replace("`", ""))
    return spark.read.table(delivered)


def per_table_schema_isolation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land users and artists, run their silver streams in turn, list each table's columns."""
    ws = Workspace.create(spark, "per_table_schema_isolation")
    bronze = BronzeSink(spark, ws.path("bronze"))
    rows = []
    for entity in (USER, ARTIST):
        bronze.land(read_entity(spark, sf_dir, entity), entity.table)
    for entity in (USER, ARTIST):
        flow = entity_flow(ws, entity, S.FileSource(bronze.table_folder(entity.table)))
        S.run(spark, flow)
        name = f"silver_{entity.entity}"
        rows += [(name, c, i + 1) for i, c in enumerate(spark.read.table(flow.table).columns)]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int")


# Difference of event times up to which a re-sent play counts as a repeat.
PLAY_REPEAT_DELAY = "1 day"


def dedup_plays(spark: SparkSession, source: S.FileSource, ws: Workspace) -> DataFrame:
    """Drain new play files into the deduplicated plays of a workspace, then read them all."""
    root = ws.path("silver", "plays_dedup")
    q = (source.stream(spark, STREAM.schema).writeStream
         .foreachBatch(lambda batch, batch_id: append_new_rows(
             spark, batch, batch_id, root, STREAM.key, STREAM.sequence, PLAY_REPEAT_DELAY))
         .option("checkpointLocation", ws.path("checkpoints", "plays_dedup"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return read_appended(spark, root, STREAM.schema).select(*STREAM.schema.names)


def bounded_state_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plays without repeats of a stream_id within a day; late plays and those without a time stay."""
    return dedup_plays(spark, table_source(sf_dir, STREAM), Workspace.create(spark, "bounded_state_dedup"))


SILVER_TRACK_REFERENCE_SQL = SILVER_TRACK_SQL
SILVER_DATE_SQL = "SELECT * FROM dim_date"
SILVER_FACT_SQL = "SELECT * FROM fact_stream"
TABLE_APPEND_SINK_SQL = "SELECT * FROM fact_stream"
TABLE_STREAM_SOURCE_SQL = "SELECT * FROM fact_stream"
FILE_STREAM_SOURCE_SQL = "SELECT * FROM fact_stream"

SILVER_LAYER_RUN_SQL = """
SELECT 'user' AS entity, count(*) AS row_count
FROM (SELECT DISTINCT user_id, updated_at FROM dim_user)
UNION ALL SELECT 'artist', count(*) FROM (SELECT DISTINCT artist_id, updated_at FROM dim_artist)
UNION ALL SELECT 'track', count(*) FROM dim_track
UNION ALL SELECT 'date', count(*) FROM dim_date
UNION ALL SELECT 'stream', count(*) FROM fact_stream
"""

PER_TABLE_SCHEMA_ISOLATION_SQL = """
SELECT 'silver_user' AS table_name, column_name, CAST(ordinal_position AS INT) AS position
FROM information_schema.columns WHERE table_name = 'dim_user'
UNION ALL
SELECT 'silver_artist', column_name, CAST(ordinal_position AS INT)
FROM information_schema.columns WHERE table_name = 'dim_artist'
"""
