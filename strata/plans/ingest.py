"""Ingest jobs: extract source tables past their watermarks into bronze.

The source is a folder of tables; ``cut`` arguments read the source as it
stood at a commit time (rows with ``loaded_at`` at or before it), which is
what a scheduled run at that time would have seen.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.quality import union_all
from strata.operators.reconcile import missing_rows
from strata.sources.catalog import create_typed_table, insert_rows
from strata.sources.ingest import (BronzeSink, IngestSpec, Ingestor, extract,
                                   high_water_mark, read_specs, results_frame)
from strata.sources.jdbc import READ_PARTITIONS, database_source, read_with_bound, write_table
from strata.sources.tables import (BY_TABLE, INGEST_SPEC_SCHEMA, STREAM, TRACK, USER,
                                   WATERMARK_SCHEMA, Entity, as_of, conform, read_entity,
                                   read_table)
from strata.sources.watermarks import WatermarkStore, format_cdc, parse_cdc
from strata.session import Workspace

# Commit time splitting the initial load from the later changes.
INITIAL_LOAD_CUT = "2025-10-01 00:00:00"

# Daily run schedule for the multi-run play ingest: every midnight in range.
PLAY_RUNS_FIRST = dt.datetime(2025, 12, 2)
PLAY_RUNS_LAST = dt.datetime(2026, 2, 21)
# Commit time up to which plays were landed before the daily schedule began.
FIRST_PLAY_LOAD = "2025-12-01 00:00:00"

# Type of the play change column, for parsing stored play watermarks.
_TIMESTAMP = TRACK.schema["updated_at"].dataType


def source_reader(spark: SparkSession, sf_dir: str, cut: str | None = None):
    """A function from table name to the source table, optionally as of a commit time."""
    def read(table: str) -> DataFrame:
        entity = BY_TABLE.get(table)
        df = read_entity(spark, sf_dir, entity) if entity else read_table(spark, sf_dir, table)
        if cut is not None and entity is not None and entity.commit_col:
            df = as_of(df, cut, entity.commit_col)
        return df
    return read


def specs_of(spark: SparkSession, sf_dir: str) -> list[IngestSpec]:
    return read_specs(conform(read_table(spark, sf_dir, "ingest_specs"), INGEST_SPEC_SCHEMA))


def watermarks_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    return conform(read_table(spark, sf_dir, "watermarks"), WATERMARK_SCHEMA)


def make_ingestor(spark: SparkSession, sf_dir: str, ws: Workspace,
                  stored_watermarks: bool = True, cut: str | None = None) -> Ingestor:
    """An ingestor over the source folder whose bronze and watermarks live in ``ws``."""
    store = WatermarkStore(spark, ws.path("watermarks"))
    if stored_watermarks:
        store.initialize(watermarks_of(spark, sf_dir))
    return Ingestor(source_reader(spark, sf_dir, cut), BronzeSink(spark, ws.path("bronze")), store)


def ingest_all_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One incremental run over every table in the ingest spec."""
    ws = Workspace.create(spark, "ingest_all_tables")
    ingestor = make_ingestor(spark, sf_dir, ws)
    return results_frame(spark, ingestor.ingest_all(specs_of(spark, sf_dir)))


def ingest_one_table(spark: SparkSession, sf_dir: str,
                     spec: IngestSpec = IngestSpec("src", "fact_stream", "stream_timestamp", ""),
                     ) -> DataFrame:
    """Single-table ingest entry point (plays by default)."""
    ws = Workspace.create(spark, "ingest_one_table")
    ingestor = make_ingestor(spark, sf_dir, ws)
    return results_frame(spark, [ingestor.ingest(spec)])


def incremental_extract(spark: SparkSession, sf_dir: str, table: str = USER.table,
                        cdc_col: str = USER.sequence) -> DataFrame:
    """Rows of a table whose change column is strictly past its stored watermark."""
    stored = {r["table_name"]: r["cdc"] for r in watermarks_of(spark, sf_dir).collect()}
    return extract(source_reader(spark, sf_dir)(table), cdc_col, stored.get(table))


def backfill_extract(spark: SparkSession, sf_dir: str, table: str = "dim_artist") -> DataFrame:
    """Land a table's rows past its spec's backfill bound; return the landed load."""
    ws = Workspace.create(spark, "backfill_extract")
    ingestor = make_ingestor(spark, sf_dir, ws)
    spec = next(s for s in specs_of(spark, sf_dir) if s.table_name == table)
    result = ingestor.ingest(spec)
    entity = BY_TABLE[table]
    if not result.new_load:
        return spark.createDataFrame([], entity.schema)
    return spark.read.schema(entity.schema).parquet(result.load_path)


def watermark_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store watermark documents, raise each to its table's high-water mark, read them back."""
    ws = Workspace.create(spark, "watermark_roundtrip")
    store = WatermarkStore(spark, ws.path("watermarks"))
    store.initialize(watermarks_of(spark, sf_dir))
    read = source_reader(spark, sf_dir)
    specs = specs_of(spark, sf_dir)
    for spec in specs:
        old = store.read(spec.table_name)
        hwm = high_water_mark(read(spec.table_name), spec.cdc_col).first()["cdc"]
        if hwm is None:
            continue
        data_type = read(spec.table_name).schema[spec.cdc_col].dataType
        old_value = parse_cdc(old, data_type)
        if old_value is None or hwm > old_value:
            store.write(spec.table_name, format_cdc(hwm))
    names = spark.createDataFrame([(s.table_name,) for s in specs], "table_name string")
    return names.join(store.read_all(), "table_name", "inner")


def empty_load_skip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the whole ingest twice on an unchanged source; describe the second run."""
    ws = Workspace.create(spark, "empty_load_skip")
    ingestor = make_ingestor(spark, sf_dir, ws)
    specs = specs_of(spark, sf_dir)
    ingestor.ingest_all(specs)
    second = ingestor.ingest_all(specs)
    rows = [(r.table_name, r.rows_copied, r.new_load, r.new_watermark != r.old_watermark)
            for r in second]
    return spark.createDataFrame(
        rows, "table_name string, rows_copied bigint, new_load boolean, watermark_moved boolean")


def bronze_parquet_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land one play extract past the stored watermark; read the bronze folder back."""
    ws = Workspace.create(spark, "bronze_parquet_sink")
    ingestor = make_ingestor(spark, sf_dir, ws)
    ingestor.ingest(IngestSpec("src", "fact_stream", "stream_timestamp", ""))
    entity = BY_TABLE["fact_stream"]
    if not ingestor.bronze.loads("fact_stream"):
        return spark.createDataFrame([], entity.schema)
    return ingestor.bronze.read("fact_stream")


def ingest_retry_after_failure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the user extract, fail before the watermark commit, rerun; read bronze back."""
    ws = Workspace.create(spark, "ingest_retry_after_failure")
    ingestor = make_ingestor(spark, sf_dir, ws)
    spec = IngestSpec("src", USER.table, USER.sequence, "")
    ingestor.land(spec)          # the run stops here: the load is landed, the watermark is not
    ingestor.ingest(spec)        # the retry extracts from the last committed watermark
    if not ingestor.bronze.loads(USER.table):
        return spark.createDataFrame([], USER.schema)
    return ingestor.bronze.read(USER.table).distinct()


def typed_source_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop, recreate and fill the typed user source table, then append the later batch."""
    ws = Workspace.create(spark, "typed_source_load")
    users = read_entity(spark, sf_dir, USER)
    table = create_typed_table(ws, "source", USER.table, USER.schema)
    insert_rows(spark, table, as_of(users, INITIAL_LOAD_CUT))
    insert_rows(spark, table, users.where(F.col("loaded_at") > F.lit(INITIAL_LOAD_CUT)
                                          .cast("timestamp_ntz")))
    return spark.read.table(table)


def source_table_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load tracks into an embedded database, then read them past the watermark there."""
    url = f"jdbc:derby:memory:strata_{uuid.uuid4().hex[:12]};create=true"
    write_table(read_entity(spark, sf_dir, TRACK), url, "DIM_TRACK")
    stored = {r["table_name"]: r["cdc"] for r in watermarks_of(spark, sf_dir).collect()}
    scanned = read_with_bound(spark, url, "DIM_TRACK", TRACK.sequence,
                              stored.get(TRACK.table), TRACK.schema, partition_column=TRACK.key)
    return scanned


def ingest_database(spark: SparkSession, url: str, sf_dir: str, ranges: int = READ_PARTITIONS) -> DataFrame:
    """Incremental ingest of every table in a folder's specs out of a database; one row per spec.

    Each table is read in ``ranges`` ranges of its key at once, landed as one
    load, and only then is its watermark written. The figures are read back from
    bronze and the stored watermarks.
    """
    ws = Workspace.create(spark, "ingest_database")
    store, bronze = WatermarkStore(spark, ws.path("watermarks")), BronzeSink(spark, ws.path("bronze"))
    store.initialize(watermarks_of(spark, sf_dir))
    ingestor, frames = Ingestor(database_source(spark, url, ranges), bronze, store), []
    for spec in specs_of(spark, sf_dir):
        ingestor.ingest(spec)
        entity = BY_TABLE[spec.table_name]
        landed = (bronze.read(entity.table, entity.schema) if bronze.loads(entity.table)
                  else spark.createDataFrame([], entity.schema))
        frames.append(landed.agg(
            F.lit(entity.table).alias("table_name"), F.count(F.lit(1)).alias("rows_landed"),
            F.count_if(F.col(entity.key).isNull()).alias("null_key_rows"),
            F.countDistinct(entity.key).alias("distinct_keys"),
            F.lit(store.read(entity.table)).cast("string").alias("new_watermark")))
    return union_all(frames)


def run_schedule(first: dt.datetime, last: dt.datetime,
                 step: dt.timedelta = dt.timedelta(days=1)) -> list[dt.datetime]:
    out, c = [], first
    while c <= last:
        out.append(c)
        c += step
    return out


def run_play_schedule(spark: SparkSession, sf_dir: str, bronze: BronzeSink, store: WatermarkStore) -> list[tuple]:
    """Ingest plays at every time of the daily schedule; (time, rows, watermark) per run."""
    store.initialize(watermarks_of(spark, sf_dir).where(F.col("table_name") == "fact_stream"))
    spec = IngestSpec("src", "fact_stream", "stream_timestamp", "")
    rows = []
    for cut in run_schedule(PLAY_RUNS_FIRST, PLAY_RUNS_LAST):
        text = cut.strftime("%Y-%m-%d %H:%M:%S")
        ingestor = Ingestor(source_reader(spark, sf_dir, text), bronze, store)
        result = ingestor.ingest(spec)
        rows.append((cut, result.rows_copied, parse_cdc(result.new_watermark,
                                                         _TIMESTAMP)))
    return rows


def multi_run_incremental_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily play ingest over a run schedule, each run continuing from the last watermark."""
    ws = Workspace.create(spark, "multi_run_incremental_ingest")
    store = WatermarkStore(spark, ws.path("watermarks"))
    rows = run_play_schedule(spark, sf_dir, BronzeSink(spark, ws.path("bronze")), store)
    return spark.createDataFrame(
        rows, "run_cut timestamp_ntz, rows_copied bigint, watermark_after timestamp_ntz")


def land_missing(source: DataFrame, entity: Entity, bronze: BronzeSink, store: WatermarkStore) -> DataFrame:
    """Land the source rows that bronze lacks as one load, and read it.

    The watermark rises if a landed row is past it, so that the next run doesn't
    extract that row again; it never falls.
    """
    spark = source.sparkSession
    held = bronze.read(entity.table, entity.schema) if bronze.loads(entity.table) else source.where(F.lit(False))
    path, _, latest = bronze.land(missing_rows(source, held, entity.commit_col), entity.table, entity.sequence)
    if latest is not None:
        store.write(entity.table, format_cdc(latest))
    return spark.read.schema(entity.schema).parquet(path) if path else spark.createDataFrame([], entity.schema)


def recover_missed_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """After an initial load and weeks of daily extracts, land the plays that these have missed."""
    ws = Workspace.create(spark, "recover_missed_plays")
    store, bronze = WatermarkStore(spark, ws.path("watermarks")), BronzeSink(spark, ws.path("bronze"))
    plays = source_reader(spark, sf_dir)(STREAM.table)
    bronze.land(as_of(plays, FIRST_PLAY_LOAD), STREAM.table)
    run_play_schedule(spark, sf_dir, bronze, store)
    return land_missing(plays, STREAM, bronze, store)


def rows_missed_by_watermark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per table, late rows a strict-greater extract never sees: committed after the
    watermark passed their change value."""
    specs = {s.table_name: s for s in specs_of(spark, sf_dir)}
    read = source_reader(spark, sf_dir)
    frames = []
    for row in watermarks_of(spark, sf_dir).collect():
        spec = specs.get(row["table_name"])
        if spec is None:
            continue
        df = read(spec.table_name)
        w = F.lit(row["cdc"]).cast("timestamp_ntz")
        change = F.col(spec.cdc_col).cast("timestamp_ntz")
        late = change.isNotNull() & (change <= w) & (F.col("loaded_at") > w)
        frames.append(df.agg(F.count_if(late).alias("missed_rows"),
                             F.count_if(late & (change == w)).alias("at_watermark_rows"))
                      .select(F.lit(spec.table_name).alias("table_name"),
                              "missed_rows", "at_watermark_rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Runs of the daily schedule, each landing what is past the greatest value landed before it.
RECOVER_MISSED_PLAYS_SQL = f"""
WITH RECURSIVE runs AS (
  SELECT TIMESTAMP '{PLAY_RUNS_FIRST}' AS cut,
         (SELECT CAST(cdc AS TIMESTAMP) FROM watermarks WHERE table_name = 'fact_stream') AS bound
  UNION ALL
  SELECT cut + INTERVAL 1 DAY, greatest(bound, (SELECT max(stream_timestamp) FROM fact_stream f WHERE f.loaded_at <= runs.cut))
  FROM runs WHERE cut < TIMESTAMP '{PLAY_RUNS_LAST}')
SELECT * FROM fact_stream f
WHERE loaded_at > TIMESTAMP '{FIRST_PLAY_LOAD}'
  AND NOT EXISTS (SELECT 1 FROM runs WHERE f.loaded_at <= cut AND f.stream_timestamp > bound)
"""

INCREMENTAL_EXTRACT_SQL = """
SELECT * FROM dim_user
WHERE updated_at > (SELECT CAST(cdc AS TIMESTAMP) FROM watermarks WHERE table_name = 'dim_user')
"""

BACKFILL_EXTRACT_SQL = """
SELECT * FROM dim_artist
WHERE updated_at > (SELECT CAST(from_date AS TIMESTAMP) FROM ingest_specs
                    WHERE table_name = 'dim_artist' LIMIT 1)
"""

BRONZE_PARQUET_SINK_SQL = """
SELECT * FROM fact_stream
WHERE stream_timestamp > (SELECT CAST(cdc AS TIMESTAMP) FROM watermarks
                          WHERE table_name = 'fact_stream')
"""

SOURCE_TABLE_SCAN_SQL = """
SELECT * FROM dim_track
WHERE updated_at > (SELECT CAST(cdc AS TIMESTAMP) FROM watermarks WHERE table_name = 'dim_track')
"""

INGEST_RETRY_AFTER_FAILURE_SQL = """
SELECT DISTINCT * FROM dim_user
WHERE updated_at > (SELECT CAST(cdc AS TIMESTAMP) FROM watermarks WHERE table_name = 'dim_user')
"""

TYPED_SOURCE_LOAD_SQL = "SELECT * FROM dim_user"

ROWS_MISSED_BY_WATERMARK_SQL = """
WITH w AS (SELECT table_name, CAST(cdc AS TIMESTAMP) AS w FROM watermarks),
c AS (
  SELECT 'dim_user' AS table_name, updated_at AS v, loaded_at FROM dim_user
  UNION ALL SELECT 'dim_artist', updated_at, loaded_at FROM dim_artist
  UNION ALL SELECT 'dim_track', updated_at, loaded_at FROM dim_track
  UNION ALL SELECT 'fact_stream', stream_timestamp, loaded_at FROM fact_stream)
SELECT w.table_name,
       count(c.v) FILTER (WHERE c.v <= w.w AND c.loaded_at > w.w) AS missed_rows,
       count(c.v) FILTER (WHERE c.v = w.w AND c.loaded_at > w.w) AS at_watermark_rows
FROM w LEFT JOIN c ON c.table_name = w.table_name
GROUP BY w.table_name
"""

_SPEC_BOUNDS = """
WITH s AS (SELECT DISTINCT table_name, cdc_col, from_date FROM ingest_specs),
b AS (SELECT s.table_name, s.from_date, w.cdc AS old,
             CASE WHEN s.from_date <> '' THEN s.from_date ELSE w.cdc END AS bound
      FROM s LEFT JOIN watermarks w ON w.table_name = s.table_name),
c AS (
  SELECT 'dim_user' AS table_name, CAST(updated_at AS TIMESTAMP) AS v FROM dim_user
  UNION ALL SELECT 'dim_artist', updated_at FROM dim_artist
  UNION ALL SELECT 'dim_track', updated_at FROM dim_track
  UNION ALL SELECT 'dim_date', CAST(date AS TIMESTAMP) FROM dim_date
  UNION ALL SELECT 'fact_stream', stream_timestamp FROM fact_stream),
q AS (
  SELECT b.table_name, b.old, b.from_date,
         count(c.table_name) AS rows_copied, max(c.v) AS max_v
  FROM b LEFT JOIN c ON c.table_name = b.table_name
                    AND (b.bound IS NULL OR c.v > CAST(b.bound AS TIMESTAMP))
  GROUP BY b.table_name, b.old, b.from_date)
"""

_FORMAT_NEW = """
CASE WHEN max_v IS NULL OR (old IS NOT NULL AND max_v <= CAST(old AS TIMESTAMP)) THEN old
     WHEN table_name = 'dim_date' THEN strftime(max_v, '%Y-%m-%d')
     WHEN microsecond(max_v) % 1000000 <> 0 THEN strftime(max_v, '%Y-%m-%d %H:%M:%S.%f')
     ELSE strftime(max_v, '%Y-%m-%d %H:%M:%S') END
"""

INGEST_ALL_TABLES_SQL = _SPEC_BOUNDS + f"""
SELECT table_name, rows_copied, old AS old_watermark, {_FORMAT_NEW} AS new_watermark FROM q
"""

INGEST_ONE_TABLE_SQL = _SPEC_BOUNDS + f"""
SELECT table_name, rows_copied, old AS old_watermark, {_FORMAT_NEW} AS new_watermark FROM q
WHERE table_name = 'fact_stream'
"""

EMPTY_LOAD_SKIP_SQL = _SPEC_BOUNDS + """
SELECT table_name,
       CASE WHEN from_date <> '' THEN rows_copied ELSE 0 END AS rows_copied,
       (from_date <> '' AND rows_copied > 0) AS new_load,
       false AS watermark_moved
FROM q
"""

WATERMARK_ROUNDTRIP_SQL = """
WITH s AS (SELECT DISTINCT table_name FROM ingest_specs),
m AS (
  SELECT 'dim_user' AS table_name, max(updated_at) AS max_v FROM dim_user
  UNION ALL SELECT 'dim_artist', max(updated_at) FROM dim_artist
  UNION ALL SELECT 'dim_track', max(updated_at) FROM dim_track
  UNION ALL SELECT 'dim_date', CAST(max(date) AS TIMESTAMP) FROM dim_date
  UNION ALL SELECT 'fact_stream', max(stream_timestamp) FROM fact_stream),
q AS (SELECT s.table_name, w.cdc AS old, m.max_v
      FROM s LEFT JOIN watermarks w ON w.table_name = s.table_name
             LEFT JOIN m ON m.table_name = s.table_name)
""" + f"SELECT table_name, {_FORMAT_NEW} AS cdc FROM q"
