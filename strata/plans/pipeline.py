"""The whole warehouse run: ingest, then silver, then gold, for successive loads.

Each load runs the three layers in a fixed order and communicates only
through storage: bronze folders and watermark documents, silver tables with
their stream checkpoints, and gold staging logs, targets and KPI tables. A
later load resumes every stream from its checkpoint, so nothing is read twice.

Streams don't read a load again that was corrected in place. The warehouse notes
when each load was written, and an entity whose loads have changed gets new
silver and gold tables, built from bronze as it is now; other entities go on.
The same way serves to erase rows for good, since no table keeps a trace of them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.quality import union_all
from strata.operators.scd import open_versions
from strata.plans.analytics import USER_WEEKLY_KPIS_SQL
from strata.plans.gold import STAGING_NAMES, TARGET_NAMES, run_gold_layer
from strata.plans.ingest import INITIAL_LOAD_CUT, source_reader, specs_of
from strata.plans.model import (ARTIST_COLS, CURRENT_USERS_SQL, DATE_COLS, GOLD_DIM_USER_SQL, GOLD_FACT_STREAM_SQL,
                                SILVER_TRACK_SQL, STREAM_COLS, TRACK_COLS, USER_COLS, history_sql, latest_row_sql)
from strata.plans.silver import entity_flow
from strata.session import Workspace, configure
from strata.sources import fs
from strata.sources.catalog import stored_table
from strata.sources.ingest import BronzeSink, Ingestor, IngestSpec, SourceReader
from strata.sources.tables import BY_TABLE, STREAM, USER, Entity
from strata.sources.watermarks import WatermarkStore
from strata.streaming import silver as S

# Commit times at which successive sessions see the source; the last two see all of it.
RUN_CUTS = ("2025-07-01 00:00:00", "2025-12-01 00:00:00", None, None)


@dataclass
class Warehouse:
    """Everything the layers store in a workspace: bronze loads, watermarks, silver, gold and KPI tables.

    Opening the same workspace again continues it, also in a session that knows
    nothing of earlier runs: tables its catalog lacks are found by their folders.
    Two runs of one warehouse must not overlap.
    """

    ws: Workspace

    def __post_init__(self) -> None:
        self.bronze = BronzeSink(self.ws.spark, self.ws.path("bronze"))
        self.watermarks = WatermarkStore(self.ws.spark, self.ws.path("watermarks"))
        self._made: set[str] = set()
        self._retired: list[str] = []

    def built_from(self) -> dict[str, dict]:
        """Per source table: the ``home`` of its silver and gold tables, and the ``loads`` they hold."""
        names = fs.list_files(self.ws.spark, self.ws.path("built_from"))
        return json.loads(fs.read_text(self.ws.spark, self.ws.path("built_from", max(names)))) if names else {}

    def _note(self, built: dict[str, dict]) -> None:
        if built != self.built_from():
            number = len(fs.list_files(self.ws.spark, self.ws.path("built_from")))
            fs.write_text(self.ws.spark, self.ws.path("built_from", f"{number:09d}.json"), json.dumps(built))

    def _home(self, name: str) -> Workspace:
        return Workspace(self.ws.spark, self.ws.path("rebuilt", name), f"{self.ws.run_id}_{name}") if name else self.ws

    def flow(self, entity: Entity, home: str | None = None) -> S.SilverFlow:
        """The entity's silver flow, by default that of the tables in use."""
        if home is None:
            home = self.built_from().get(entity.table, {}).get("home", "")
        return entity_flow(self._home(home), entity, S.FileSource(self.bronze.table_folder(entity.table)))

    def _folders(self, entity: Entity, home: str) -> list[str]:
        """Where the silver and gold rows of an entity lie."""
        silver, ws = self.flow(entity, home).table_path, self._home(home)
        return [silver, f"{silver}_keys", f"{silver}_staged",
                ws.path("gold", STAGING_NAMES[entity]), ws.path("gold", TARGET_NAMES[entity])]

    def run(self, specs: list[IngestSpec], source: SourceReader) -> dict[str, DataFrame]:
        """Ingest what is new in the source, then ``refresh`` its tables."""
        Ingestor(self._without_erased(source), self.bronze, self.watermarks).ingest_all(specs)
        return self.refresh([BY_TABLE[s.table_name] for s in specs])

    def refresh(self, entities: list[Entity]) -> dict[str, DataFrame]:
        """Bring silver, gold and the KPIs up to date with bronze; returns the gold tables.

        Tables built from a load that was replaced or removed since are built anew.
        """
        spark, built = self.ws.spark, self.built_from()
        kept, now = dict(built), dict(built)
        for e in entities:
            before, found = built.get(e.table, {"home": "", "loads": {}}), self.bronze.states(e.table)
            if all(found.get(load) == written for load, written in before["loads"].items()):
                kept[e.table] = now[e.table] = {"home": before["home"], "loads": found}
            else:
                now[e.table] = {"home": uuid.uuid4().hex[:8], "loads": found}
        # Noted before any stream reads them, so that a run that fails half-way can't hide a later correction.
        self._note(kept)
        homes = {e: now[e.table]["home"] for e in entities}
        self._made.update(f for e, home in homes.items() for f in self._folders(e, home) if not fs.exists(spark, f))
        flows = {e: self.flow(e, home) for e, home in homes.items()}
        S.run_all(spark, [f for e, f in flows.items() if self.bronze.loads(e.table)])
        tables = run_gold_layer(self.ws, {e: f.table for e, f in flows.items()},
                                {e: self._home(home) for e, home in homes.items()})
        self._note(now)
        for e in entities:
            if e.table in built and built[e.table]["home"] != homes[e]:
                self._retired += self._folders(e, built[e.table]["home"])
        return tables

    def _erased(self, key: str) -> DataFrame | None:
        path = self.ws.path("erased", key)
        return self.ws.spark.read.parquet(path).distinct() if fs.exists_complete(self.ws.spark, path) else None

    def _without_erased(self, source: SourceReader) -> SourceReader:
        """The source without rows of erased keys, so that neither runs nor backfills bring them back."""
        erased = {key: self._erased(key) for key in fs.list_folders(self.ws.spark, self.ws.path("erased"))}

        def read(table: str) -> DataFrame:
            rows = source(table)
            for key, keys in erased.items():
                if keys is not None and key in rows.columns:
                    rows = rows.join(keys, key, "left_anti").select(rows.columns)
            return rows
        return read

    def erase(self, keys: DataFrame, entities: list[Entity]) -> list[str]:
        """Erase all rows with one of ``keys`` (one column) from every layer, for good.

        The keys are stored first and all stored keys are applied, so an erasure
        that failed half-way is completed by calling this again. Queries that
        still read the former tables fail. Returns folders of earlier runs that hold
        erased rows: only their owner may delete them.
        """
        (key,) = keys.columns
        keys.where(F.col(key).isNotNull()).distinct().write.mode("append").parquet(self.ws.path("erased", key))
        for e in entities:
            if self.bronze.loads(e.table):
                self.bronze.remove_rows(e.table, self._erased(key))
        self.refresh(entities)
        return self.remove_retired()

    def remove_retired(self) -> list[str]:
        """Delete replaced loads and tables that this object wrote; returns the folders of others."""
        for folder in self._made.intersection(self._retired):
            fs.remove_own_folder(self.ws.spark, folder)
            self._retired.remove(folder)
        return self.bronze.remove_retired() + [f for f in self._retired if fs.exists(self.ws.spark, f)]

    def row_counts(self, entities: list[Entity]) -> DataFrame:
        """Rows per layer ('bronze', 'silver', 'gold') and entity."""
        spark, built, frames, empty = self.ws.spark, self.built_from(), [], []
        for e in entities:
            home = self._home(built[e.table]["home"])
            landed = self.bronze.read(e.table, e.schema) if self.bronze.loads(e.table) else None
            for layer, rows in (("bronze", landed), ("silver", spark.read.table(self.flow(e).table)),
                                ("gold", spark.read.table(home.table("gold", TARGET_NAMES[e])))):
                if rows is None:
                    empty.append((layer, e.entity, 0))
                else:
                    frames.append(rows.agg(F.count(F.lit(1)).alias("row_count"))
                                  .select(F.lit(layer).alias("layer"), F.lit(e.entity).alias("entity"), "row_count"))
        if empty:
            frames.append(spark.createDataFrame(empty, "layer string, entity string, row_count bigint"))
        return union_all(frames)

    def kpis(self, name: str) -> DataFrame:
        """A KPI table as the last run stored it."""
        return stored_table(self.ws, "gold", name)


def initial_specs(spark: SparkSession, sf_dir: str) -> list[IngestSpec]:
    """The folder's ingest specs without backfill bounds."""
    return [replace(s, from_date="") for s in specs_of(spark, sf_dir)]


def medallion_end_to_end(spark: SparkSession, sf_dir: str,
                         cuts: tuple[str | None, ...] = (INITIAL_LOAD_CUT, None)) -> DataFrame:
    """An initial and an incremental load through all layers; reconciled row counts.

    ``cuts`` are the commit times each load sees the source at (None: all of
    it). Specs are used without backfill bounds and start with no stored
    watermarks, so the first load lands everything it sees.
    """
    warehouse = Warehouse(Workspace.create(spark, "medallion_end_to_end"))
    specs = initial_specs(spark, sf_dir)
    for cut in cuts:
        warehouse.run(specs, source_reader(spark, sf_dir, cut))
    return warehouse.row_counts([BY_TABLE[s.table_name] for s in specs])


def warehouse_across_runs(spark: SparkSession, sf_dir: str,
                          cuts: tuple[str | None, ...] = RUN_CUTS) -> DataFrame:
    """Run one stored warehouse in a new session per commit time; the weekly KPIs stored after each run."""
    ws = Workspace.create(spark, "warehouse")
    for number, cut in enumerate(cuts, 1):
        session = spark.newSession()
        configure(session)
        warehouse = Warehouse(Workspace(session, ws.root, ws.run_id))
        warehouse.run(initial_specs(session, sf_dir), source_reader(session, sf_dir, cut))
        (warehouse.kpis("user_weekly_kpis").select(F.lit(number).alias("run"), "*")
         .write.mode("append").parquet(ws.path("reports", "weekly_kpis")))
    return spark.read.parquet(ws.path("reports", "weekly_kpis"))


def erase_former_listeners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Erase everyone whose subscription has ended from a stored warehouse; rows per table before and after."""
    warehouse, entities = Warehouse(Workspace.create(spark, "erase_former_listeners")), [USER, STREAM]
    tables = warehouse.run([IngestSpec("source", e.table, e.sequence) for e in entities], source_reader(spark, sf_dir))
    counts = warehouse.ws.path("reports", "rows_before")
    warehouse.row_counts(entities).withColumnRenamed("row_count", "rows_before").write.parquet(counts)
    former = open_versions(tables[TARGET_NAMES[USER]]).where("end_date IS NOT NULL").select(USER.key)
    warehouse.erase(former, entities)
    return spark.read.parquet(counts).join(
        warehouse.row_counts(entities).withColumnRenamed("row_count", "rows_after"), ["layer", "entity"])


def _landed_sql(table: str, cdc: str, cut: str, has_commit: bool) -> str:
    first = f"SELECT * FROM {table}" + (f" WHERE loaded_at <= TIMESTAMP '{cut}'" if has_commit else "")
    return (f"(SELECT * FROM ({first}) UNION ALL SELECT * FROM {table} "
            f"WHERE (SELECT max({cdc}) FROM ({first})) IS NULL "
            f"OR {cdc} > (SELECT max({cdc}) FROM ({first})))")


_U = _landed_sql("dim_user", "updated_at", INITIAL_LOAD_CUT, True)
_A = _landed_sql("dim_artist", "updated_at", INITIAL_LOAD_CUT, True)
_T = _landed_sql("dim_track", "updated_at", INITIAL_LOAD_CUT, True)
_D = _landed_sql("dim_date", "date", INITIAL_LOAD_CUT, False)
_F = _landed_sql("fact_stream", "stream_timestamp", INITIAL_LOAD_CUT, True)

_SILVER_T = SILVER_TRACK_SQL.replace("FROM dim_track", f"FROM {_T}")

MEDALLION_END_TO_END_SQL = f"""
SELECT 'bronze' AS layer, 'user' AS entity, count(*) AS row_count FROM {_U}
UNION ALL SELECT 'bronze', 'artist', count(*) FROM {_A}
UNION ALL SELECT 'bronze', 'track', count(*) FROM {_T}
UNION ALL SELECT 'bronze', 'date', count(*) FROM {_D}
UNION ALL SELECT 'bronze', 'stream', count(*) FROM {_F}
UNION ALL SELECT 'silver', 'user', count(*) FROM (SELECT DISTINCT user_id, updated_at FROM {_U})
UNION ALL SELECT 'silver', 'artist', count(*)
          FROM (SELECT DISTINCT artist_id, updated_at FROM {_A})
UNION ALL SELECT 'silver', 'track', count(*) FROM {_T}
UNION ALL SELECT 'silver', 'date', count(*) FROM {_D}
UNION ALL SELECT 'silver', 'stream', count(*) FROM {_F}
UNION ALL SELECT 'gold', 'user', count(*) FROM ({history_sql(
    f"SELECT * FROM {_U} WHERE user_id IS NOT NULL", USER_COLS, "user_id", "updated_at")})
UNION ALL SELECT 'gold', 'artist', count(*) FROM ({history_sql(
    f"SELECT * FROM {_A} WHERE artist_id IS NOT NULL", ARTIST_COLS, "artist_id", "updated_at")})
UNION ALL SELECT 'gold', 'track', count(*) FROM ({history_sql(
    _SILVER_T, TRACK_COLS, "track_id", "updated_at")})
UNION ALL SELECT 'gold', 'date', count(*) FROM ({history_sql(
    f"SELECT * FROM {_D}", DATE_COLS, "date_key", "date")})
UNION ALL SELECT 'gold', 'stream', count(*) FROM ({latest_row_sql(
    f"SELECT * FROM {_F}", STREAM_COLS, ["stream_id"], "stream_timestamp")})
"""


def _after_runs_sql(runs: int) -> str:
    """Weekly KPIs over what the first ``runs`` runs landed."""
    steps = []
    for table, cdc in (("dim_user", "updated_at"), ("fact_stream", "stream_timestamp")):
        for run, cut in enumerate(RUN_CUTS[:runs], 1):
            seen = f"SELECT * FROM main.{table}" + (f" WHERE loaded_at <= TIMESTAMP '{cut}'" if cut else "")
            new = f"(SELECT max({cdc}) FROM {table}_{run - 1})"
            steps.append(f"{table}_{run} AS ({seen})" if run == 1 else
                         f"{table}_{run} AS (SELECT * FROM {table}_{run - 1} UNION ALL "
                         f"SELECT * FROM ({seen}) WHERE {new} IS NULL OR {cdc} > {new})")
        steps.append(f"{table} AS (SELECT * FROM {table}_{runs})")
    return f"SELECT {runs} AS run, * FROM (WITH {', '.join(steps)} SELECT * FROM ({USER_WEEKLY_KPIS_SQL}))"


WAREHOUSE_ACROSS_RUNS_SQL = " UNION ALL ".join(_after_runs_sql(n) for n in range(1, len(RUN_CUTS) + 1))

_REMAINING_SQL = ", ".join(
    f"{t} AS (SELECT * FROM main.{t} WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM former))"
    for t in ("dim_user", "fact_stream"))


def _layer_counts_sql(column: str) -> str:
    tables = {("bronze", "user"): "SELECT * FROM dim_user", ("bronze", "stream"): "SELECT * FROM fact_stream",
              ("silver", "user"): "SELECT DISTINCT user_id, updated_at FROM dim_user",
              ("silver", "stream"): "SELECT * FROM fact_stream",
              ("gold", "user"): GOLD_DIM_USER_SQL, ("gold", "stream"): GOLD_FACT_STREAM_SQL}
    return " UNION ALL ".join(f"SELECT '{layer}' AS layer, '{entity}' AS entity, count(*) AS {column} FROM ({rows})"
                              for (layer, entity), rows in tables.items())


ERASE_FORMER_LISTENERS_SQL = f"""
WITH former AS (SELECT user_id FROM ({CURRENT_USERS_SQL}) WHERE end_date IS NOT NULL)
SELECT layer, entity, rows_before, rows_after
FROM ({_layer_counts_sql("rows_before")})
JOIN (WITH {_REMAINING_SQL} {_layer_counts_sql("rows_after")}) USING (layer, entity)
"""
