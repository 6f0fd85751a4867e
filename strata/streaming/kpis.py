"""Streaming KPI maintenance and deduplication within a delay.

Weekly user KPIs are kept up to date from two change streams:

* plays stream into the type 1 play fact (latest row per stream_id);
* each plays micro-batch subtracts the replaced versions of its plays from
  their (user, year, week) cells and adds the new versions, so it reads and
  rewrites only the buckets of the fact and of the cells that it touches;
* user changes stream into the type 2 user history;
* after every batch the KPI table is rebuilt from the user-week cells
  joined to the open user versions. The cells are bounded by users x
  weeks, far smaller than the plays, and a user's newest version regroups
  all of the user's weeks, including weeks counted in earlier batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.functions.columns import calendar_year, week_of_year
from strata.operators import scd
from strata.sources import fs
from strata.streaming.buckets import BucketedTable
from strata.streaming.gold import CdcTarget, apply_batch, stage_upsert

CELL = ["user_id", "year", "week"]


def with_cell(plays: DataFrame, ts_col: str = "stream_timestamp") -> DataFrame:
    """Plays with a listener, tagged with their (calendar year, ISO week)."""
    ts = F.col(ts_col)
    return (plays.where(F.col("user_id").isNotNull())
            .withColumn("year", calendar_year(ts)).withColumn("week", week_of_year(ts)))


def cell_parts(tagged: DataFrame, sign: int = 1) -> DataFrame:
    """What each play adds to its (user, year, week): a play, listening seconds, and 1 if it has any.

    A ``sign`` of -1 takes it away.
    """
    listen = F.col("listen_duration").cast("long")
    return tagged.select(*CELL, F.lit(sign).cast("long").alias("plays"), (listen * sign).alias("listen"),
                                   F.when(listen.isNotNull(), sign).otherwise(0).cast("long").alias("listened"))


def add_cells(cells: DataFrame) -> DataFrame:
    """Cells summed up; those left without plays go."""
    return (cells.groupBy(*CELL).agg(*(F.sum(c).alias(c) for c in ("plays", "listen", "listened")))
            .where("plays > 0").withColumn("listen", F.expr("CASE WHEN listened > 0 THEN listen END")))


def cells_of(tagged: DataFrame) -> DataFrame:
    """Per (user, year, week): plays, listening seconds, and how many plays have any."""
    return add_cells(cell_parts(tagged))


def kpis_from_cells(cells: DataFrame, users: DataFrame) -> DataFrame:
    joined = cells.join(users.select("user_id", "subscription_type"), "user_id", "inner")
    return (joined.groupBy("year", "week", "subscription_type")
            .agg(F.count(F.lit(1)).alias("weekly_active_users"),
                 F.sum("plays").alias("total_streams"),
                 F.sum("listen").cast("bigint").alias("total_listen_duration")))


@dataclass
class WeeklyKpiState:
    """Stored tables of the streaming weekly KPIs."""

    plays: CdcTarget          # type 1 play fact
    users: CdcTarget          # type 2 user history
    cells: BucketedTable      # plays and listening time per user and week
    kpis: BucketedTable


def refresh_kpi_table(spark: SparkSession, state: WeeklyKpiState) -> None:
    cells, users = state.cells.read_rows(), state.users.store(spark).read_rows()
    if cells is not None and users is not None:
        state.kpis.replace(kpis_from_cells(cells, scd.open_versions(users)))


def apply_plays(spark: SparkSession, state: WeeklyKpiState, batch: DataFrame,
                batch_id: int) -> None:
    """One plays micro-batch: move its plays between cells, rebuild the KPIs, publish the new fact.

    The fact comes last because its batch number marks the batch as done: after
    a stop in between, the replay starts from the old fact, and the cells tell
    by their own batch number whether they have changed already.
    """
    fact, cells = state.plays.store(spark), state.cells
    if batch_id <= fact.last_batch():
        return
    upsert = stage_upsert(spark, state.plays, batch)
    if batch_id > cells.last_batch():
        moved = cell_parts(with_cell(upsert.new)).unionByName(cell_parts(with_cell(upsert.old), -1))
        of_users = cells.touched(moved)
        stored = cells.read_stored(of_users)
        cells.replace(add_cells(moved if stored is None else moved.unionByName(stored)), of_users, batch_id, gathered=True)
    refresh_kpi_table(spark, state)
    upsert.publish(batch_id)


def apply_users(spark: SparkSession, state: WeeklyKpiState, batch: DataFrame,
                batch_id: int) -> None:
    """One user micro-batch: recompute the touched users' history, rebuild the KPIs."""
    apply_batch(spark, state.users, batch, batch_id)
    refresh_kpi_table(spark, state)


def start(spark: SparkSession, changes: DataFrame, checkpoint: str,
          fn: Callable[[SparkSession, WeeklyKpiState, DataFrame, int], None],
          state: WeeklyKpiState) -> StreamingQuery:
    return (changes.writeStream
            .foreachBatch(lambda df, bid: fn(spark, state, df, bid))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_appended(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Everything ``append_new_rows`` has stored, with its ``__batch`` and ``__month``."""
    fs.mkdirs(spark, root)
    return spark.read.schema(T.StructType([
        *schema.fields, T.StructField("__batch", T.LongType()), T.StructField("__month", T.DateType())])).parquet(root)


def _without_repeats(rows: DataFrame, key: str, event_time: str, delay: str) -> DataFrame:
    """Per key and in order of time, the rows more than ``delay`` after the one kept before, and one without a time."""
    different = rows.dropDuplicates([key, event_time])
    wait = F.expr(f"INTERVAL {delay}")
    times = F.sort_array(F.collect_list(event_time))
    kept = different.groupBy(key).agg(times.alias("__times")).select(key, F.explode(F.aggregate(
        "__times", F.slice("__times", 1, 1), lambda kept, time: F.when(
            time > F.element_at(kept, -1) + wait, F.concat(kept, F.array(time))).otherwise(kept))).alias(event_time))
    return different.join(kept, [key, event_time], "left_semi").unionByName(different.where(F.col(event_time).isNull()))


def append_new_rows(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, key: str,
                    event_time: str, delay: str = "1 day") -> None:
    """Append a micro-batch's rows, without repeats of ``key``, to the Parquet folder ``root``.

    A row is a repeat if its key is stored, or kept from the same batch, with an
    event time at most ``delay`` away (or, like the row, with none). Instead of
    keeping state, each batch looks at the stored keys of the months it touches,
    so a new row is kept however late it comes. Rows without a key all stay. A
    batch appears with one rename, and a replay of a stored batch changes nothing.
    """
    done = f"{root}/__batch={batch_id}"
    if fs.exists(spark, done):
        return
    time, wait = F.col(event_time), F.expr(f"INTERVAL {delay}")
    batch = batch.persist()
    first, last = batch.agg(F.trunc(F.min(time) - wait, "month"), F.trunc(F.max(time) + wait, "month")).first()
    stored = read_appended(spark, root, batch.schema)
    near = (stored.where(F.col("__month").isNull() | F.col("__month").between(F.lit(first), F.lit(last)))
            .select(F.col(key).alias("__key"), time.alias("__time")))
    repeated = (F.col(key) == F.col("__key")) & (
        F.col("__time").between(time - wait, time + wait) | (F.col("__time").isNull() & time.isNull()))
    unstored = batch.where(F.col(key).isNotNull()).join(near, repeated, "left_anti")
    fresh = _without_repeats(unstored, key, event_time, delay).unionByName(batch.where(F.col(key).isNull()))
    staged = f"{root}_staged/{uuid.uuid4().hex}"
    (fresh.withColumn("__month", F.trunc(time, "month")).hint("rebalance", "__month")
     .write.partitionBy("__month").parquet(staged))
    fs.rename(spark, staged, done)
    batch.unpersist()
