"""Gold streams: append-only staging logs and incrementally maintained CDC targets.

Staging: silver (or source) rows stream into an append-only staging table;
expectations drop failing rows on the way in and their per-rule counts are
recorded from the stream's observed metrics.

Targets: a stream over the staging table runs ``foreachBatch``. A target's rows
are stored in buckets of keys (``strata.streaming.buckets``), and a micro-batch
reads and rewrites only the buckets that hold its keys:

* type 2 - the stored versions and the batch's changes together give the
  history again, so a late change is spliced in by its sequence value, not its
  arrival. Changes that delete their key are stored too, but not shown: they
  end a version and open none;
* type 1 - stored rows and the batch are reduced to the latest row per key, so
  an older re-sent row loses whatever its arrival.

Each batch publishes one new version, so readers never see a partial table.
Versions record the batch they include: a replayed batch is skipped, and
recomputing one gives the same rows, so results never depend on batch
boundaries, arrival order or replays.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.operators import scd
from strata.operators.quality import expect_or_drop, passes
from strata.streaming.buckets import BUCKETS, BucketedTable


def _bare(name: str) -> str:
    return name.replace("`", "")


@dataclass
class StagingFlow:
    """Rows streaming into an append-only staging log, with expectations."""

    name: str
    source: Callable[[SparkSession], DataFrame]   # returns a streaming DataFrame
    table: str
    table_path: str
    checkpoint: str
    rules: Mapping[str, str] = field(default_factory=dict)
    transform: Callable[[DataFrame], DataFrame] = lambda df: df


@dataclass
class CdcTarget:
    """A type 1 or type 2 table maintained from a staging log.

    ``deletes`` is a condition that tells changes which delete their key (type 2 only).
    """

    name: str
    staging_table: str
    table: str
    root: str
    checkpoint: str
    keys: Sequence[str]
    sequence: str
    scd_type: int = 2
    rules: Mapping[str, str] = field(default_factory=dict)
    deletes: str | None = None
    buckets: int = BUCKETS
    _store: BucketedTable | None = None

    def store(self, spark: SparkSession) -> BucketedTable:
        """The target's stored rows."""
        if self._store is None:
            shown = f"NOT coalesce({self.deletes}, false)" if self.deletes else None
            self._store = BucketedTable(spark, self.table, self.root, list(self.keys), self.buckets, shown)
        return self._store


def start_staging(spark: SparkSession, flow: StagingFlow) -> StreamingQuery:
    rows = flow.transform(flow.source(spark))
    if flow.rules:
        metrics = [F.count(F.lit(1)).alias("rows")]
        metrics += [F.count_if(~passes(p)).alias(f"failed_{r}") for r, p in flow.rules.items()]
        rows = expect_or_drop(rows.observe(f"rules_{flow.name}", *metrics), flow.rules)
    return (rows.writeStream.format("parquet")
            .option("checkpointLocation", flow.checkpoint)
            .option("path", flow.table_path).option("compression", "zstd")
            .outputMode("append").trigger(availableNow=True)
            .toTable(flow.table))


def rule_failures(query: StreamingQuery, flow: StagingFlow) -> dict[str, int]:
    """Rows dropped per rule over the run's micro-batches, from observed metrics."""
    totals = {r: 0 for r in flow.rules}
    for progress in query.recentProgress:
        metrics = (progress.observedMetrics or {}).get(f"rules_{flow.name}")
        if metrics is None:
            continue
        for r in flow.rules:
            totals[r] += int(metrics[f"failed_{r}"] or 0)
    return totals


def run_staging(spark: SparkSession, flow: StagingFlow) -> dict[str, int]:
    q = start_staging(spark, flow)
    q.awaitTermination()
    spark.catalog.refreshTable(_bare(flow.table))
    return rule_failures(q, flow)


def merge(target: CdcTarget, stored: DataFrame | None, changes: DataFrame) -> DataFrame:
    """The target's rows for the keys of ``stored`` and ``changes`` together."""
    keys = list(target.keys)
    if target.scd_type == 1:
        return scd.upsert(stored, changes, keys, target.sequence).select(changes.columns)
    if stored is not None:
        changes = stored.select(changes.columns).unionByName(changes)
    return scd.scd2_history(changes, keys, target.sequence)


def valid_changes(target: CdcTarget, batch: DataFrame) -> DataFrame:
    return scd.drop_incomplete(expect_or_drop(batch, target.rules), list(target.keys), target.sequence)


def apply_batch(spark: SparkSession, target: CdcTarget, batch: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch of staging rows to the target."""
    store = target.store(spark)
    if batch_id <= store.last_batch():
        return
    changes = valid_changes(target, batch)
    touched = store.touched(changes)
    store.replace(merge(target, store.read_stored(touched), changes), touched, batch_id, gathered=True)


@dataclass
class Upsert:
    """A type 1 batch whose result is written but not yet shown.

    ``new`` and ``old`` are the batch's keys as they are after and before it.
    """

    store: BucketedTable
    new: DataFrame
    old: DataFrame
    _staged: str
    _schema: T.StructType
    _touched: list[int]

    def publish(self, batch_id: int) -> None:
        self.store.publish(self._staged, self._schema, self._touched, batch_id)


def stage_upsert(spark: SparkSession, target: CdcTarget, batch: DataFrame) -> Upsert:
    """Reduce a batch and the stored rows of its buckets to the latest row per key.

    What the batch has changed is written beside the rows, where readers of the
    table don't see it, so that it needs no second look at the stored rows.
    """
    store = target.store(spark)
    changes = valid_changes(target, batch)
    touched = store.touched(changes)
    rows = scd.upsert(store.read_stored(touched), changes, list(target.keys), target.sequence)
    staged = store.stage(rows, gathered=True)
    changed = store.read_staged(staged, rows.schema).where(scd.CHANGED)
    return Upsert(store, changed.select(changes.columns), changed.where(F.col(scd.BEFORE).isNotNull()).select(f"{scd.BEFORE}.*"),
                  staged, rows.select(changes.columns).schema, touched)


def start_target(spark: SparkSession, target: CdcTarget) -> StreamingQuery:
    spark.catalog.refreshTable(_bare(target.staging_table))
    changes = spark.readStream.table(target.staging_table)
    return (changes.writeStream
            .foreachBatch(lambda df, bid: apply_batch(spark, target, df, bid))
            .option("checkpointLocation", target.checkpoint)
            .trigger(availableNow=True).start())


def run_target(spark: SparkSession, target: CdcTarget) -> DataFrame:
    """Drain the staging log's new rows into the target, then read the target."""
    start_target(spark, target).awaitTermination()
    return finish_target(spark, target)


def finish_target(spark: SparkSession, target: CdcTarget) -> DataFrame:
    """Read a drained target; a target whose log has no rows yet is created empty."""
    store = target.store(spark)
    if store.manifest() is None:
        store.replace(merge(target, None, spark.read.table(target.staging_table).where(F.lit(False))))
    elif not spark.catalog.tableExists(_bare(target.table)):
        store.show()
    return store.read_rows()
