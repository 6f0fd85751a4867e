"""Silver streams: bronze files to cleaned, append-only silver tables.

Each flow reads newly landed Parquet files once (a file stream source whose
progress lives in the flow's checkpoint), applies its cleaning, optionally
deduplicates, and appends to a catalog table at an explicit path. Deduplication
keeps no streaming state: the keys a table has taken in are stored in buckets,
and each batch looks only into those of its own keys. Runs use ``availableNow``: drain everything pending, then
stop, so a scheduled run resumes exactly where the previous one ended and a
rerun with no new files appends nothing.

A flow that rescues has a fixed schema. It streams the names of new files and reads
those of each file schema together, so loads whose columns or types have drifted
land in the same table, and what doesn't fit is kept as text beside the row.

Every flow has its own checkpoint and its own schema location; sharing one
would let a table pick up another table's columns.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.sources import fs
from strata.sources.schemas import RESCUE_COL, SchemaStore, evolve, rescue_cast
from strata.streaming.buckets import BucketedTable

# The file source skips files this much older than the newest it has seen; a table's
# files may be of any age, so the limit lies beyond any retention.
MAX_FILE_AGE = "36500d"
# Names of new files that one batch of a rescuing flow handles.
RESCUED_FILES = 10_000

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class FileSource:
    """A folder of Parquet files, optionally narrowed to names matching ``glob``."""

    folder: str
    glob: str | None = None

    def stream(self, spark: SparkSession, schema: T.StructType,
               max_files_per_trigger: int | None = None) -> DataFrame:
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true") \
            .option("maxFileAge", MAX_FILE_AGE)
        if self.glob:
            reader = reader.option("pathGlobFilter", self.glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(self.folder)


@dataclass
class SilverFlow:
    """One bronze-to-silver stream."""

    name: str
    source: FileSource
    table: str                       # qualified catalog name
    table_path: str
    checkpoint: str
    schema_location: str
    transform: Transform = lambda df: df
    dedup_keys: Sequence[str] | None = None
    schema: T.StructType | None = None   # fixed schema; None means evolve
    rescue: bool = False             # keep values that don't fit the fixed schema
    options: dict = field(default_factory=dict)
    _keys: BucketedTable | None = None

    def known_keys(self, spark: SparkSession) -> BucketedTable:
        """The deduplication keys of all rows in the table."""
        if self._keys is None:
            name = f"{self.table[:-1]}_keys`" if self.table.endswith("`") else f"{self.table}_keys"
            self._keys = BucketedTable(spark, name, f"{self.table_path}_keys", [self.dedup_keys[0]])
        return self._keys


def drop_rescue(df: DataFrame) -> DataFrame:
    return df.drop(RESCUE_COL)


def resolve_schema(spark: SparkSession, flow: SilverFlow) -> T.StructType:
    if flow.schema is not None:
        return flow.schema
    return evolve(spark, flow.source.folder, SchemaStore(spark, flow.schema_location),
                  flow.source.glob)


def _add_new_columns(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Widen an existing silver table with columns its source has gained."""
    if not spark.catalog.tableExists(table.replace("`", "")):
        return
    have = set(spark.read.table(table).columns)
    new = [f for f in schema.fields if f.name not in have and f.name != RESCUE_COL]
    if new:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")


def greatest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per combination of ``keys``, nulls included: the greatest in column order."""
    rest = [c for c in rows.columns if c not in keys]
    if not rest:
        return rows.distinct()
    return (rows.groupBy(*keys).agg(F.max(F.struct(*rest)).alias("kept_row"))
            .select(*(F.col(c) if c in keys else F.col(f"kept_row.{c}").alias(c) for c in rows.columns)))


def append_unknown(spark: SparkSession, flow: SilverFlow, batch: DataFrame, batch_id: int) -> None:
    """Append the batch's rows whose key the table lacks, one per key.

    The rows appear with one rename and their keys are stored after that; a
    replay goes on where the first attempt stopped.
    """
    keys, known = list(flow.dedup_keys), flow.known_keys(spark)
    if batch_id <= known.last_batch():
        return
    landed = f"{flow.table_path}/batch_{batch_id:010d}"
    if not fs.exists(spark, landed):
        rows = greatest_per_key(batch, keys)
        stored = known.read_stored(known.touched(batch))
        if stored is not None:
            stored = stored.toDF(*(f"known_{k}" for k in keys))
            same = [F.col(k).eqNullSafe(F.col(f"known_{k}")) for k in keys]
            rows = rows.join(stored, same, "left_anti")
        staged = f"{flow.table_path}_staged/{uuid.uuid4().hex}"
        rows.write.parquet(staged)
        fs.rename(spark, staged, landed)
    new = spark.read.schema(batch.schema).parquet(landed).select(*keys)
    touched = known.touched(new)
    stored = known.read_stored(touched)
    known.replace(new if stored is None else stored.unionByName(new), touched, batch_id)


def append_rescued(spark: SparkSession, flow: SilverFlow, files: DataFrame, batch_id: int) -> None:
    """Append the rows of newly landed files, cast to the flow's schema with misfits in ``_rescued_data``.

    A load's files were written together and agree, so one footer per folder
    tells its schema. All rows appear with one rename; a replay adds nothing.
    """
    landed = f"{flow.table_path}/batch_{batch_id:010d}"
    if fs.exists(spark, landed):
        return
    folders: dict[str, list[str]] = {}
    for row in files.select("path").toLocalIterator():
        folders.setdefault(row["path"].rsplit("/", 1)[0], []).append(row["path"])
    alike: dict[str, list[str]] = {}
    for paths in folders.values():
        alike.setdefault(spark.read.parquet(paths[0]).schema.json(), []).extend(paths)
    frames = [rescue_cast(spark.read.schema(T.StructType.fromJson(json.loads(schema))).parquet(*paths), flow.schema)
              for schema, paths in alike.items()]
    if frames:
        staged = f"{flow.table_path}_staged/{uuid.uuid4().hex}"
        flow.transform(reduce(DataFrame.unionByName, frames)).write.parquet(staged)
        fs.rename(spark, staged, landed)


def _create_table(spark: SparkSession, flow: SilverFlow, schema: T.StructType) -> None:
    """A table over all folders that batches add to its path."""
    fs.mkdirs(spark, flow.table_path)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {flow.table} ({columns}) USING parquet "
              f"OPTIONS (recursiveFileLookup 'true') LOCATION '{flow.table_path}'")


def _start_rescuing(spark: SparkSession, flow: SilverFlow) -> StreamingQuery:
    empty = spark.createDataFrame([], flow.schema)
    _create_table(spark, flow, flow.transform(rescue_cast(empty, flow.schema)).schema)
    names = (spark.readStream.format("binaryFile")
             .schema("path string, modificationTime timestamp, length bigint, content binary")
             .option("recursiveFileLookup", "true")
             .option("maxFileAge", MAX_FILE_AGE).option("maxFilesPerTrigger", str(RESCUED_FILES))
             .option("pathGlobFilter", flow.source.glob or "*.parquet"))
    return (names.load(flow.source.folder).select("path").writeStream
            .foreachBatch(lambda files, number: append_rescued(spark, flow, files, number))
            .option("checkpointLocation", flow.checkpoint).trigger(availableNow=True).start())


def start(spark: SparkSession, flow: SilverFlow) -> StreamingQuery:
    """Start one run of a flow: drain all pending files, then stop."""
    if flow.rescue:
        return _start_rescuing(spark, flow)
    schema = resolve_schema(spark, flow)
    out = flow.transform(drop_rescue(flow.source.stream(spark, schema)))
    _add_new_columns(spark, flow.table, out.schema)
    writer = (out.writeStream.option("checkpointLocation", flow.checkpoint)
              .trigger(availableNow=True)
              .queryName(f"{flow.name}_{abs(hash(flow.checkpoint)) % 10**8}"))
    if flow.dedup_keys:
        _create_table(spark, flow, out.schema)
        return writer.foreachBatch(lambda batch, number: append_unknown(spark, flow, batch, number)).start()
    return (writer.format("parquet").option("path", flow.table_path).option("compression", "zstd")
            .outputMode("append").toTable(flow.table))


def run(spark: SparkSession, flow: SilverFlow) -> None:
    start(spark, flow).awaitTermination()
    spark.catalog.refreshTable(flow.table.replace("`", ""))


def run_all(spark: SparkSession, flows: Sequence[SilverFlow]) -> None:
    """Start every flow, then wait until each has drained its input."""
    queries = [start(spark, f) for f in flows]
    for q in queries:
        q.awaitTermination()
    for f in flows:
        spark.catalog.refreshTable(f.table.replace("`", ""))
