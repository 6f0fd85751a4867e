"""Stored tables split by key hash, of which an update rewrites only the parts it touches.

A table's rows lie in buckets, chosen by the hash of their key. Each published
version is a small manifest that names the current folder of every bucket, so a
reader sees one version whole, whatever is being written beside it. A new
version writes folders for the touched buckets alone and carries the others on.

Versions have one rising sequence of numbers. A manifest also records the last
batch that each stream has applied, so that a replayed batch is recognised. The
session catalog gets a view of the table's name over the current folders;
a session whose catalog lacks it finds the newest manifest again.

Folders that no recent version needs are removed if this object wrote them.
Those of earlier runs stay; no manifest since names them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources import fs

BUCKETS = 16
# Versions whose folders stay readable for queries that began before a newer one appeared.
KEPT_VERSIONS = 3
BUCKET_COL = "stored_bucket"


@dataclass(frozen=True)
class Manifest:
    """One version: where each bucket lies, and the last batch applied per stream."""

    number: int
    schema: T.StructType
    buckets: int
    folders: dict[int, str]
    batches: dict[str, int]

    def to_json(self) -> str:
        return json.dumps({"number": self.number, "schema": self.schema.jsonValue(), "buckets": self.buckets,
                           "folders": self.folders, "batches": self.batches})

    @classmethod
    def from_json(cls, text: str) -> "Manifest":
        doc = json.loads(text)
        return cls(doc["number"], T.StructType.fromJson(doc["schema"]), doc["buckets"],
                   {int(b): f for b, f in doc["folders"].items()}, doc["batches"])


@dataclass
class BucketedTable:
    """A table at ``root`` that the catalog shows as the view ``name``.

    ``shown`` is a condition on stored rows; only rows that meet it are part of
    the view and of ``read_rows``.
    """

    spark: SparkSession
    name: str
    root: str
    keys: list[str]
    buckets: int = BUCKETS
    shown: str | None = None
    _written: list[str] = field(default_factory=list)
    _recent: list[set[str]] = field(default_factory=list)

    def manifest(self) -> Manifest | None:
        """The newest version, or None if there is none yet."""
        names = fs.list_files(self.spark, f"{self.root}/_versions")
        return Manifest.from_json(fs.read_text(self.spark, f"{self.root}/_versions/{max(names)}")) if names else None

    def last_batch(self, stream: str = "changes") -> int:
        """Number of the last batch that ``stream`` has applied, -1 if none."""
        current = self.manifest()
        return current.batches.get(stream, -1) if current else -1

    def read_stored(self, buckets: list[int] | None = None) -> DataFrame | None:
        """All stored rows, of some buckets if given; None if nothing was ever published."""
        current = self.manifest()
        if current is None:
            return None
        folders = [f"{self.root}/{f}" for b, f in sorted(current.folders.items()) if buckets is None or b in buckets]
        if not folders:
            return self.spark.createDataFrame([], current.schema)
        return self.spark.read.schema(current.schema).parquet(*folders)

    def read_rows(self) -> DataFrame | None:
        rows = self.read_stored()
        return rows.where(self.shown) if rows is not None and self.shown else rows

    def _bucket(self):
        current = self.manifest()
        return F.pmod(F.hash(*self.keys), F.lit(current.buckets if current else self.buckets))

    def touched(self, rows: DataFrame) -> list[int]:
        """Buckets that hold the keys of ``rows``."""
        return sorted(r[0] for r in rows.select(self._bucket()).distinct().collect())

    def stage(self, rows: DataFrame, gathered: bool = False) -> str:
        """Write rows that no reader sees yet; returns the name of their folder.

        ``gathered`` rows come from an aggregation or window by the table's keys. They are
        spread over tasks by key already and are written without another shuffle. Rows
        are sorted by key, which stores them, and later shuffles them, in less space.
        """
        folder = f"rows_{uuid.uuid4().hex}"
        rows = rows.withColumn(BUCKET_COL, self._bucket())
        ((rows if gathered else rows.hint("rebalance", BUCKET_COL)).sortWithinPartitions(BUCKET_COL, *self.keys)
         .write.partitionBy(BUCKET_COL).option("compression", "zstd").parquet(f"{self.root}/{folder}"))
        return folder

    def read_staged(self, folder: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{folder}").select(schema.names)

    def publish(self, staged: str, schema: T.StructType, buckets: list[int] | None = None,
                batch_id: int | None = None, stream: str = "changes") -> None:
        """Make staged rows the contents of ``buckets`` (of the whole table if None)."""
        current = self.manifest()
        new = {int(name.split("=")[1]): f"{staged}/{name}" for name in fs.list_folders(self.spark, f"{self.root}/{staged}")}
        kept = {} if current is None or buckets is None else {
            b: f for b, f in current.folders.items() if b not in buckets}
        batches = dict(current.batches) if current else {}
        if batch_id is not None:
            batches[stream] = batch_id
        version = Manifest(current.number + 1 if current else 0, schema,
                           current.buckets if current else self.buckets, kept | new, batches)
        fs.write_text(self.spark, f"{self.root}/_versions/{version.number:012d}.json", version.to_json())
        self.show(version)
        self._written += new.values()
        self._recent = [*self._recent, set(version.folders.values())][-KEPT_VERSIONS:]
        self._remove_unneeded()

    def replace(self, rows: DataFrame, buckets: list[int] | None = None, batch_id: int | None = None,
                stream: str = "changes", gathered: bool = False) -> None:
        """Write rows and make them the contents of ``buckets`` (of the whole table if None)."""
        self.publish(self.stage(rows, gathered), rows.schema, buckets, batch_id, stream)

    def show(self, version: Manifest | None = None) -> None:
        """Point the catalog's view at a version, the newest if not given."""
        version = version or self.manifest()
        if version is None:
            return
        if version.folders:
            folders = ",".join(version.folders[b] for b in sorted(version.folders))
            columns = ", ".join(f"`{c}`" for c in version.schema.names)
            query = f"SELECT {columns} FROM parquet.`{self.root}/{{{folders}}}`"
        else:
            columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in version.schema)
            query = f"SELECT {columns} WHERE false"
        if self.shown and version.folders:
            query += f" WHERE {self.shown}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {query}")

    def _remove_unneeded(self) -> None:
        if len(self._recent) == KEPT_VERSIONS:
            needed = set().union(*self._recent)
            for folder in [f for f in self._written if f not in needed]:
                fs.remove_own_folder(self.spark, f"{self.root}/{folder}")
                self._written.remove(folder)
