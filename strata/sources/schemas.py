"""Schema drift for bronze loads: stored schemas, added columns and rescued values.

* Evolution (the default): each table's schema is inferred from its new bronze
  files, merged with the schema stored for that table, and stored again in a
  location of the table's own, with the names of the files it covers. Columns
  that appear later are appended; rows from older loads read them as null.
* Rescue: the schema is fixed. A value whose type does not fit its declared
  column becomes null there and is kept, as text, in a ``_rescued_data``
  JSON object together with the file it came from.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources import fs

RESCUE_COL = "_rescued_data"


class SourceReplacedError(RuntimeError):
    """A file that a table has already taken in was replaced by another of its name."""


class SchemaStore:
    """Versioned documents of one table: its schema and the source files it was inferred from."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def _newest(self) -> dict:
        names = fs.list_files(self.spark, self.location)
        return json.loads(fs.read_text(self.spark, f"{self.location}/{max(names)}")) if names else {}

    def read(self) -> T.StructType | None:
        doc = self._newest()
        return T.StructType.fromJson(doc["schema"]) if doc else None

    def seen(self) -> dict[str, str]:
        """Files and loads that the stored schema covers, with size and time of files."""
        return self._newest().get("seen", {})

    def write(self, schema: T.StructType, seen: dict[str, str]) -> None:
        number = len(fs.list_files(self.spark, self.location))
        fs.write_text(self.spark, f"{self.location}/{number:09d}.json",
                      json.dumps({"schema": schema.jsonValue(), "seen": seen}))


def merge_schemas(stored: T.StructType | None, inferred: T.StructType) -> T.StructType:
    """Stored columns in their order, then columns that are new in ``inferred``."""
    if stored is None:
        return inferred
    names = set(stored.fieldNames())
    return T.StructType(list(stored.fields) + [f for f in inferred.fields if f.name not in names])


def infer_schema(spark: SparkSession, paths: list[str], glob: str | None = None) -> T.StructType:
    """Merged schema of the Parquet files at or under ``paths`` (footers only)."""
    reader = spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(*paths).schema


def replaced(found: dict[str, str], seen: dict[str, str]) -> list[str]:
    """Names among ``seen`` that now stand for another file."""
    return [name for name, state in seen.items() if found.get(name, state) != state]


def evolve(spark: SparkSession, folder: str, store: SchemaStore,
           glob: str | None = None) -> T.StructType:
    """Merge the schema of files new in ``folder`` with the stored one, and store the result.

    Raises ``SourceReplacedError`` if a file seen before is now another, since
    a stream would not read it again.
    """
    stored, seen, found = store.read(), store.seen(), fs.list_states(spark, folder)
    if changed := replaced(found, seen):
        raise SourceReplacedError(f"already read, but replaced since: {', '.join(changed)} in {folder}")
    new = [name for name in found if name not in seen]
    if stored is not None and not new:
        return stored
    paths = [folder] if stored is None else [f"{folder}/{name}" for name in new]
    merged = merge_schemas(stored, infer_schema(spark, paths, glob))
    store.write(merged, seen | found)
    return merged


def rescue_cast(df: DataFrame, schema: T.StructType, file_col: Column | None = None) -> DataFrame:
    """Project ``df`` onto ``schema``; values that do not fit go to ``_rescued_data``.

    A present column of another type is cast with ``try_cast``; where the
    original was not null and the cast gives null, the original text is
    rescued. Columns absent from ``schema`` are rescued whole.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols, rescued = [], []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif present[f.name] == f.dataType:
            cols.append(F.col(f.name))
        else:
            cast = F.col(f.name).try_cast(f.dataType)
            cols.append(cast.alias(f.name))
            lost = F.col(f.name).isNotNull() & cast.isNull()
            rescued.append((f.name, F.when(lost, F.col(f.name).cast("string"))))
    for name in present:
        if name not in schema.fieldNames() and name != RESCUE_COL:
            rescued.append((name, F.col(name).cast("string")))
    if rescued:
        entries = F.array(*[F.struct(F.lit(n).alias("key"), v.alias("value")) for n, v in rescued])
        kept = F.filter(entries, lambda e: e["value"].isNotNull())
        pairs = F.map_from_entries(kept)
        if file_col is not None:
            pairs = F.map_concat(pairs, F.create_map(F.lit("_file_path"), file_col))
        rescue = F.when(F.size(kept) > 0, F.to_json(pairs))
    else:
        rescue = F.lit(None).cast("string")
    return df.select(*cols, rescue.alias(RESCUE_COL))


def read_rescued(spark: SparkSession, bronze_folder: str, schema: T.StructType) -> DataFrame:
    """Read every load of a bronze table against a fixed schema, rescuing misfits.

    Each load is read with its own file schema (a load is one write, so its
    files agree), projected onto ``schema`` by ``rescue_cast`` with the file
    path kept beside rescued values, and the loads are unioned.
    """
    frames = []
    for load in fs.list_folders(spark, bronze_folder):
        df = spark.read.parquet(f"{bronze_folder.rstrip('/')}/{load}")
        frames.append(rescue_cast(df, schema, F.col("_metadata.file_path")))
    if not frames:
        return spark.createDataFrame([], T.StructType(
            list(schema.fields) + [T.StructField(RESCUE_COL, T.StringType())]))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
