"""Watermark-based incremental ingest from source tables into bronze.

For each table in an ingest spec:

1. the bound is the spec's ``from_date`` when set (a backfill), else the
   table's stored watermark, else none;
2. rows whose change column is strictly greater than the bound qualify (a
   null change value never does) - a filter the scan pushes down to the
   source (Parquet row-group statistics, or the database for JDBC);
3. qualifying rows are written once, as Snappy Parquet, to a staging folder
   outside the watched bronze tree, while row count and largest change value
   are observed in the same pass;
4. a non-empty load is published into ``<bronze>/<table>/<table>_<UTC run
   time>`` with one folder move; an empty one is removed and leaves nothing;
5. only then is the watermark advanced, to the greater of the old value and
   the largest value landed. A failure before this step leaves the old
   watermark, so the retry extracts the same rows again (at-least-once);
   the silver and gold steps absorb repeats.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.sources import fs
from strata.sources.watermarks import WatermarkStore, format_cdc, parse_cdc


@dataclass(frozen=True)
class IngestSpec:
    """What to extract: a source table and its change column."""

    schema_name: str
    table_name: str
    cdc_col: str
    from_date: str = ""


@dataclass(frozen=True)
class LoadResult:
    """Outcome of landing one extract (before its watermark is committed)."""

    table_name: str
    rows_copied: int
    max_cdc: object
    old_watermark: str | None
    new_watermark: str | None
    load_path: str | None

    @property
    def new_load(self) -> bool:
        return self.load_path is not None


def read_specs(specs: DataFrame) -> list[IngestSpec]:
    """Specs from a (schema_name, table_name, cdc_col, from_date) table, one per table.

    The spec table is control data with one row per source table.
    """
    rows = specs.select("schema_name", "table_name", "cdc_col", "from_date").distinct()
    out = {}
    for r in rows.orderBy("table_name").collect():
        out.setdefault(r["table_name"], IngestSpec(r["schema_name"], r["table_name"],
                                                   r["cdc_col"], r["from_date"] or ""))
    return list(out.values())


def bound_for(spec: IngestSpec, stored: str | None) -> str | None:
    """The exclusive lower bound: a backfill's from_date, else the stored watermark."""
    return spec.from_date if spec.from_date else stored


def extract(df: DataFrame, cdc_col: str, bound: str | None) -> DataFrame:
    """Rows whose change column is strictly greater than ``bound`` (all rows if none).

    The bound is cast to the column's own type, so DATE and TIMESTAMP change
    columns compare exactly and the filter reaches the scan.
    """
    if bound is None or bound == "":
        return df
    data_type = df.schema[cdc_col].dataType
    return df.where(F.col(cdc_col) > F.lit(bound).cast(data_type))


def run_stamp() -> str:
    """UTC run time used to name a load, to the microsecond."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


class BronzeSink:
    """Bronze layer: one folder per table, one sub-folder per load.

    ``retired`` lists the folders of loads that others have replaced since.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.retired: list[str] = []
        self._landed: set[str] = set()

    def table_folder(self, table: str) -> str:
        return f"{self.root}/{table}"

    def land(self, df: DataFrame, table: str, cdc_col: str | None = None,
             stamp: str | None = None) -> tuple[str | None, int, object]:
        """Write ``df`` as one Snappy Parquet load; returns (load path or None, rows, max cdc).

        The load appears in the table's folder only when complete, and an
        empty extract leaves no file or folder behind.
        """
        stamp = stamp or run_stamp()
        name = f"{table}_{stamp}"
        staging = f"{self.root}/_incoming/{name}_{uuid.uuid4().hex[:8]}"
        obs = Observation(f"land_{table}_{uuid.uuid4().hex[:8]}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        metrics.append(F.max(cdc_col).alias("max_cdc") if cdc_col else F.lit(None).alias("max_cdc"))
        df.observe(obs, *metrics).write.option("compression", "snappy").parquet(staging)
        result = obs.get
        rows = int(result.get("rows", 0) or 0)
        if rows == 0:
            fs.remove_own_folder(self.spark, staging)
            return None, 0, None
        target = f"{self.table_folder(table)}/{name}"
        fs.rename(self.spark, staging, target)
        self._landed.add(target)
        return target, rows, result.get("max_cdc")

    def replace(self, df: DataFrame, table: str, load: str) -> None:
        """Put ``df`` in the place of a load, under the load's name; it may have no rows."""
        staging = f"{self.root}/_incoming/{load}_{uuid.uuid4().hex[:8]}"
        df.write.option("compression", "snappy").parquet(staging)
        target, old = f"{self.table_folder(table)}/{load}", f"{self.root}/_replaced/{load}_{uuid.uuid4().hex[:8]}"
        fs.rename(self.spark, target, old)
        fs.rename(self.spark, staging, target)
        self.retired.append(old)
        if target in self._landed:
            self._landed.add(old)
        self._landed.add(target)

    def remove_rows(self, table: str, keys: DataFrame) -> list[str]:
        """Rewrite the loads that hold rows with one of ``keys``, without those rows; returns their names.

        Rows with a null key stay. Each load keeps its own columns.
        """
        on = keys.columns
        load = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
        rows = self.read(table).select(load.alias("load"), *on)
        touched = sorted(r["load"] for r in rows.join(keys, on, "left_semi").select("load").distinct().collect())
        for name in touched:
            held = self.spark.read.parquet(f"{self.table_folder(table)}/{name}")
            self.replace(held.join(keys, on, "left_anti").select(held.columns), table, name)
        return touched

    def remove_retired(self) -> list[str]:
        """Delete replaced loads that this object landed; returns the folders of those that it didn't."""
        for folder in self._landed.intersection(self.retired):
            fs.remove_own_folder(self.spark, folder)
            self.retired.remove(folder)
        return list(self.retired)

    def read(self, table: str, schema=None) -> DataFrame:
        reader = self.spark.read.option("recursiveFileLookup", "true")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.table_folder(table))

    def loads(self, table: str) -> list[str]:
        return fs.list_folders(self.spark, self.table_folder(table))

    def states(self, table: str) -> dict[str, str]:
        """Every load with the time at which it was written, which a replaced load doesn't share."""
        return fs.completion_times(self.spark, self.table_folder(table))


SourceReader = Callable[[str], DataFrame]


class Ingestor:
    """Runs specs against a source, landing loads in bronze and keeping watermarks."""

    def __init__(self, source: SourceReader, bronze: BronzeSink, watermarks: WatermarkStore):
        self.source = source
        self.bronze = bronze
        self.watermarks = watermarks

    def land(self, spec: IngestSpec) -> LoadResult:
        """Extract and land one table without committing its watermark."""
        df = self.source(spec.table_name)
        old = self.watermarks.read(spec.table_name)
        bound = bound_for(spec, old)
        path, rows, max_cdc = self.bronze.land(extract(df, spec.cdc_col, bound),
                                               spec.table_name, spec.cdc_col)
        data_type = df.schema[spec.cdc_col].dataType
        new = old
        if max_cdc is not None:
            old_value = parse_cdc(old, data_type)
            if old_value is None or max_cdc > old_value:
                new = format_cdc(max_cdc)
        return LoadResult(spec.table_name, rows, max_cdc, old, new, path)

    def commit(self, result: LoadResult) -> None:
        """Advance the watermark after a complete, non-empty load."""
        if result.new_load and result.new_watermark is not None \
                and result.new_watermark != result.old_watermark:
            self.watermarks.write(result.table_name, result.new_watermark)

    def ingest(self, spec: IngestSpec) -> LoadResult:
        result = self.land(spec)
        self.commit(result)
        return result

    def ingest_all(self, specs: list[IngestSpec]) -> list[LoadResult]:
        """One table at a time, each with its own watermark."""
        return [self.ingest(spec) for spec in specs]


RESULT_SCHEMA = "table_name string, rows_copied bigint, old_watermark string, new_watermark string"


def results_frame(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    rows = [(r.table_name, r.rows_copied, r.old_watermark, r.new_watermark) for r in results]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def high_water_mark(df: DataFrame, cdc_col: str) -> DataFrame:
    """Global maximum of a change column, as a one-row frame ``cdc``."""
    return df.agg(F.max(cdc_col).alias("cdc"))
