"""Named tables in the session catalog, stored as Parquet at explicit paths.

``replace_table`` gives readers an atomic switch: each refresh writes a new
folder and only then repoints the table at it, so a reader sees either the
old or the new contents, never a partial write, and a refresh never appends.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.session import Workspace
from strata.sources import fs


def table_exists(spark: SparkSession, qualified: str) -> bool:
    return spark.catalog.tableExists(qualified.replace("`", ""))


def replace_table(ws: Workspace, layer: str, name: str, df: DataFrame) -> DataFrame:
    """Store ``df`` as the table ``layer.name``, replacing any previous contents.

    Returns the stored table read back.
    """
    spark = ws.spark
    qualified = ws.table(layer, name)
    folder = ws.path("tables", layer, name, f"v_{time.time_ns():020d}_{uuid.uuid4().hex[:8]}")
    df.write.mode("errorifexists").option("compression", "snappy").parquet(folder)
    if table_exists(spark, qualified):
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(qualified.replace("`", ""))
    else:
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{folder}'")
    return spark.read.table(qualified)


def stored_table(ws: Workspace, layer: str, name: str) -> DataFrame | None:
    """The table ``layer.name`` as last replaced, or None if it was never stored.

    A session whose catalog does not list the table finds its newest complete contents again.
    """
    spark = ws.spark
    qualified = ws.table(layer, name)
    if not table_exists(spark, qualified):
        root = ws.path("tables", layer, name)
        complete = [v for v in fs.list_folders(spark, root) if fs.exists_complete(spark, f"{root}/{v}")]
        if not complete:
            return None
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{root}/{max(complete)}'")
    return spark.read.table(qualified)


def create_typed_table(ws: Workspace, layer: str, name: str, schema: T.StructType) -> str:
    """Drop and recreate an empty table with declared column types; returns its name."""
    spark = ws.spark
    qualified = ws.table(layer, name)
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    folder = ws.path("tables", layer, name, f"t_{uuid.uuid4().hex[:12]}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {qualified} ({columns}) USING parquet LOCATION '{folder}'")
    return qualified


def insert_rows(spark: SparkSession, qualified: str, df: DataFrame,
                overwrite: bool = False) -> None:
    """Insert rows into a table by column name, cast to its declared types."""
    target = spark.read.table(qualified)
    cols = [df[f.name].cast(f.dataType).alias(f.name) for f in target.schema.fields]
    df.select(*cols).write.insertInto(qualified.replace("`", ""), overwrite=overwrite)
