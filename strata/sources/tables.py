"""The source tables of the music-streaming star schema.

Each source table is a change log: a key appears once per change. The entity
descriptions below carry what the generic operators need - key, change
(sequence) column and declared schema - so that no operator hard-codes a
column name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared column types of the source tables, in source column order.
USER_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("subscription_type", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])
ARTIST_SCHEMA = T.StructType([
    T.StructField("artist_id", T.LongType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])
TRACK_SCHEMA = T.StructType([
    T.StructField("track_id", T.LongType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("artist_id", T.LongType()),
    T.StructField("album_name", T.StringType()),
    T.StructField("duration_sec", T.IntegerType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])
DATE_SCHEMA = T.StructType([
    T.StructField("date_key", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("weekday", T.StringType()),
])
STREAM_SCHEMA = T.StructType([
    T.StructField("stream_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("track_id", T.LongType()),
    T.StructField("date_key", T.IntegerType()),
    T.StructField("listen_duration", T.IntegerType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("stream_timestamp", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])
INGEST_SPEC_SCHEMA = T.StructType([
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("cdc_col", T.StringType()),
    T.StructField("from_date", T.StringType()),
])
WATERMARK_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("cdc", T.StringType()),
])


@dataclass(frozen=True)
class Entity:
    """One source table: its name, key, change column and declared schema."""

    entity: str
    table: str
    key: str
    sequence: str
    schema: T.StructType
    commit_col: str | None = "loaded_at"

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


USER = Entity("user", "dim_user", "user_id", "updated_at", USER_SCHEMA)
ARTIST = Entity("artist", "dim_artist", "artist_id", "updated_at", ARTIST_SCHEMA)
TRACK = Entity("track", "dim_track", "track_id", "updated_at", TRACK_SCHEMA)
DATE = Entity("date", "dim_date", "date_key", "date", DATE_SCHEMA, commit_col=None)
STREAM = Entity("stream", "fact_stream", "stream_id", "stream_timestamp", STREAM_SCHEMA)

ENTITIES = (USER, ARTIST, TRACK, DATE, STREAM)
BY_TABLE = {e.table: e for e in ENTITIES}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_entity(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """Read an entity's table, projected and cast to its declared schema."""
    df = read_table(spark, folder, entity.table)
    return conform(df, entity.schema)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared order and types, missing columns null."""
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            c = F.col(f.name)
            if df.schema[f.name].dataType != f.dataType:
                c = c.try_cast(f.dataType)
            cols.append(c.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def committed_by(df: DataFrame, cut: str, commit_col: str = "loaded_at",
                 inclusive: bool = True) -> Column:
    """Predicate: the row was committed to the source at or before ``cut``.

    A job that runs at time ``cut`` sees exactly these rows of a change log.
    """
    bound = F.lit(cut).cast(df.schema[commit_col].dataType)
    return F.col(commit_col) <= bound if inclusive else F.col(commit_col) < bound


def as_of(df: DataFrame, cut: str, commit_col: str = "loaded_at",
          inclusive: bool = True) -> DataFrame:
    """The change log as a reader at commit time ``cut`` sees it."""
    return df.where(committed_by(df, cut, commit_col, inclusive))
