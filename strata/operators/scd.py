"""Slowly changing tables built from change logs.

A change log holds one row per change of a key, ordered by a sequence
column. The operators here are pure DataFrame functions, so the same code
computes a whole history in one batch and recomputes the touched keys of an
incremental batch (see ``strata.streaming.gold``).

Rules shared by all of them:

* rows with a null key or sequence are dropped;
* rows sharing (key, sequence) collapse to one: the greatest in column order
  (first differing column decides, null lowest, strings by code point);
* results never depend on batch boundaries, arrival order or replays.

Plans: ``collapse_changes`` and ``latest_per_key`` are one hash aggregation
each, partially aggregated before the shuffle, so repeated copies of a row
(however many) are combined map-side. ``scd2_history`` adds one window over
the key, on the already collapsed rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START_AT = "__START_AT"
END_AT = "__END_AT"
CHANGED = "__changed"
BEFORE = "__before"

Keys = str | Sequence[str]


def _keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def drop_incomplete(df: DataFrame, keys: Keys, sequence: str) -> DataFrame:
    """Drop rows whose key or sequence is null."""
    cond = F.col(sequence).isNotNull()
    for k in _keys(keys):
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def collapse_changes(df: DataFrame, keys: Keys, sequence: str) -> DataFrame:
    """One row per (key, sequence): the greatest row in column order.

    ``max`` over a struct compares field by field with nulls lowest, which is
    the tie rule; the aggregation is partial before the shuffle.
    """
    keys = _keys(keys)
    rest = [c for c in df.columns if c not in keys and c != sequence]
    grouped = drop_incomplete(df, keys, sequence).groupBy(*keys, sequence)
    if not rest:
        return grouped.agg().select(*df.columns)
    collapsed = grouped.agg(F.max(F.struct(*rest)).alias("__row"))
    return collapsed.select(*[F.col(f"__row.{c}").alias(c) if c in rest else F.col(c)
                              for c in df.columns])


def scd2_history(df: DataFrame, keys: Keys, sequence: str,
                 start_col: str = START_AT, end_col: str = END_AT) -> DataFrame:
    """Type 2 history with every column tracked.

    Each distinct (key, sequence) is a version; ``start_col`` is its sequence
    value and ``end_col`` the key's next greater sequence value, or null for
    the open version. Intervals are half-open and never overlap or leave gaps.
    """
    keys = _keys(keys)
    collapsed = collapse_changes(df, keys, sequence)
    w = Window.partitionBy(*keys).orderBy(F.col(sequence))
    return (collapsed
            .withColumn(start_col, F.col(sequence))
            .withColumn(end_col, F.lead(F.col(sequence)).over(w)))


def scd2_history_untracked(df: DataFrame, keys: Keys, sequence: str,
                           untracked: Sequence[str],
                           start_col: str = START_AT, end_col: str = END_AT) -> DataFrame:
    """Type 2 history where changes to ``untracked`` columns alone update in place.

    In sequence order a row opens a version when it is its key's first or any
    tracked column differs (null-safe) from the previous row; otherwise it
    updates the open version. A version keeps its tracked columns as opened
    and takes the untracked columns and the sequence from its last row.
    ``start_col`` is the first row's sequence, ``end_col`` the next version's
    start. A late row is placed by sequence and may split a version.
    """
    keys = _keys(keys)
    untracked = [c for c in untracked if c != sequence]
    tracked = [c for c in df.columns if c not in keys and c != sequence and c not in untracked]
    collapsed = collapse_changes(df, keys, sequence)
    w = Window.partitionBy(*keys).orderBy(F.col(sequence))
    tracked_now = F.struct(*tracked) if tracked else F.lit(True)
    opens = (F.lag(F.col(sequence)).over(w).isNull()
             | ~tracked_now.eqNullSafe(F.lag(tracked_now).over(w)))
    numbered = (collapsed
                .withColumn("__opens", opens.cast("int"))
                .withColumn("__version", F.sum("__opens").over(
                    w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    aggs = [F.min(sequence).alias(start_col)]
    if tracked:
        aggs.append(F.min_by(F.struct(*tracked), F.col(sequence)).alias("__first"))
    aggs.append(F.max_by(F.struct(*untracked, sequence), F.col(sequence)).alias("__last"))
    versions = numbered.groupBy(*keys, "__version").agg(*aggs)
    out_cols = []
    for c in df.columns:
        if c in keys:
            out_cols.append(F.col(c))
        elif c in tracked:
            out_cols.append(F.col(f"__first.{c}").alias(c))
        else:
            out_cols.append(F.col(f"__last.{c}").alias(c))
    wv = Window.partitionBy(*keys).orderBy(F.col(start_col))
    return (versions.select(*out_cols, F.col(start_col))
            .withColumn(end_col, F.lead(F.col(start_col)).over(wv)))


def latest_per_key(df: DataFrame, keys: Keys, sequence: str) -> DataFrame:
    """Type 1 table: the row with the greatest sequence per key.

    Ties on the sequence go to the greatest row in column order. A row with
    an older sequence than one already kept loses, whatever its arrival.
    """
    keys = _keys(keys)
    rest = [c for c in df.columns if c not in keys and c != sequence]
    latest = (drop_incomplete(df, keys, sequence)
              .groupBy(*keys)
              .agg(F.max(F.struct(F.col(sequence), *rest)).alias("__row")))
    return latest.select(*[F.col(c) if c in keys else F.col(f"__row.{c}").alias(c)
                           for c in df.columns])


def upsert(stored: DataFrame | None, changes: DataFrame, keys: Keys, sequence: str) -> DataFrame:
    """``latest_per_key`` of a table that has one row per key already and of changes to it.

    Stored rows meet the changes in a join, so they are neither aggregated nor
    compared with a second copy of themselves. Adds ``CHANGED``, true where the
    changes have the key, and ``BEFORE``, the stored row of such a key.
    """
    keys, columns = _keys(keys), changes.columns
    latest = latest_per_key(changes, keys, sequence)
    if stored is None:
        stored = latest.where(F.lit(False))
    ordered = [sequence, *(c for c in columns if c not in keys and c != sequence)]
    old = stored.select(*(F.col(c).alias(f"__stored_{c}") for c in columns))
    same = [F.col(k) == F.col(f"__stored_{k}") for k in keys]
    has_old, has_new = F.col(f"__stored_{keys[0]}").isNotNull(), F.col(keys[0]).isNotNull()
    now = F.greatest(F.when(has_new, F.struct(*ordered)),
                     F.when(has_old, F.struct(*(F.col(f"__stored_{c}").alias(c) for c in ordered))))
    before = F.when(has_old & has_new, F.struct(*(F.col(f"__stored_{c}").alias(c) for c in columns)))
    return (latest.join(old, same, "full_outer")
            .select(*(F.coalesce(k, f"__stored_{k}").alias(k) for k in keys), now.alias("__row"),
                    has_new.alias(CHANGED), before.alias(BEFORE))
            .select(*(F.col(c) if c in keys else F.col(f"__row.{c}").alias(c) for c in columns), CHANGED, BEFORE))


def current_versions(df: DataFrame, keys: Keys, sequence: str,
                     start_col: str = START_AT, end_col: str = END_AT) -> DataFrame:
    """The open versions of ``scd2_history``: one row per key, computed without a window."""
    latest = latest_per_key(df, keys, sequence)
    seq_type = df.schema[sequence].dataType
    return (latest.withColumn(start_col, F.col(sequence))
            .withColumn(end_col, F.lit(None).cast(seq_type)))


def open_versions(history: DataFrame, end_col: str = END_AT) -> DataFrame:
    """Rows of a type 2 table whose version is still open."""
    return history.where(F.col(end_col).isNull())


def closed_versions(history: DataFrame, end_col: str = END_AT) -> DataFrame:
    """Superseded rows of a type 2 table; the complement of ``open_versions``."""
    return history.where(F.col(end_col).isNotNull())


def key_history(history: DataFrame, key: str, values: Sequence) -> DataFrame:
    """Every version of the chosen keys."""
    return history.where(F.col(key).isin(list(values)))


def version_changes(history: DataFrame, keys: Keys, column: str,
                    start_col: str = START_AT) -> DataFrame:
    """Versions whose ``column`` differs (null-safe) from the key's previous version.

    Returns keys, ``start_col``, ``from_value`` and ``to_value``.
    """
    keys = _keys(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(start_col))
    prev = F.lag(F.col(column)).over(w)
    is_later = F.row_number().over(w) > 1
    return (history.select(*keys, start_col, column,
                           prev.alias("from_value"), is_later.alias("__later"))
            .where(F.col("__later") & ~F.col(column).eqNullSafe(F.col("from_value")))
            .select(*keys, start_col, "from_value", F.col(column).alias("to_value")))


def touched(batch: DataFrame, keys: Keys) -> DataFrame:
    """Distinct non-null keys present in a batch of changes."""
    keys = _keys(keys)
    cond: Column = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return batch.select(*keys).where(cond).distinct()
