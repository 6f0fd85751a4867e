"""Join operators: spec-driven star joins, point-in-time version joins, key checks.

Every join here is an equi-join, so the planner can pick broadcast, sort-merge
or shuffled-hash by measured size, and adaptive execution can split a hot
key. Range conditions (a play's time inside a version's interval) are
evaluated after an equi-join on (key, time bucket), never as a cross product.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class JoinEntry:
    """One entry of a star-join spec.

    ``condition`` is a SQL boolean expression over the aliases; the first
    entry of a spec is the base and has none. ``cols`` are SQL expressions,
    usually ``alias.column``, selected in order.
    """

    frame: DataFrame
    alias: str
    cols: Sequence[str]
    condition: str | None = None


def star_join(spec: Sequence[JoinEntry], how: str = "left") -> DataFrame:
    """Fold a spec into joins: base first, later entries joined in order.

    With the default left joins every base row yields at least one row, and
    exactly one when each later entry matches at most one row.
    """
    if not spec:
        raise ValueError("empty join spec")
    base = spec[0]
    if base.condition:
        raise ValueError("the first entry of a join spec is the base and takes no condition")
    out = base.frame.alias(base.alias)
    for entry in spec[1:]:
        if not entry.condition:
            raise ValueError(f"join entry {entry.alias!r} has no condition")
        out = out.join(entry.frame.alias(entry.alias), F.expr(entry.condition), how)
    cols = [c for entry in spec for c in entry.cols]
    return out.selectExpr(*cols)


def version_at(facts: DataFrame, versions: DataFrame, key: str, ts_col: str,
               attrs: Sequence[str], start_col: str = "__START_AT",
               end_col: str = "__END_AT", grain: str = "month",
               prefix: str = "", latest=None) -> DataFrame:
    """Attach to each fact the attributes of the version valid at its time.

    A version covers [start, end); an open version (null end) covers all
    later time. Versions are expanded to the ``grain`` buckets they span and
    equi-joined to facts on (key, bucket), then the interval test picks the
    covering one. Each fact is paired only with its key's versions that
    overlap its bucket, not with the whole history of the key, and a fact
    with no covering version keeps null attributes. ``latest`` (a scalar
    column) bounds open versions; by default it is the facts' greatest time,
    and callers whose facts are expensive to recompute pass a cheaper
    equivalent bound.
    """
    if latest is None:
        latest = facts.select(F.max(ts_col)).scalar()
    upper = F.coalesce(F.col(end_col), F.greatest(latest.cast(versions.schema[start_col].dataType),
                                                   F.col(start_col)))
    first_bucket = F.trunc(F.to_date(F.col(start_col)), grain)
    last_bucket = F.trunc(F.to_date(upper), grain)
    step = F.expr(f"INTERVAL 1 {grain.upper()}")
    renamed = [F.col(a).alias(f"{prefix}{a}") for a in attrs]
    expanded = (versions.where(F.col(key).isNotNull())
                .select(F.col(key).alias("__vkey"), F.col(start_col).alias("__vstart"),
                        F.col(end_col).alias("__vend"), *renamed,
                        F.explode(F.sequence(first_bucket, F.greatest(first_bucket, last_bucket),
                                             step)).alias("__bucket")))
    bucketed = facts.withColumn("__fbucket", F.trunc(F.to_date(F.col(ts_col)), grain))
    cond = ((bucketed[key] == expanded["__vkey"])
            & (bucketed["__fbucket"] == expanded["__bucket"])
            & (expanded["__vstart"] <= bucketed[ts_col])
            & (expanded["__vend"].isNull() | (bucketed[ts_col] < expanded["__vend"])))
    joined = bucketed.join(expanded, cond, "left")
    return joined.drop("__fbucket", "__vkey", "__vstart", "__vend", "__bucket")


def flag_missing(facts: DataFrame, dimension: DataFrame, fact_key: str,
                 dim_key: str, flag: str) -> DataFrame:
    """Add ``flag``: true when the fact's key is null or matches no dimension key.

    The dimension is reduced to its distinct non-null keys (partially
    aggregated) before the join, so repeated versions never multiply facts.
    """
    keys = (dimension.where(F.col(dim_key).isNotNull())
            .select(F.col(dim_key).alias("__dkey")).distinct()
            .withColumn("__found", F.lit(True)))
    joined = facts.join(keys, facts[fact_key] == keys["__dkey"], "left")
    return (joined.withColumn(flag, F.col("__found").isNull())
            .drop("__dkey", "__found"))
