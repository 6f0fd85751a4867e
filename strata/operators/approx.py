"""Sketch-based aggregates: bounded error for bounded memory per group.

Distinct counts are HyperLogLog sketches and ``percentile_approx`` is a
Greenwald-Khanna summary; all merge partial sketches map-side, so the
shuffle carries one small sketch per group and task instead of the distinct
values, and a hot group costs no more than any other.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import calendar_year, week_of_year

# Relative standard deviation of the distinct-count sketch. At 1% the chance
# of a group's estimate being off by more than 5% is negligible.
DISTINCT_RSD = 0.01

# Quantile sketch accuracy: the rank error is at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000


def approx_weekly_active_users(plays: DataFrame, users: DataFrame,
                               year_fn: Callable[[Column], Column] = calendar_year,
                               rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct users and exact plays per (year, ISO week, subscription type)."""
    ts = F.col("stream_timestamp")
    per_user_week = (plays.where("user_id is not null")
                     .groupBy("user_id", year_fn(ts).alias("year"), week_of_year(ts).alias("week"))
                     .agg(F.count(F.lit(1)).alias("plays")))
    joined = per_user_week.join(users.select("user_id", "subscription_type"), "user_id", "inner")
    return (joined.groupBy("year", "week", "subscription_type")
            .agg(F.approx_count_distinct("user_id", rsd).alias("approx_active_users"),
                 F.sum("plays").alias("total_streams")))


def approx_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                     quantiles: Sequence[float], names: Sequence[str],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated quantiles of ``value_col`` per group; each estimate is a value of the group."""
    est = F.percentile_approx(value_col, list(quantiles), accuracy)
    out = df.groupBy(*group_cols).agg(est.alias("__q"))
    value_type = df.schema[value_col].dataType
    return out.select(*group_cols, *[F.col("__q")[i].cast(value_type).alias(n)
                                     for i, n in enumerate(names)])


def approx_distinct_per_key(df: DataFrame, key: str, value_col: str, out_col: str,
                            count_col: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct ``value_col`` and exact row count per ``key`` (non-null values only).

    There may be as many keys as rows, so a key's sketch starts as a short list of
    hashes and takes its full size only if the key has thousands of values.
    """
    # A sketch of 2^k registers has a relative standard deviation of 1.04 / sqrt(2^k).
    log_registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    sketch = F.hll_sketch_agg(F.xxhash64(value_col), log_registers)
    return (df.where(F.col(value_col).isNotNull())
            .groupBy(key)
            .agg(F.hll_sketch_estimate(sketch).alias(out_col),
                 F.count(F.lit(1)).alias(count_col)))
