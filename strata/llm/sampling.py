"""Bounded, repeatable samples for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: Column, most: int) -> DataFrame:
    """At most ``most`` rows: those whose ``key`` has the smallest hash.

    A count of the rows first sets a bound on the hash, so that about twice as
    many rows as wanted are compared, however many there are. Rows with equal
    keys are taken or left together, up to the limit.
    """
    share = min(1.0, 2 * most / max(rows.count(), 1))
    draw = F.shiftrightunsigned(F.xxhash64(key), 1) / float(1 << 63)
    return (rows.withColumn("sample_draw", draw).where(F.col("sample_draw") <= share)
            .orderBy("sample_draw").limit(most).drop("sample_draw"))
