"""Rows that one copy of a table has and another lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def day_digests(rows: DataFrame, day: Column) -> DataFrame:
    """Per day: how many rows, and a digest that doesn't depend on their order."""
    hashed = F.xxhash64(*(F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in rows.columns))
    return rows.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(hashed.cast("decimal(20,0)")).alias("digest"))


def missing_rows(source: DataFrame, held: DataFrame, time_col: str) -> DataFrame:
    """Rows of ``source`` that ``held`` lacks, each as often as it is missing.

    Days of ``time_col`` whose digests agree are left out before rows are
    compared, so that after a complete load only digests are computed. A null
    time counts as a day of its own.
    """
    day = F.to_date(time_col)
    here = day_digests(held.select(source.columns), day).toDF("held_day", "held_n", "held_digest")
    same = F.expr("day <=> held_day AND n = held_n AND digest = held_digest")
    differing = day_digests(source, day).join(here, same, "left_anti").select(F.col("day").alias("differing_day"))

    def of_those_days(rows: DataFrame) -> DataFrame:
        return rows.join(differing, day.eqNullSafe(F.col("differing_day")), "left_semi")

    return of_those_days(source).exceptAll(of_those_days(held.select(source.columns)))
