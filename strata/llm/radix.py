"""Ranks by a distributed radix sort, least significant digit first.

Rows have places from 0 on, cut into blocks of equal size. One pass sorts them
stably by one digit of the key: every block counts its digits and numbers the
rows of each, running totals over digits and blocks tell where each digit of
each block begins, and together they give every row its new place. After the
last digit of the last key, places are ranks. No task ever holds more than a
block, however many rows share a key, and each pass is stored, so that a lost
executor repeats one pass at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import Workspace

DIGIT_BITS = 12
BLOCK_BITS = 18


def _number_rows(block: pa.Table) -> pa.Table:
    """Order a block by place and number the rows of each digit in ``nth``."""
    block = block.sort_by("place")
    digits = block.column("digit").to_numpy()
    counts = np.bincount(digits, minlength=1 << DIGIT_BITS)
    nth = np.empty(len(digits), np.int64)
    nth[np.argsort(digits, kind="stable")] = np.arange(len(digits)) - np.repeat(np.cumsum(counts) - counts, counts)
    return block.append_column("nth", pa.array(nth))


def _sort_by_digit(rows: DataFrame, digit, block_bits: int, stored: str) -> DataFrame:
    """``rows`` with the ``place`` that a stable sort by ``digit`` gives them."""
    dealt = rows.withColumns({"digit": digit.cast("int"), "block": F.shiftright("place", block_bits)})
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema)
    dealt.groupBy("block").applyInArrow(_number_rows, f"{schema}, nth long").write.parquet(stored)
    numbered = rows.sparkSession.read.parquet(stored)
    counts = numbered.groupBy("digit", "block").agg(F.count(F.lit(1)).alias("n"))
    # At most one row per digit value is in this window.
    digits = counts.groupBy("digit").agg(F.sum("n").alias("digit_n")).withColumn(
        "digit_start", F.sum("digit_n").over(Window.orderBy("digit")) - F.col("digit_n"))
    blocks = counts.withColumn(
        "block_start", F.sum("n").over(Window.partitionBy("digit").orderBy("block")) - F.col("n"))
    starts = blocks.join(digits, "digit").select("digit", "block", (F.col("digit_start") + F.col("block_start")).alias("start"))
    return (numbered.join(starts, ["digit", "block"]).withColumn("place", F.col("start") + F.col("nth"))
            .select(rows.columns))


def add_ranks(rows: DataFrame, keys: list[str], rank_col: str = "rank", block_bits: int = BLOCK_BITS) -> DataFrame:
    """``rows`` with their rank from 1 in ascending order of ``keys``, the first being the most significant.

    Keys are whole numbers, never null. Rows with equal keys get different
    ranks in no fixed order; an empty table stays empty.
    """
    space = Workspace.create(rows.sparkSession, "radix_sort")
    rows.withColumn("place", F.monotonically_increasing_id()).write.parquet(space.path("start"))
    rows = rows.sparkSession.read.parquet(space.path("start"))
    # These places have gaps between the parts of the table; the first pass closes them.
    limits = rows.agg(*(f(k).alias(f"{f.__name__}_{k}") for k in keys for f in (F.min, F.max))).first()
    passes = 0
    for key in reversed(keys):
        low, high = limits[f"min_{key}"] or 0, limits[f"max_{key}"] or 0
        for shift in range(0, max((high - low).bit_length(), 1), DIGIT_BITS):
            offset = F.shiftrightunsigned(F.col(key) - F.lit(low), shift)
            rows = _sort_by_digit(rows, offset.bitwiseAND((1 << DIGIT_BITS) - 1), block_bits, space.path(str(passes)))
            passes += 1
    return rows.withColumn(rank_col, F.col("place") + 1).drop("place")
