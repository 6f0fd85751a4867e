"""A lasting log of how many rows of each load pass and fail each data-quality rule.

Every table is a stream of its own. A micro-batch's counts are added to the
stored log in the same step that records the batch's number, so each row counts
once, however the rows fall into batches and whichever batch is run again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.streaming.buckets import BucketedTable

KEYS = ["table_name", "load_day", "rule"]


def count_rules(rows: DataFrame, table: str, load_day: Column, rules: Mapping[str, Column]) -> DataFrame:
    """One row per load day and rule of a table, zeros included."""
    counts = rows.groupBy(load_day.alias("load_day")).agg(
        F.count(F.lit(1)).alias("n"), *(F.count_if(F.coalesce(p, F.lit(False))).alias(f"passed_{r}") for r, p in rules.items()))
    entries = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.col(f"passed_{r}").alias("passed")) for r in rules)))
    return counts.select("load_day", "n", entries.alias("e")).select(
        F.lit(table).alias("table_name"), "load_day", "e.rule", F.col("e.passed").alias("passed_rows"),
        (F.col("n") - F.col("e.passed")).alias("failed_rows"))


def add_counts(log: BucketedTable, counts: DataFrame, batch_id: int, stream: str) -> None:
    """Add a batch's counts to the log unless the stream has added them before."""
    if batch_id <= log.last_batch(stream):
        return
    touched = log.touched(counts)
    stored = log.read_stored(touched)
    rows = counts if stored is None else stored.unionByName(counts)
    log.replace(rows.groupBy(*KEYS).agg(F.sum("passed_rows").alias("passed_rows"), F.sum("failed_rows").alias("failed_rows")),
                touched, batch_id, stream)


def run_rule_log(spark: SparkSession, log: BucketedTable, rows: DataFrame, table: str, load_day: Column,
                 rules: Mapping[str, Column], checkpoint: str) -> None:
    """Drain a stream of a table's rows into the log."""
    (rows.writeStream.foreachBatch(
        lambda batch, number: add_counts(log, count_rules(batch, table, load_day, rules), number, table))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
