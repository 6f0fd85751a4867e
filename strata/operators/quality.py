"""Data-quality operators: expectations, key checks and value checks.

An expectation set maps a rule name to a SQL predicate. A row *fails* a rule
when the predicate is false or null, and ``expect_or_drop`` removes rows that
fail any rule. Counting is done in the same pass as the data (one aggregate
over the input, or ``observe`` metrics on a write) - never by collecting rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import email_is_valid

Rules = Mapping[str, str]


def passes(predicate: str) -> Column:
    """True when the predicate holds; a null result counts as a failure."""
    return F.coalesce(F.expr(predicate), F.lit(False))


def passes_all(rules: Rules) -> Column:
    cond = F.lit(True)
    for predicate in rules.values():
        cond = cond & passes(predicate)
    return cond


def expect_or_drop(df: DataFrame, rules: Rules) -> DataFrame:
    """Keep only rows that pass every rule."""
    return df.where(passes_all(rules)) if rules else df


def observe_rules(df: DataFrame, rules: Rules, name: str) -> DataFrame:
    """Attach per-rule failure counts as observed metrics named ``name``.

    The counts ride along with whatever action consumes ``df`` (a batch
    write or a micro-batch) and are read from the observation afterwards.
    """
    metrics = [F.count(F.lit(1)).alias("rows")]
    metrics += [F.count_if(~passes(p)).alias(f"failed_{r}") for r, p in rules.items()]
    return df.observe(name, *metrics)


def rule_counts(df: DataFrame, rules: Rules, target: str) -> DataFrame:
    """One row per rule: target, rule, failed_rows, passed_rows (one scan)."""
    if not rules:
        raise ValueError("no rules given")
    aggs = []
    for rule, predicate in rules.items():
        aggs.append(F.count_if(~passes(predicate)).alias(f"f_{rule}"))
        aggs.append(F.count_if(passes(predicate)).alias(f"p_{rule}"))
    counted = df.agg(*aggs)
    rows = [F.struct(F.lit(target).alias("target"), F.lit(rule).alias("rule"),
                     F.col(f"f_{rule}").alias("failed_rows"),
                     F.col(f"p_{rule}").alias("passed_rows"))
            for rule in rules]
    return counted.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are null or held by more than one row.

    Replaces a primary-key constraint with a report: table_name, key_value
    (BIGINT; null for the null key) and row_count. All null keys form one row.
    The count is partially aggregated before the shuffle, so a key repeated
    in a third of the table costs no more than any other key.
    """
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    return (counts.where(F.col("key_value").isNull() | (F.col("row_count") > 1))
            .select(F.lit(table_name).alias("table_name"),
                    F.col("key_value").cast("bigint").alias("key_value"),
                    F.col("row_count")))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def email_validity(df: DataFrame, column: str = "email") -> DataFrame:
    """One row per distinct value of an email column: value, is_valid, row_count."""
    return (df.groupBy(F.col(column).alias("email"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select("email", email_is_valid("email").alias("is_valid"), "row_count"))


def late_rows(changes: DataFrame) -> DataFrame:
    """Late rows per table and commit day, for extracts that run at every midnight.

    ``changes`` has ``table_name``, ``change_value`` and ``loaded_at``. A row is
    late if its change value is at most the greatest one committed by the last
    midnight before its own commit. The marks are one row per table and day.
    """
    # A row committed exactly at midnight is seen by that midnight's extract.
    changes = changes.withColumn("extract_day", F.to_date(F.expr("loaded_at - INTERVAL '0.000001' SECOND")))
    earlier = Window.partitionBy("table_name").orderBy("extract_day").rowsBetween(Window.unboundedPreceding, -1)
    marks = (changes.groupBy("table_name", "extract_day").agg(F.max("change_value").alias("greatest"))
             .select("table_name", "extract_day", F.max("greatest").over(earlier).alias("mark")))
    return (changes.join(marks, ["table_name", "extract_day"]).where("change_value <= mark")
            .groupBy("table_name", F.to_date("loaded_at").alias("commit_day"))
            .agg(F.count(F.lit(1)).alias("late_rows"), F.min("change_value").alias("oldest_change")))


def rejected_rows(df: DataFrame, table: str, key: str, sequence: str, commit_col: str | None) -> DataFrame:
    """Rows whose key or change value is null, each with its reason and the whole row as JSON."""
    record = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false",
                                               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    return df.where(F.col(key).isNull() | F.col(sequence).isNull()).select(
        F.lit(table).alias("table_name"), F.col(key).isNull().alias("missing_key"),
        F.col(sequence).isNull().alias("missing_change"), F.col(key).cast("long").alias("key_value"),
        F.col(sequence).cast("timestamp_ntz").alias("change_value"),
        (F.col(commit_col) if commit_col else F.lit(None)).cast("timestamp_ntz").alias("loaded_at"),
        record.alias("record"))
