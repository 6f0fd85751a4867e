"""Approximate KPI jobs: bounded-error answers at bounded cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import approx as X
from strata.plans.model import SourceModel


def approx_weekly_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated weekly active users per year, ISO week and subscription type."""
    model = SourceModel(spark, sf_dir)
    return X.approx_weekly_active_users(model.plays(), model.current_users())


def approx_listen_duration_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of listening time per device type."""
    plays = SourceModel(spark, sf_dir).plays()
    return X.approx_quantiles(plays, ["device_type"], "listen_duration",
                              [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_distinct_listeners_per_track(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct listeners and exact plays per track."""
    plays = SourceModel(spark, sf_dir).plays()
    return X.approx_distinct_per_key(plays, "track_id", "user_id", "approx_listeners", "plays")
