"""Expectations on a staging stream: failing rows are dropped and counted per rule."""

from __future__ import annotations

import datetime as dt

from strata.session import Workspace
from strata.streaming import gold as G


def test_rule_counts_from_stream(spark):
    ws = Workspace.create(spark, "test_staging_rules")
    folder = ws.path("incoming")
    ts = dt.datetime(2024, 1, 1)
    rows = [(1, "a", ts), (None, "b", ts), (2, None, ts), (None, None, ts)]
    spark.createDataFrame(rows, "k bigint, v string, ts timestamp_ntz").write.parquet(folder)
    schema = spark.read.parquet(folder).schema
    flow = G.StagingFlow(
        name="rules_probe",
        source=lambda s: s.readStream.schema(schema).parquet(folder),
        table=ws.table("gold", "rules_probe"), table_path=ws.path("gold", "rules_probe"),
        checkpoint=ws.path("checkpoints", "rules_probe"),
        rules={"valid_k": "k IS NOT NULL", "valid_v": "v IS NOT NULL"})
    failures = G.run_staging(spark, flow)
    assert failures == {"valid_k": 2, "valid_v": 2}
    kept = spark.read.table(flow.table).collect()
    assert [(r.k, r.v) for r in kept] == [(1, "a")]
