"""One stored warehouse continued by sessions that know nothing of earlier runs."""

from __future__ import annotations

from strata.plans import gold, pipeline
from strata.plans.ingest import source_reader
from strata.session import Workspace
from strata.sources.tables import ENTITIES
from tests.oracle import assert_same_rows


def test_weekly_kpis_after_each_run(spark, sf0001):
    assert_same_rows(pipeline.warehouse_across_runs(spark, sf0001), sf0001, pipeline.WAREHOUSE_ACROSS_RUNS_SQL)


def test_a_run_without_news_changes_nothing_even_with_an_empty_catalog(spark, odd):
    ws = Workspace.create(spark, "warehouse_test")
    specs = pipeline.initial_specs(spark, odd)

    def run():
        warehouse = pipeline.Warehouse(Workspace(spark, ws.root, ws.run_id))
        tables = warehouse.run(specs, source_reader(spark, odd))
        loads = [warehouse.bronze.loads(e.table) for e in ENTITIES]
        return loads, {name: df.count() for name, df in tables.items()}

    first = run()
    for layer in ("silver", "gold"):
        for row in spark.sql(f"SHOW TABLES IN {ws.database(layer)}").collect():
            name = ws.table(layer, row["tableName"])
            views = {r["viewName"] for r in spark.sql(f"SHOW VIEWS IN {ws.database(layer)}").collect()}
            spark.sql(f"DROP {'VIEW' if row['tableName'] in views else 'TABLE'} {name}")
    assert run() == first
    want = gold.gold_dim_user(spark, odd)
    got = spark.read.table(ws.table("gold", "gold_dim_user"))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_user_history_with_deletes(spark, sf0001, odd):
    for folder in (sf0001, odd):
        assert_same_rows(gold.user_history_with_deletes(spark, folder), folder, gold.USER_HISTORY_WITH_DELETES_SQL)
