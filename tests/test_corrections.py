"""Loads corrected in place and listeners erased for good."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from strata.plans import pipeline
from strata.plans.ingest import source_reader
from strata.session import Workspace
from strata.sources.ingest import IngestSpec
from strata.sources.tables import STREAM, USER, read_entity
from tests.oracle import assert_same_rows

BOTH = [USER, STREAM]


def test_rows_before_and_after_an_erasure(spark, sf0001, odd):
    for folder in (sf0001, odd):
        assert_same_rows(pipeline.erase_former_listeners(spark, folder), folder, pipeline.ERASE_FORMER_LISTENERS_SQL)


def test_erased_rows_are_in_no_file_and_do_not_come_back(spark, sf0001):
    ws = Workspace.create(spark, "erasure_test")
    warehouse, source = pipeline.Warehouse(ws), source_reader(spark, sf0001)
    specs = [IngestSpec("source", e.table, e.sequence) for e in BOTH]
    warehouse.run(specs, source)
    gone = read_entity(spark, sf0001, USER).where("user_id % 3 = 0").select("user_id").distinct()
    assert warehouse.erase(gone, BOTH) == []
    ids = [r[0] for r in gone.collect()]

    def erased_rows():
        files = [path for layer in ("bronze", "silver", "gold", "rebuilt")
                 for path in glob.glob(f"{ws.root}/{layer}/**/*.parquet", recursive=True)]
        assert files
        return spark.read.option("mergeSchema", "true").schema("user_id long").parquet(*files).where(
            F.col("user_id").isin(ids)).count()

    assert erased_rows() == 0
    counts = sorted(map(tuple, warehouse.row_counts(BOTH).collect()))
    # Another session, a run with nothing new, then a backfill of everything.
    again = pipeline.Warehouse(Workspace(spark, ws.root, ws.run_id))
    again.run(specs, source)
    assert sorted(map(tuple, again.row_counts(BOTH).collect())) == counts
    again.run([IngestSpec(s.schema_name, s.table_name, s.cdc_col, "1900-01-01") for s in specs], source)
    assert erased_rows() == 0


def test_only_tables_of_a_corrected_load_are_built_anew(spark, sf0001):
    warehouse = pipeline.Warehouse(Workspace.create(spark, "correction_test"))
    users, plays = (read_entity(spark, sf0001, e) for e in BOTH)
    warehouse.bronze.land(users, USER.table)
    path, *_ = warehouse.bronze.land(plays.withColumn("listen_duration", F.lit(0)), STREAM.table)
    warehouse.refresh(BOTH)
    first = warehouse.built_from()
    warehouse.bronze.replace(plays, STREAM.table, path.rsplit("/", 1)[-1])
    gold = warehouse.refresh(BOTH)["gold_fact_stream"]
    assert gold.agg(F.max("listen_duration")).first()[0] > 0
    second = warehouse.built_from()
    assert second[USER.table] == first[USER.table]
    assert second[STREAM.table]["home"] != first[STREAM.table]["home"]
    warehouse.refresh(BOTH)
    assert warehouse.built_from() == second


def test_a_load_may_lose_all_its_rows(spark, sf0001):
    warehouse = pipeline.Warehouse(Workspace.create(spark, "emptied_test"))
    for e in BOTH:
        warehouse.bronze.land(read_entity(spark, sf0001, e).where("user_id IS NOT NULL"), e.table)
    warehouse.refresh(BOTH)
    everyone = warehouse.bronze.read(USER.table).select("user_id").union(warehouse.bronze.read(STREAM.table).select("user_id"))
    warehouse.erase(everyone, BOTH)
    assert {r["row_count"] for r in warehouse.row_counts(BOTH).collect()} == {0}
