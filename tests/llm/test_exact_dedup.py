"""Exact duplicates against grouping by text, also when every hash collides."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strata.llm import exact_dedup

LONG = "abcdefgh" * 9
ROWS = [(1, None), (2, ""), (3, "one"), (4, "one"), (4, "one"), (None, "one"), (5, LONG), (6, LONG),
        (7, LONG + "x"), (8, LONG[:64]), (9, LONG[:64]), (9, "other"), (10, "abcdefgh"), (11, "ñ" * 20),
        (12, "ñ" * 20), (13, "ñ" * 19)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, 0) for i, t in ROWS], "doc_id long, text string, row int").repartition(4)


def expected():
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[text or ""].append(doc_id)
    return groups


def check(result):
    groups, kept = expected(), defaultdict(int)
    assert len(result) == len(ROWS)
    for r in result:
        group = groups[r.text_copy or ""]
        assert (r.keep_id, r.group_size) == (max(i for i in group if i is not None), len(group))
        kept[r.text_copy or ""] += r.kept
        assert not r.kept or r.doc_id == r.keep_id
    assert set(kept.values()) == {1}


@pytest.mark.parametrize("block_bytes", [4, 8, 16_384])
def test_groups_of_equal_texts(documents, block_bytes):
    found = exact_dedup.find_exact_duplicates(documents.withColumn("text_copy", F.col("text")),
                                              carry=("text_copy",), block_bytes=block_bytes)
    check(found.collect())


def test_colliding_hashes_keep_texts_apart(documents, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda *cols: F.lit(1).cast("long"))
    found = exact_dedup.find_exact_duplicates(documents.withColumn("text_copy", F.col("text")),
                                              carry=("text_copy",), block_bytes=8)
    check(found.collect())


def test_dropping_duplicates_leaves_one_row_per_text(documents):
    left = exact_dedup.drop_exact_duplicates(documents)
    assert left.columns == documents.columns
    rows = [(r.doc_id, r.text or "") for r in left.collect()]
    groups = expected()
    assert sorted(rows) == sorted((max(i for i in g if i is not None), t) for t, g in groups.items())


def test_other_columns_may_have_any_name(spark):
    docs = spark.createDataFrame([(1, "a", 1, "x", 0), (1, "b", 2, "x", 0), (2, "b", 3, "x", 0)],
                                 "doc_id long, text string, stay_key int, text_key string, digest int")
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and sorted(r.stay_key for r in left.collect()) == [1, 3]


def test_empty_table(documents):
    assert exact_dedup.drop_exact_duplicates(documents.where("false")).count() == 0


def test_documents_match_sql(spark, sf0001):
    import duckdb

    view = f"SELECT * FROM read_parquet('{sf0001}/documents.parquet')"
    want = duckdb.sql(exact_dedup.EXACT_DUPLICATE_DOCUMENTS_SQL.replace(
        "FROM documents", f"FROM ({view}) documents")).fetchall()
    got = [tuple(r) for r in exact_dedup.exact_duplicate_documents(spark, sf0001).collect()]
    assert sorted(got) == sorted(want)
