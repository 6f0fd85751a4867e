"""Benchmark passages in a corpus, found by greedy string tiling.

Documents and benchmark items are compared as word sequences. Pairs that share
a seed (a run of ``min_words`` words) are tiled: the longest common runs of
words not yet marked are found by running Karp-Rabin hashing and marked, then
shorter ones, down to ``min_words``. Tiles may lie in any order, so a passage
whose parts were moved around is still covered. An item counts as leaked into a
document when its tiles cover at least ``min_coverage`` of its words.

Tasks hold the benchmark in blocks of a fixed number of words. A benchmark of
one block takes one pass over the documents, a larger one a pass per block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

MIN_WORDS = 5
MIN_COVERAGE = 0.8
BLOCK_WORDS = 1_000_000

list_words = re.compile(r"\w+").findall

# Odd, so that it has an inverse modulo 2^64.
HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(HASH_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def running_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``width`` words (modulo 2^64)."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    mixed = (words.astype(np.uint64) + np.uint64(1)) * _powers(HASH_BASE, len(words))
    totals = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)))
    return (totals[width:] - totals[:-width]) * _powers(_INVERSE, n)


def string_tiles(item: np.ndarray, text: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiles as (start in item, start in text, words); no word lies in two tiles."""
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    tiles: list[tuple[int, int, int]] = []
    width = max(min_words, len(item) // 2)

    def free_length(start: int, other: int) -> int:
        length = 0
        while (start + length < len(item) and other + length < len(text)
               and free_item[start + length] and free_text[other + length]
               and item[start + length] == text[other + length]):
            length += 1
        return length

    while True:
        item_hashes, text_hashes = running_hashes(item, width), running_hashes(text, width)
        places: dict[int, list[int]] = {}
        for at in np.flatnonzero(np.isin(text_hashes, item_hashes)).tolist():
            places.setdefault(int(text_hashes[at]), []).append(at)
        matches = [(-length, start, other) for start, key in enumerate(item_hashes.tolist())
                   for other in places.get(key, ()) if (length := free_length(start, other)) >= width]
        heapify(matches)
        while matches:
            length, start, other = heappop(matches)
            left = free_length(start, other)
            if left == -length:
                free_item[start:start + left] = free_text[other:other + left] = False
                tiles.append((start, other, left))
            elif left >= width:
                # A tile marked since then covers its end; the rest takes its turn by length.
                heappush(matches, (-left, start, other))
        if width == min_words:
            return tiles
        width = max(min_words, width // 2)


class _Benchmark:
    """A block of items with numbered words and their seeds."""

    def __init__(self, items: list[tuple[object, list[str]]], min_words: int):
        self.vocabulary: dict[str, int] = {}
        self.items = []
        hashes, owners = [], []
        for number, (key, words) in enumerate(items):
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words], np.int64)
            self.items.append((key, ids))
            hashes.append(running_hashes(ids, min_words))
            owners.append(np.full(len(hashes[-1]), number))
        seeds, owners = np.concatenate(hashes), np.concatenate(owners)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owners = seeds[order], owners[order]

    def candidates(self, text: np.ndarray, min_words: int) -> list[int]:
        """Items that share a seed with a text."""
        known = np.concatenate(([0], np.cumsum(text >= 0)))
        whole = np.flatnonzero(known[min_words:] - known[:-min_words] == min_words) \
            if len(text) >= min_words else []
        if not len(whole):
            return []
        found = np.unique(running_hashes(text, min_words)[whole])
        low, high = (np.searchsorted(self.seeds, found, side) for side in ("left", "right"))
        return sorted({int(o) for a, b in zip(low, high) for o in self.owners[a:b]})


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", min_words: int = MIN_WORDS,
               min_coverage: float = MIN_COVERAGE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per document and benchmark item that leaked into it.

    Returns ``id_col``, ``item_col``, ``coverage`` (share of the item's words
    that tiles cover) and ``tiles`` (word offsets in both). Words are compared
    in lower case, without punctuation. Null texts match nothing; items of fewer
    than ``min_words`` words are too short to tell and are not searched; repeated
    documents or items give a row each. Empty tables give an empty result.
    """
    spark = docs.sparkSession
    rows = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")) \
        .where("text is not null")
    span = "item_start: int, text_start: int, words: int"
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, item {items.schema['item'].dataType.simpleString()}, "
              f"coverage double, tiles array<struct<{span}>>")
    result = spark.createDataFrame([], schema)
    block, size = [], 0

    def search(block: list) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searched = _Benchmark(shared.value, min_words)
            number = searched.vocabulary.get
            for batch in batches:
                found = []
                for row, text in enumerate(batch.column("text")):
                    words = np.array([number(w, -1) for w in list_words(text.as_py().lower())], np.int64)
                    for candidate in searched.candidates(words, min_words):
                        key, item = searched.items[candidate]
                        tiles = string_tiles(item, words, min_words)
                        coverage = sum(t[2] for t in tiles) / len(item)
                        if coverage >= min_coverage:
                            found.append((row, key, coverage, [
                                {"item_start": a, "text_start": b, "words": n} for a, b, n in sorted(tiles)]))
                if found:
                    taken, keys, coverages, tiles = zip(*found)
                    types = pa.struct([(c, pa.int32()) for c in ("item_start", "text_start", "words")])
                    yield pa.record_batch([batch.column("id").take(pa.array(taken)), pa.array(keys),
                                           pa.array(coverages), pa.array(tiles, pa.list_(types))],
                                          names=["id", "item", "coverage", "tiles"])

        return rows.mapInArrow(scan, schema)

    for item in items.toLocalIterator():
        words = list_words(item["text"].lower())
        if len(words) < min_words:
            continue
        block.append((item["item"], words))
        size += len(words)
        if size >= block_words:
            result, block, size = result.union(search(block)), [], 0
    if block:
        result = result.union(search(block))
    return result.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "coverage", "tiles")


def drop_leaked_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    leaked = find_leaks(docs, benchmark, id_col, text_col).select(id_col).distinct()
    return docs.join(leaked, id_col, "left_anti").select(docs.columns)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains an item of the benchmark, with the item and its coverage."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
