"""Phrase collocations per language, mined shard by shard and then counted exactly.

A phrase that occurs ``min_count`` times must reach its proportional share of
that in at least one shard of the corpus. So each shard is mined completely at
the lowered support, length by length: a phrase of k words is looked at only if
both of its parts of k-1 words were frequent. The phrases frequent in some shard
go into a bitmap of fixed size; another phrase may share a bit, which costs
time but no correctness, since the second part of the work counts every phrase
of the bitmap over the whole corpus by its words.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import Workspace
from strata.sources.tables import read_table

MIN_COUNT = 10
MAX_WORDS = 3
# Share of a phrase's occurrences from which a longer phrase makes it redundant, in percent.
ABSORBED_PERCENT = 50
SHARDS = 2
TOP = 2000

# Buckets of the phrase bitmap; Spark's bitmap functions hold 32,768 of them in a row.
BITMAP_BITS = 1 << 27
ROW_BITS = 1 << 15
CHUNK_BYTES = 1 << 20
# Bytes of different words that a task keeps, and what each takes beside its own length.
KEPT_BYTES = 1 << 25
WORD_BYTES = 128
# Words of phrases that a task gathers before it counts the phrases and hands them on.
HELD_WORDS = 1 << 22
HELD_HASHES = 1 << 21
# Hashes of phrases are counted in ranges; within one, these low bits tell them apart.
RANGE_BITS = 28
BATCH_PHRASES = 100_000

# Ends a piece of text. It stands between pieces as a word of its own.
BREAK = b"."
_ends = b".,;:!?\n\x0b\x0c\r"
_plain = bytes.maketrans(_ends + bytes(range(65, 91)), BREAK * len(_ends) + bytes(range(97, 123)))


class _Words(dict):
    """Numbers of words in the order of their first occurrence; a break has 0."""

    def __init__(self) -> None:
        super().__init__({BREAK: 0})
        self.hashes = np.zeros(1, np.uint64)
        self.size = 0

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def number(self, words: list[bytes]) -> np.ndarray:
        """The numbers of ``words``; ``hashes`` then holds the 64-bit hash of each number, 0 for a break."""
        numbers = np.fromiter(map(self.__getitem__, words), np.int32, len(words))
        new = list(islice(self, len(self.hashes), None))
        self.size += sum(map(len, new)) + len(new) * WORD_BYTES
        self.hashes = np.append(self.hashes, np.fromiter((xxhash.xxh64_intdigest(w) | 1 for w in new), np.uint64, len(new)))
        return numbers


def list_words(texts: list[bytes]) -> list[bytes]:
    """Words of all texts in order, with a break between pieces and texts."""
    return BREAK.join(texts).translate(_plain).replace(BREAK, b" . ").split()


def phrase_hashes(words: np.ndarray, length: int, seed: int) -> np.ndarray:
    """Hash of the ``length`` words that start at each word; 0 where a break lies among them."""
    count = max(len(words) - length + 1, 0)
    total, whole = np.full(count, seed, np.uint64), np.ones(count, bool)
    for offset in range(length):
        part = words[offset:offset + count]
        whole &= part != 0
        total = (total ^ part) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    # Of the hash, 40 bits are enough to tell phrases apart and little to shuffle.
    return np.where(whole, total >> np.uint64(24) | np.uint64(1 << 39), 0)


def _has(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = hashes & np.uint64(BITMAP_BITS - 1)
    return (hashes != 0) & ((bitmap[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """A batch's texts by language, in lists of about ``CHUNK_BYTES``."""
    by_lang: dict[str, list[int]] = {}
    for row, lang in enumerate(batch.column("lang").to_pylist()):
        by_lang.setdefault(lang, []).append(row)
    texts = batch.column("text")
    for lang, rows in by_lang.items():
        chunk, size = [], 0
        for row in rows:
            chunk.append(texts[row].as_py().encode())
            size += len(chunk[-1])
            if size >= CHUNK_BYTES:
                yield lang, chunk
                chunk, size = [], 0
        if chunk:
            yield lang, chunk


def _possible(words: np.ndarray, lang: str, length: int, frequent: list[np.ndarray]) -> np.ndarray:
    """Hashes of phrases whose two parts, one word shorter, may both be frequent; 0 elsewhere."""
    seed = xxhash.xxh64_intdigest(lang.encode())
    hashes = phrase_hashes(words, length, seed)
    if length > 2:
        parts = _has(frequent[length - 3], phrase_hashes(words, length - 1, seed))
        hashes[~(parts[:len(hashes)] & parts[1:])] = 0
    return hashes


def _packed(shard: int, hashes: list[np.ndarray]) -> pa.RecordBatch:
    """Different hashes and their counts, one row for each range of hashes.

    Packed side by side, they shuffle in about half the space of a row each.
    """
    found, counts = np.unique(np.concatenate(hashes), return_counts=True)
    ranges, starts = np.unique(found >> np.uint64(RANGE_BITS), return_index=True)
    low = (found & np.uint64((1 << RANGE_BITS) - 1)).astype(np.uint32)
    ends = [*starts[1:], len(found)]

    def pack(values: np.ndarray) -> pa.Array:
        return pa.array([values[start:end].tobytes() for start, end in zip(starts, ends)], pa.binary())

    return pa.record_batch([pa.array(np.full(len(ranges), shard, np.int32)), pa.array(ranges.astype(np.int32)),
                            pack(low), pack(counts.astype(np.int32))], names=["shard", "range", "phrases", "counts"])


def _frequent(packed: pa.Table, least: float) -> pa.Table:
    """Bits of the phrases of one range that occur ``least`` times or more."""
    phrases = np.frombuffer(b"".join(packed["phrases"].to_pylist()), np.uint32)
    counts = np.frombuffer(b"".join(packed["counts"].to_pylist()), np.int32)
    found, places = np.unique(phrases, return_inverse=True)
    often = found[np.bincount(places, weights=counts) >= least]
    return pa.table({"bit": (often & np.uint32(BITMAP_BITS - 1)).astype(np.int64) + 1})


def _mine(texts: DataFrame, length: int, frequent: list, min_count: int, shards: int) -> np.ndarray:
    """Bitmap of the phrases of ``length`` words that are frequent in a shard."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, size, shard = _Words(), [], 0, 0
        for batch in batches:
            shard = batch.column("shard")[0].as_py() if len(batch) else shard
            for lang, chunk in _chunks(batch):
                numbers = known.number(list_words(chunk))
                hashes = _possible(known.hashes[numbers], lang, length, shared.value)
                held.append(hashes[hashes != 0])
                size += len(held[-1])
                if size >= HELD_HASHES:
                    yield _packed(shard, held)
                    held, size = [], 0
                if known.size >= KEPT_BYTES:
                    known = _Words()
        if held:
            yield _packed(shard, held)

    rows = (texts.withColumn("shard", F.spark_partition_id() % shards)
            .mapInArrow(scan, "shard int, range int, phrases binary, counts binary")
            .groupBy("shard", "range").applyInArrow(lambda packed: _frequent(packed, min_count / shards), "bit long")
            .groupBy(F.bitmap_bucket_number("bit").alias("row"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")))
    bitmap = np.zeros((BITMAP_BITS // ROW_BITS, ROW_BITS // 8), np.uint8)
    for row in rows.toLocalIterator():
        bitmap[row["row"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.reshape(-1)


def _phrase_batch(langs, phrases, words: int, counts) -> pa.RecordBatch:
    return pa.record_batch([pa.array(langs, pa.string()), pa.array(phrases, pa.string()),
                            pa.array(np.full(len(counts), words, np.int32)), pa.array(counts, pa.int64())],
                           names=["lang", "phrase", "words", "n"])


def _counted(known: _Words, held: dict[tuple[str, int], list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Different phrases with their counts. ``held`` has a row of word numbers for each place in the phrases.

    Phrases come in order: neighbours then share their beginnings, which shuffles in less space.
    """
    words = pa.array(list(known), pa.binary())
    order = pc.array_sort_indices(words)
    words, ranks = words.take(order), np.empty(len(words), np.int32)
    ranks[order.to_numpy()] = np.arange(len(words))
    bits = len(words).bit_length()
    while held:
        (lang, length), parts = held.popitem()
        places = ranks[np.concatenate(parts, axis=1)]
        del parts
        keys = places[0].astype(np.int64)
        for place in places[1:]:
            if keys.max(initial=0) >> (63 - bits):
                keys = np.unique(keys, return_inverse=True)[1]
            keys = keys << bits | place
        _, first, counts = np.unique(keys, return_index=True, return_counts=True)
        for start in range(0, len(first), BATCH_PHRASES):
            some = slice(start, start + BATCH_PHRASES)
            phrases = pc.binary_join_element_wise(*(words.take(pa.array(p)) for p in places[:, first[some]]), b" ")
            yield _phrase_batch([lang] * len(phrases), phrases.cast(pa.string()), length, counts[some])


def _count(batches: Iterator[pa.RecordBatch], frequent: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Counts of all words, of each word, and of the phrases in the bitmaps ``frequent``, by language.

    A phrase or language may come several times; its counts add up.
    """
    known, totals, held, size = _Words(), Counter(), defaultdict(list), 0
    for batch in batches:
        for lang, chunk in _chunks(batch):
            numbers = known.number(list_words(chunk))
            hashes, seed = known.hashes[numbers], xxhash.xxh64_intdigest(lang.encode())
            totals[lang] += int(np.count_nonzero(numbers))
            chosen = [numbers != 0, *(_has(bitmap, phrase_hashes(hashes, length, seed))
                                      for length, bitmap in enumerate(frequent, 2))]
            for length, starts in enumerate(map(np.flatnonzero, chosen), 1):
                held[lang, length].append(np.stack([numbers[starts + i] for i in range(length)]))
                size += held[lang, length][-1].size
            if size >= HELD_WORDS or known.size >= KEPT_BYTES:
                yield from _counted(known, held)
                held, size = defaultdict(list), 0
                known = _Words() if known.size >= KEPT_BYTES else known
    yield from _counted(known, held)
    yield _phrase_batch(list(totals), [""] * len(totals), 0, list(totals.values()))


def count_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                  max_words: int = MAX_WORDS, shards: int = SHARDS) -> DataFrame:
    """Phrases of up to ``max_words`` words that occur ``min_count`` times or more in a language.

    Returns lang, phrase, words (their number) and n, and for each language a
    row with no words, whose n counts all its words. Null texts are empty; a
    null language is ``und``.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    frequent: list[np.ndarray] = []
    for length in range(2, max_words + 1):
        frequent.append(_mine(texts, length, frequent, min_count, shards))
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    return (texts.mapInArrow(lambda batches: _count(batches, shared.value), "lang string, phrase string, words int, n long")
            .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
            .where((F.col("words") == 0) | (F.col("n") >= min_count)))


def _part(start, length):
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def score_collocations(phrases: DataFrame, absorbed_percent: int = ABSORBED_PERCENT) -> DataFrame:
    """Phrases of two or more words of ``count_phrases``, with how much more often they occur than by chance.

    A phrase is cut in two after each of its words; with a its own count, l and
    r those of the parts, the cut with the least ``floor(1000000*a*a/(l*r))``
    gives the score. Phrases that occur inside one longer phrase in
    ``absorbed_percent`` of cases or more are left out. Returns lang, phrase, a,
    l, r and score.
    """
    known = phrases.where("words > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    longer = phrases.where("words > 1")

    def exact(column):
        return F.col(column).cast("decimal(19,0)")

    cuts = (longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .select("lang", "phrase", F.col("n").alias("a"), "k", _part(F.lit(1), F.col("k")).alias("first"),
                    _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
            .join(known.withColumnsRenamed({"part": "first", "part_n": "l"}), ["lang", "first"])
            .join(known.withColumnsRenamed({"part": "rest", "part_n": "r"}), ["lang", "rest"])
            # Whole numbers of 38 digits: exact for counts up to 10^16.
            .withColumns({"square": exact("a") * exact("a"), "parts": exact("l") * exact("r")})
            .withColumn("score", F.expr("(square * 1000000BD) div parts")))
    scored = (cuts.groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    inside = (longer.where("words > 2")
              .withColumn("length", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
              .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)))
              .groupBy("lang", _part(F.col("start"), F.col("length")).alias("phrase"))
              .agg(F.max("n").alias("longer_n")))
    kept = F.col("longer_n").isNull() | (F.col("longer_n") * 100 < F.col("a") * absorbed_percent)
    return scored.join(inside, ["lang", "phrase"], "left").where(kept).drop("longer_n")


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of every language whose words belong together most, ranked by score."""
    stored = Workspace.create(spark, "collocations").path("phrases")
    count_phrases(read_table(spark, folder, "documents")).write.parquet(stored)
    phrases = spark.read.parquet(stored)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = phrases.where("words = 0").select("lang", "n")
    return (score_collocations(phrases).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
            .join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
