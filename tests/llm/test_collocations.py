"""Phrase collocations against a plain count over made-up texts."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from strata.llm import collocations

DOCS = "doc_id long, lang string, text string, phrase string, n int"
UPPER = {c: c + 32 for c in range(65, 91)}


def plain_collocations(rows, min_count, max_words):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(UPPER)):
            words = re.findall(r"[^ \t]+", piece)
            for n in range(1, max_words + 1):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(n))))
    found = set()
    for lang, count in counts.items():
        for phrase, a in count.items():
            inside = any(100 * n >= 50 * a and any(longer[i:i + len(phrase)] == phrase for i in range(len(longer)))
                         for longer, n in count.items() if len(longer) > len(phrase) and n >= min_count)
            if len(phrase) > 1 and a >= min_count and not inside:
                score, k = min((10**6 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
                found.add((lang, " ".join(phrase), a, count[phrase[:k]], count[phrase[k:]], score))
    return found


@pytest.mark.parametrize("max_words, shards", [(3, 2), (4, 3), (2, 1)])
def test_equals_plain_count(spark, max_words, shards):
    rng = random.Random(max_words)
    words = ["new", "York", "CITY", "hall", "É", "é", "of", "the", "日本", "x" * 3000]
    rows = [(i, rng.choice(["en", None, "und", "fr"]),
             "".join(rng.choice(words) + rng.choice([" ", "  ", "\t", " ", ", ", "\n", ".\x0b"]) for _ in range(rng.randrange(60))),
             "", 0) for i in range(120)]
    rows += [(7, "en", None, None, None), (8, "en", "", "", 1), (9, "en", "... !", "", 1), (9, "de", "new york " * 30_000, "", 1)]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    phrases = collocations.count_phrases(docs, min_count=6, max_words=max_words, shards=shards)
    got = {tuple(r) for r in collocations.score_collocations(phrases).select("lang", "phrase", "a", "l", "r", "score").collect()}
    assert got == plain_collocations([(r[1], r[2]) for r in rows], 6, max_words)
    totals = {r.lang: r.n for r in phrases.where("words = 0").collect()}
    assert totals["de"] == 60_000


def test_empty_table(spark):
    assert collocations.score_collocations(collocations.count_phrases(spark.createDataFrame([], DOCS))).count() == 0


def test_scores_of_large_counts_are_exact(spark):
    a, first, rest = 10**15 + 3, 9 * 10**15 + 7, 4 * 10**15 + 1
    phrases = spark.createDataFrame([("en", "a", 1, first), ("en", "b", 1, rest), ("en", "a b", 2, a)],
                                    "lang string, phrase string, words int, n long")
    assert collocations.score_collocations(phrases).first().score == 10**6 * a * a // (first * rest)


def test_a_phrase_has_one_hash_wherever_it_stands():
    words = np.array([5, 7, 9, 0, 5, 7, 9], np.uint64)
    hashes = collocations.phrase_hashes(words, 3, 1)
    assert hashes[0] == hashes[4] != 0 and not hashes[1:4].any()


def test_counts_of_phrases_are_handed_on_packed():
    hashes = np.random.default_rng(1).integers(1 << 39, 1 << 40, 100_000, np.uint64)
    packed = collocations._packed(1, [hashes, hashes[:10], np.array([], np.uint64)])
    assert packed.num_rows <= 2048 and packed.nbytes < 9 * len(hashes)
    bits = [b for r in range(packed.num_rows)
            for b in collocations._frequent(pa.Table.from_batches([packed.slice(r, 1)]), 2)["bit"].to_pylist()]
    assert sorted(bits) == sorted(int(h) % collocations.BITMAP_BITS + 1 for h in hashes[:10])
    assert collocations._packed(0, [np.array([], np.uint64)]).num_rows == 0


def test_a_task_keeps_few_of_many_long_words():
    texts = (" ".join(f"{word:01000}" for word in range(start, start + 1000)) for start in range(0, 150_000, 1000))
    batches = (pa.record_batch([["en"], [text]], names=["lang", "text"]) for text in texts)
    none = [np.zeros(collocations.BITMAP_BITS // 8, np.uint8)] * 2
    tracemalloc.start()
    counted = sum(pc.sum(b["n"]).as_py() for b in collocations._count(batches, none) if b["words"][0].as_py() == 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted == 150_000 and peak < 100 << 20
