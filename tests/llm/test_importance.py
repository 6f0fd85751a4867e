"""Importance resampling against a plain computation, and the distributed ranking it uses."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from strata.llm import importance, radix

DOCS = "doc_id long, text string, score int, rank int, words int"
UPPER = {c: c + 32 for c in range(65, 91)}


def plain_features(text, max_run):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) % importance.BUCKETS
                        for n in range(1, max_run + 1) for i in range(len(words) - n + 1)]


def plain_draw(docs, target, max_run):
    features = {i: plain_features(text, max_run) for i, text in docs}
    source = Counter(b for _, found in features.values() for b in found)
    wanted = Counter(b for text in target for b in plain_features(text, max_run)[1])
    ratio = (source.total() + 10_000) / (wanted.total() + 10_000)
    rows = {}
    for i, (words, found) in features.items():
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) / (source[b] + 1) * ratio)) for b in found) // max(len(found), 1)
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words]
    able = sorted((-r[2], i) for i, r in rows.items() if r[3] >= 20)
    ranks = {i: n + 1 for n, (_, i) in enumerate(able[:30 * len(able) // 100])}
    return {(i, *r[:3], ranks.get(i)) for i, r in rows.items()}


@pytest.mark.parametrize("max_run", [1, 2])
def test_equals_plain_draw(spark, max_run):
    rng = random.Random(max_run)
    words = ["Alpha", "beta2", "gamma", "É", "né", "x-y", "it's", "数", "_"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(-40, 200)]
    docs += [(900, None), (901, ""), (902, "beta2 " * 50_000), (1 << 40, "gamma alpha " * 15)]
    target = ["alpha beta2 gamma " * 5, None, "É"]
    got = importance.resample(spark.createDataFrame([(*d, 1, 2, 3) for d in docs], DOCS),
                              spark.createDataFrame([(t,) for t in target], "text string"), share_percent=30, max_run=max_run)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {tuple(r) for r in got.collect()} == plain_draw(docs, target, max_run)


def test_repeated_and_missing_ids_and_empty_tables(spark):
    text = "one two three four five " * 5
    target = spark.createDataFrame([("one",)], "text string")
    docs = spark.createDataFrame([(1, text, 0, 0, 0)] * 6 + [(None, text, 0, 0, 0)] * 4, DOCS)
    got = importance.resample(docs, target, share_percent=50).collect()
    assert len(got) == 10 and sorted(r.rank for r in got if r.rank) == [1, 2, 3, 4, 5]
    assert importance.resample(docs.limit(0), target.limit(0)).count() == 0


def test_ranks_over_many_blocks_with_ties(spark):
    rng = random.Random(4)
    rows = [(rng.choice([-5, 0, 0, 0, 7_000_000]), rng.randrange(-10**13, 10**13)) for _ in range(3000)]
    got = radix.add_ranks(spark.createDataFrame(rows, "a long, b long").repartition(7), ["a", "b"], block_bits=7)
    assert [(r.a, r.b) for r in sorted(got.collect(), key=lambda r: r.rank)] == sorted(rows)
    assert sorted(r.rank for r in got.collect()) == list(range(1, 3001))
