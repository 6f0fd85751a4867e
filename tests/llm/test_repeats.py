"""Repeated strings against a plain count of all windows."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from strata.llm import repeats

LENGTH = 24


def plain(texts, length):
    windows = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if windows[t[i:i + length]] > 1:
                gone[i:i + length] = True
        out.append((len(t), int(gone.sum()), bytes(np.frombuffer(t, np.uint8)[~gone])))
    return out


def test_suffix_order():
    rng = random.Random(1)
    for size in (0, 1, 2, 50, 300):
        for letters in (b"a", b"ab", b"abcdefgh"):
            data = bytes(rng.choices(letters, k=size))
            assert repeats.suffix_order(data, size + 1) == sorted(range(size), key=lambda i: data[i:])


@pytest.mark.parametrize("most", [300, 2])
def test_repeats_equal_a_plain_count(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "SORTED_SEGMENTS", most)
    rng = random.Random(4)

    def words(n):
        return "".join(rng.choices("abcdefghijklmnop éñ", k=n))

    passage, base = words(70), words(200)
    texts = [words(rng.randrange(90)) + passage[rng.randrange(20):70 - rng.randrange(20)] + words(rng.randrange(90))
             for _ in range(40)]
    texts += [base, base, base[:90] + "#" + base[90:], base[:50] + base[60:], "a" * 200, "ab" * 90, "a" * 23, "", None,
              words(3000), base[40:64], passage + passage]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, words(60), 0), (3, texts[3], 0), (3, words(50), 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(4)
    want = plain([(t or "").encode() for _, t, _ in rows], LENGTH)
    got = [(r.doc_id, r.n_bytes, sum(x.end - x.start for x in r.removed), bytes(r.kept))
           for r in repeats.find_repeats(docs, length=LENGTH).collect()]
    assert sorted(got, key=repr) == sorted(((i, *w) for (i, _, _), w in zip(rows, want)), key=repr)
    assert repeats.find_repeats(docs.where("false"), length=LENGTH).count() == 0


def test_planted_passages_equal_a_plain_count(spark, tmp_path):
    """Passages of 400 bytes and more, made up and planted in several texts or twice in one."""
    rng = random.Random(9)

    def words(n):
        return " ".join("".join(rng.choices("abcdefghiklmnoprstué", k=rng.randrange(2, 9))) for _ in range(n))

    passages = [words(90) for _ in range(3)]
    texts = [f"{words(40)} {passages[i % 3]} {words(60)}" for i in range(12)] + [words(150) for _ in range(12)]
    texts += [f"{passages[0]} {words(5)} {passages[0]}", None, "", passages[1].encode()[:399].decode(errors="ignore"), texts[0]]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    want = {}
    for i, (size, gone, kept) in enumerate(plain([(t or "").encode() for t in texts], 400)):
        want[i] = (size, gone, sha256(kept).hexdigest())
    got = repeats.repeated_passages(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in got} == want
    assert {r.doc_id: r.n_spans for r in got} == {i: int(w[1] > 0) + (i == 24) for i, w in want.items()}
    assert all(want[i][1] >= 400 for i in range(12)) and not any(want[i][1] for i in range(12, 24))
