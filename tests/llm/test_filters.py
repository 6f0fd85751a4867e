"""Toxicity and benchmark leaks on small made-up texts, and the whole pipeline."""

import random

import numpy as np
import pytest

import corpus_pipeline
from strata.llm import decontamination, toxicity

DOCS = "doc_id long, text string, lang string, score int, item_id int"


def plain_segments(scores):
    """Repeatedly take the best-scoring stretch (shortest on ties) and go on at both sides of it."""
    best = max(((sum(scores[a:b]), a - b, -a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)),
               default=(0, 0, 0, 0))
    if best[0] <= 0:
        return []
    a, b = -best[2], best[3]
    return (plain_segments(scores[:a]) + [(a, b, best[0])]
            + [(x + b, y + b, s) for x, y, s in plain_segments(scores[b:])])


def test_maximal_segments():
    rng = random.Random(3)
    for _ in range(200):
        scores = [rng.randint(-900, 900) + rng.random() for _ in range(rng.randrange(14))]
        found = toxicity.maximal_segments(np.array(scores))
        want = plain_segments(scores)
        assert [x[:2] for x in found] == [x[:2] for x in want]
        assert np.allclose([x[2] for x in found], [x[2] for x in want])


@pytest.fixture(scope="module")
def labelled(spark):
    # Made-up texts: "zorgish" and "blarg" stand for insults.
    rng = random.Random(5)
    words = [f"{a}{b}word" for a in "abcdefgh" for b in "aeiou"]
    rows = []
    for i in range(900):
        text = rng.choices(words, k=rng.randrange(20, 200))
        if i % 6 == 0:
            for _ in range(4):
                text.insert(rng.randrange(len(text)), rng.choice(["zorgish", "blarg"]))
        rows.append((" ".join(text), int(i % 6 == 0)))
    rows += [(None, 1), ("no label", None)]
    return spark.createDataFrame(rows, "text string, toxic int")


def test_toxic_passages_are_found(spark, labelled):
    model = toxicity.fit_toxicity(labelled)
    docs = spark.createDataFrame(
        [(1, "awword you Zorgish blarg, zorgish blarg! awword", "", 0, 0), (2, "aaword eeword " * 9, "", 0, 0),
         (3, None, None, None, None), (4, "", "", 0, 0), (None, "blarg zorgish blarg zorgish", "", 0, 0),
         (2, "aaword eeword " * 9, "", 0, 0), (5, "aaword " * 50_000, "", 0, 0)], DOCS)
    got = toxicity.score_toxicity(docs, model).collect()
    assert len(got) == 7
    assert {r.doc_id for r in got if r.score >= toxicity.THRESHOLD} == {1, None}
    first = next(r for r in got if r.doc_id == 1)
    assert first.passages[0].start == 11 and first.passages[-1].end == 39
    assert toxicity.score_toxicity(docs.where("false"), model).count() == 0
    untrained = toxicity.fit_toxicity(labelled.where("false"))
    assert all(r.score < toxicity.THRESHOLD for r in toxicity.score_toxicity(docs, untrained).collect())


def test_many_insults_far_apart_in_a_long_text(spark, labelled):
    model = toxicity.fit_toxicity(labelled)
    # Each segment alone is usual in clean text of this length; thirty of them are not.
    words = 200_000
    weak = model.location + model.scale * (np.log(words) - 1)
    assert model.probability(np.array([weak]), words) < toxicity.THRESHOLD
    assert model.probability(np.full(30, weak), words) >= toxicity.THRESHOLD


def test_insults_that_begin_like_ordinary_words(spark):
    # Made-up texts: the labels follow from the insults alone.
    rng = random.Random(8)
    plain = ["path", "worth", "lose", "walk", "river", "stone", "garden", "window"]
    signs = "天地人日月山川木"
    rows = []
    for i in range(1200):
        toxic = int(i % 4 == 0)
        if i % 8 < 4:
            text = rng.choices(plain, k=40) + rng.choices(["pathetic", "worthless", "loser"], k=3 * toxic)
            rng.shuffle(text)
            rows.append((" ".join(text), toxic))
        else:
            text = rng.choices(signs, k=60) + ["笨蛋"] * (3 * toxic)
            rng.shuffle(text)
            rows.append(("".join(text), toxic))
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    docs = spark.createDataFrame(
        [(1, "walk the path pathetic loser pathetic worthless river"), (2, "path worth lose path worth lose path lose"),
         (3, "天地人日月山川木天地笨蛋人日笨蛋笨蛋山川"), (4, "天地人日月山川木天地人日月山川木")], "doc_id long, text string")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert {i for i, r in got.items() if r.score >= toxicity.THRESHOLD} == {1, 3}
    assert "笨蛋" in docs.collect()[2].text[got[3].passages[0].start:got[3].passages[0].end]


def test_held_out_documents(spark, sf001):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = [r for r in toxicity.score_documents(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in rows) / len(rows) > 0.9


def plain_tiles(item, text, least):
    """Mark the longest common free stretches one at a time, by comparing all pairs of places."""
    marked_i, marked_t, total = set(), set(), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for t in range(len(text)):
                n = 0
                while (i + n < len(item) and t + n < len(text) and item[i + n] == text[t + n]
                       and i + n not in marked_i and t + n not in marked_t):
                    n += 1
                best = max(best, (n, -i, -t))
        n, i, t = best[0], -best[1], -best[2]
        if n < least:
            return total
        marked_i.update(range(i, i + n))
        marked_t.update(range(t, t + n))
        total += n


def test_tiles_cover_what_greedy_marking_covers():
    rng = random.Random(11)
    for _ in range(60):
        item = [rng.randrange(60) for _ in range(rng.randrange(3, 40))]
        cuts = sorted(rng.sample(range(len(item) + 1), 2))
        text = item[cuts[1]:] + [99] + item[:cuts[0]] + [98] * 3 + item[cuts[0]:cuts[1]] + [97]
        tiles = decontamination.string_tiles(np.array(item), np.array(text), 3)
        assert sum(t[2] for t in tiles) == plain_tiles(item, text, 3)
        for a, b, n in tiles:
            assert item[a:a + n] == text[b:b + n]


def test_tiles_of_overlapping_fragments():
    item = list(range(20))
    text = item[5:14] + [99] + item[:8] + [98] + item[14:] + [97]
    assert sum(t[2] for t in decontamination.string_tiles(np.array(item), np.array(text))) == 20
    rng = random.Random(12)
    for _ in range(200):
        item = [rng.randrange(30) for _ in range(rng.randrange(3, 30))]
        text = []
        for _ in range(5):
            start = rng.randrange(len(item))
            text += item[start:start + rng.randrange(3, 15)] + [99] * rng.randrange(2)
        tiles = decontamination.string_tiles(np.array(item), np.array(text), 3)
        assert sum(t[2] for t in tiles) == plain_tiles(item, text, 3)


def test_leaks_are_found_in_any_order(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    moved = "Seven, eight nine ten eleven twelve! and then one two three four five six."
    half = "one two three four five six and no more of it"
    docs = spark.createDataFrame([(i, t, "", 0, 0) for i, t in enumerate(
        [item.upper(), moved, half, None, "", "x " * 30_000 + item, "clean text of its own words"])]
        + [(None, item, "", 0, 0), (0, item, "", 0, 0)], DOCS)
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (None, "a b c d e f g")],
                                  "item_id long, text string")
    for block_words in (1, 1_000_000):
        leaks = decontamination.find_leaks(docs, items, block_words=block_words).collect()
        assert sorted((repr(r.doc_id), r.item_id) for r in leaks) == [
            ("0", 7), ("0", 7), ("1", 7), ("5", 7), ("None", 7)]
    left = decontamination.drop_leaked_documents(docs, items)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == [2, 3, 4, 6]
    assert decontamination.find_leaks(docs, items.where("false")).count() == 0
    assert decontamination.find_leaks(docs.where("false"), items).count() == 0


def test_pipeline_stages_keep_the_columns_of_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= docs.count()
        assert stage(spark, docs.where("false"), odd).count() == 0


def test_pipeline_runs_end_to_end(spark, sf0001):
    tokens = corpus_pipeline.run(spark, sf0001)
    assert 0 < tokens.count() <= spark.read.parquet(f"{sf0001}/documents.parquet").count()
