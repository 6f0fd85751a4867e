"""The recurrent network's gradients, odd rows and held-out accuracy."""

import numpy as np

from strata.llm import language


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    weights = {n: w.astype(np.float64) for n, w in language._initial_weights(3, rng).items()}
    data = rng.integers(0, 4, (6, 5)).astype(np.uint8)
    labels = rng.integers(0, 3, 5)
    _, grads = language.gradients(weights, data, labels)
    for name, values in weights.items():
        place = np.unravel_index(np.abs(grads[name]).argmax(), values.shape)
        ends = []
        for step in (1e-2, -2e-2):
            values[place] += step
            ends.append(language.gradients(weights, data, labels)[0])
        values[place] += 1e-2
        assert np.isclose((ends[0] - ends[1]) / 2e-2, grads[name][place], rtol=0.02, atol=1e-5), name


def test_reading_equals_training_passes():
    rng = np.random.default_rng(2)
    weights = language._initial_weights(3, rng)
    data = rng.integers(0, 256, (9, 7)).astype(np.uint8)
    for side in "fb":
        assert np.allclose(language._read_side(weights, side, data), language._run_side(weights, side, data, []),
                           atol=1e-5)


def test_odd_rows(spark):
    model = language.train_language_model(["aaaa abab", "xyxy yyxx"] * 20, ["a", "x"] * 20, steps=30)
    docs = spark.createDataFrame(
        [(1, "abba aab", 0), (2, None, 0), (3, "", 0), (4, "12 34 !", 0), (5, "xxyy " * 40_000, 0), (None, "yx", 0),
         (1, "abba aab", 0)], "doc_id long, text string, score int")
    got = sorted((repr(r.doc_id), r.lang_pred) for r in language.identify_languages(docs, model).collect())
    assert got == [("1", "a"), ("1", "a"), ("2", "und"), ("3", "und"), ("4", "und"), ("5", "x"), ("None", "x")]
    assert language.identify_languages(docs.where("false"), model).count() == 0
    empty = language.fit_language_model(docs.selectExpr("text", "cast(null as string) lang"))
    assert {r.lang_pred for r in language.identify_languages(docs, empty).collect()} == {"und"}


def test_held_out_accuracy(spark, sf001):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = [r for r in language.document_languages(spark, sf001).collect() if r.held_out]
    assert sum(r.lang_pred == langs[r.doc_id] for r in rows) / len(rows) > 0.97
