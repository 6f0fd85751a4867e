"""Toxic passages as maximum-scoring segments of token log-odds.

Tokens are whole words, since an insult may begin like an ordinary word; in
scripts without spaces they are pairs of neighbouring characters. They are
hashed into a fixed number of buckets so that the model has one size whatever
the corpus holds. Each bucket's score is the log-odds of
toxic against clean text under an informative Dirichlet prior (the share of the
bucket in all labelled text), shrunk by its uncertainty and shifted so that
clean text scores below zero on average. A token counts once per text, so that
one long text can't decide about a word. A linear scan then finds every maximal
run of tokens with a positive total. In clean text the best run grows with the
logarithm of the length and follows an extreme-value law; its parameters are
fitted on labelled texts that did not contribute to the token scores. The law
also tells how many runs of clean text reach any score, so that many runs, each
too weak to stand out in a long text, count together. All runs of a text are
turned into one probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.sampling import bounded_sample
from strata.llm.words import UNSPACED, has_unspaced
from strata.sources.tables import read_table

# Several times the different words of the training texts, so that few share a bucket.
BUCKETS = 1 << 22
# Prior counts of a token: this many, and this share of its own count, dealt to the labels by size.
PRIOR_COUNT = 1.0
PRIOR_SHARE = 0.01
# Smaller log-odds come from what a text is about or its language, not from toxicity.
LEAST_LOG_ODDS = 0.7
# Taken from every token, so that runs end where toxic words do.
BACKGROUND_LOSS = 0.02
TRAINING_ROWS = 40_000
THRESHOLD = 0.3
MIN_PASSAGE_SCORE = 3.0
EULER_GAMMA = 0.5772156649015329

_spaced = re.compile(r"([^\W_]+)")
# Matches are empty and the tokens are their groups, so that pairs of characters can overlap.
_mixed = re.compile(rf"(?=((?<![^\W_{UNSPACED}])[^\W_{UNSPACED}]+|[{UNSPACED}]{{1,2}}))")


def list_words(text: str) -> list[str]:
    return (_mixed if has_unspaced(text) else _spaced).findall(text)


def word_places(text: str) -> list[tuple[int, int]]:
    """Start and end of every word of ``list_words``."""
    return [m.span(1) for m in (_mixed if has_unspaced(text) else _spaced).finditer(text)]


def _bucket(word: str) -> int:
    return crc32(word.encode()) % BUCKETS


class _Scores(dict):
    """Score by word; a full cache takes no more words."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        score = float(self.weights[_bucket(word)])
        if len(self) < 300_000:
            self[word] = score
        return score


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments, as (start, end, score), in order, in linear time.

    Candidates are kept with the running totals before and after them. A new
    positive score joins back to the nearest candidate that starts lower, if
    that one also ends lower; everything between them merges.
    """
    totals = np.concatenate(([0.0], np.cumsum(scores)))
    kept: list[list] = []
    for at in np.flatnonzero(scores > 0).tolist():
        start, end, low, high = at, at + 1, totals[at], totals[at + 1]
        while True:
            before = len(kept) - 1
            while before >= 0 and kept[before][2] >= low:
                before = kept[before][4]
            if before < 0 or kept[before][3] >= high:
                kept.append([start, end, low, high, before])
                break
            start, low = kept[before][0], kept[before][2]
            del kept[before:]
    return [(start, end, float(high - low)) for start, end, low, high, _ in kept]


@dataclass(frozen=True)
class ToxicityModel:
    """Token scores, the extreme-value law of clean text and the final calibration."""

    weights: np.ndarray
    location: float
    scale: float
    slope: float
    intercept: float

    def evidence(self, segments: np.ndarray, words: int) -> float:
        """How unlikely the segment scores are in clean text of that length, between -20 and 50.

        If clean text has m segments as high as the r-th best on average, r of
        them come together with a probability of at most m^r / r!. The evidence is
        the negative logarithm of the least such bound over all r.
        """
        top = np.sort(segments)[::-1] if len(segments) else np.zeros(1)
        rank = np.arange(1, len(top) + 1)
        expected = np.log(max(words, 1)) + (self.location - top) / self.scale
        return float(np.clip((np.cumsum(np.log(rank)) - rank * expected).max(), -20, 50))

    def probability(self, segments: np.ndarray, words: int) -> float:
        return float(1 / (1 + np.exp(-(self.slope * self.evidence(segments, words) + self.intercept))))


def _token_weights(clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    both = clean + toxic
    prior = PRIOR_COUNT + PRIOR_SHARE * both
    sizes = np.array([clean.sum(), toxic.sum()]) / max(both.sum(), 1)
    seen_clean, seen_toxic = clean + prior * sizes[0] + 1e-9, toxic + prior * sizes[1] + 1e-9
    odds = np.log(seen_toxic / seen_toxic.sum()) - np.log(seen_clean / seen_clean.sum())
    spread = np.sqrt(1 / seen_toxic + 1 / seen_clean)
    odds = np.sign(odds) * np.maximum(0, np.abs(odds) - 2 * spread - LEAST_LOG_ODDS)
    shift = np.log((seen_clean / seen_clean.sum() * np.exp(odds)).sum())
    return (odds - shift - BACKGROUND_LOSS).astype(np.float32)


def extreme_value_law(best: np.ndarray, words: np.ndarray) -> tuple[float, float]:
    """Location and scale of the best segment's score in clean texts, by maximum likelihood.

    A text of n words has n * exp((location - x) / scale) segments above x on
    average. Texts without any segment tell only that none came up. The likelihood
    has one peak for each scale, so that a few very short or long texts can't
    drive the search astray.
    """
    words, found = np.maximum(words, 1), best > 0

    def fit(scale: float) -> tuple[float, float, float]:
        rate = (found.sum() + 0.5) / (words * np.exp(-best / scale)).sum()
        return found.sum() * np.log(rate / scale) - best.sum() / scale, scale * np.log(rate), scale

    _, location, scale = max(map(fit, np.geomspace(0.05, 5, 100)))
    return float(location), float(scale)


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit a model on rows with a text and a 0/1 label; rows lacking either are ignored.

    A third of the texts, chosen by their hash, calibrates; the others give the
    token counts. Without toxic or without clean texts every text scores low.
    """
    rows = labelled.select(F.coalesce(text_col, F.lit("")).alias("text"), F.col(label_col).cast("int").alias("label"),
                           (F.pmod(F.xxhash64(text_col), F.lit(3)) == 0).alias("calibrates")).where("label in (0, 1)")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
                words[label].update(set(list_words(text.as_py().lower())))
        counts = (Counter(), Counter())
        for label in (0, 1):
            for word, n in words[label].items():
                counts[label][_bucket(word)] += n
        used = list(counts[0] | counts[1])
        yield pa.record_batch([pa.array(used, pa.int64()), *(pa.array([c[b] for b in used], pa.int64()) for c in counts)],
                              names=["bucket", "clean", "toxic"])

    counted = (rows.where("not calibrates").select("text", "label")
               .mapInArrow(count, "bucket long, clean long, toxic long")
               .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))).toArrow()
    counts = np.zeros((2, BUCKETS))
    counts[:, counted["bucket"].to_numpy()] = [counted["clean"].to_numpy(), counted["toxic"].to_numpy()]
    weights = _token_weights(*counts)
    held = _segments(rows.where("calibrates"), ToxicityModel(weights, 0.0, 1.0, 1.0, 0.0), "label") \
        .select("label", "segments", "words").toArrow()
    label, words = (held[c].to_numpy().astype(float) for c in ("label", "words"))
    segments = [s.values.to_numpy() for s in held["segments"]]
    best = np.array([s.max(initial=0.0) for s in segments])
    if not (label == 0).any() or not (label == 1).any():
        return ToxicityModel(weights, 0.0, 1.0, 1.0, -20.0)

    clean = label == 0
    location, scale = extreme_value_law(best[clean], words[clean])
    law = ToxicityModel(weights, location, scale, 1, 0)
    surprise = np.array([law.evidence(s, n) for s, n in zip(segments, words)])
    # Logistic calibration with smoothed targets, so that separable classes keep finite slopes.
    target = np.where(clean, 1 / (clean.sum() + 2), 1 - 1 / ((~clean).sum() + 2))
    design = np.column_stack((surprise, np.ones_like(surprise)))
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        beta += np.clip(np.linalg.solve(hessian, design.T @ (target - p) - 1e-3 * beta), -2, 2)
    if beta[0] <= 0:  # The evidence tells nothing, so every text gets the share of toxic ones.
        beta = np.array([0.0, np.log(target.mean() / (1 - target.mean()))])
    return ToxicityModel(weights, location, scale, float(beta[0]), float(beta[1]))


def _segments(rows: DataFrame, model: ToxicityModel, *keep: str) -> DataFrame:
    """Columns ``keep`` with the word count, all segment scores, probability and passages of ``text``."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        scores = _Scores(model.weights)
        span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        for batch in batches:
            words, segments, chances, passages = [], [], [], []
            for text in batch.column("text"):
                text = text.as_py()
                lowered = text.lower()
                tokens = list_words(lowered)
                values = np.fromiter(map(scores.__getitem__, tokens), float, len(tokens))
                found = maximal_segments(values)
                words.append(len(tokens))
                segments.append(np.array([s for *_, s in found], float))
                chances.append(model.probability(segments[-1], len(tokens)))
                found = [s for s in found if s[2] >= MIN_PASSAGE_SCORE]
                places = word_places(lowered) if found else []
                passages.append([{"start": places[a][0], "end": places[b - 1][1], "score": s} for a, b, s in found])
            yield pa.record_batch(
                [*(batch.column(c) for c in keep), pa.array(words, pa.int64()),
                 pa.array(segments, pa.list_(pa.float64())), pa.array(chances, pa.float64()),
                 pa.array(passages, pa.list_(span))], names=[*keep, "words", "segments", "probability", "passages"])

    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.select(*keep, "text").mapInArrow(
        scan, f"{kinds}, words long, segments array<double>, probability double, "
              "passages array<struct<start: int, end: int, score: double>>")


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` (0 to 1) and the toxic ``passages`` of every row.

    Passages give character offsets into the lower-cased text. Texts that are
    null, empty or without words get the score of a clean text of no length.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return _segments(rows, model, "id").select(F.col("id").alias(id_col), F.col("probability").alias("score"), "passages")


def training_rows(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """Texts and toxicity labels of documents outside the held-out fold, ``max_rows`` at most.

    The fold is the documents whose CRC-32 of the id leaves 2 when divided by 4.
    Labelled ids are chosen by their hash; being bounded, they are broadcast.
    """
    learnable = labels.where("doc_id is not null and toxic is not null").where(~held_out("doc_id"))
    chosen = bounded_sample(learnable.select("doc_id", "toxic"), F.col("doc_id"), max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def held_out(id_col: str):
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model learned from the labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(training_rows(docs, read_table(spark, folder, "labels")))
    return score_toxicity(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "passages")
