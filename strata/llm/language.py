"""Language identification with a bidirectional recurrent network over bytes.

Two gated recurrent layers read a text's UTF-8 bytes forwards and backwards and
label every position with a language; a text's probabilities are the mean over
its positions. The network is trained in numpy by backpropagation through time
on windows from a bounded sample of labelled texts. Texts are read whole, as
windows of a fixed number of bytes that run side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.sampling import bounded_sample
from strata.llm.toxicity import held_out
from strata.sources.tables import read_table

HIDDEN = 8
WINDOW_BYTES = 96
WINDOWS_AT_ONCE = 2048
TRAINING_ROWS = 4_000
TRAINING_STEPS = 250
BATCH_WINDOWS = 192
LEARNING_RATE = 0.02
UNDETERMINED = "und"
GATES = ("z", "r", "n")


@dataclass(frozen=True)
class LanguageModel:
    """Network weights and the languages they tell apart."""

    languages: list[str]
    weights: dict[str, np.ndarray]


def _initial_weights(languages: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    weights = {"out": rng.normal(0, 0.3, (2 * HIDDEN, languages)), "bias": np.zeros(languages)}
    for side in "fb":
        for gate in GATES:
            weights[f"{side}_in_{gate}"] = rng.normal(0, 0.5, (256, HIDDEN))
            weights[f"{side}_rec_{gate}"] = rng.normal(0, HIDDEN ** -0.5, (HIDDEN, HIDDEN))
    return {name: w.astype(np.float32) for name, w in weights.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read_side(weights: dict, side: str, data: np.ndarray) -> np.ndarray:
    """The states of ``_run_side``, computed in place for speed and without a trace."""
    # Halved weights turn the logistic gates into one hyperbolic tangent each.
    scale = {"z": np.float32(0.5), "r": np.float32(0.5), "n": np.float32(1)}
    table = {g: weights[f"{side}_in_{g}"] * scale[g] for g in GATES}
    recur = {g: weights[f"{side}_rec_{g}"] * scale[g] for g in GATES}
    states = np.empty((*data.shape, HIDDEN), np.float32)
    state = np.zeros((data.shape[1], HIDDEN), np.float32)
    gate = {g: np.empty_like(state) for g in GATES}
    carried = np.empty_like(state)
    for step in range(len(data)) if side == "f" else range(len(data) - 1, -1, -1):
        for g in GATES:
            value = gate[g]
            np.take(table[g], data[step], axis=0, out=value, mode="clip")
            np.matmul(state, recur[g], out=carried)
            if g == "n":
                carried *= gate["r"]
            value += carried
            np.tanh(value, out=value)
            if g != "n":
                value *= 0.5
                value += 0.5
        np.subtract(state, gate["n"], out=carried)
        carried *= gate["z"]
        state = np.add(carried, gate["n"], out=states[step])
    return states


def _run_side(weights: dict, side: str, data: np.ndarray, trace: list) -> np.ndarray:
    """Hidden states (steps, windows, HIDDEN) of one direction over ``data`` (steps, windows)."""
    table = [weights[f"{side}_in_{g}"] for g in GATES]
    recur = [weights[f"{side}_rec_{g}"] for g in GATES]
    states = np.empty((*data.shape, HIDDEN), np.float32)
    state = np.zeros((data.shape[1], HIDDEN), np.float32)
    steps = range(len(data)) if side == "f" else range(len(data) - 1, -1, -1)
    for step in steps:
        inputs = data[step]
        keep = _sigmoid(table[0][inputs] + state @ recur[0])
        reset = _sigmoid(table[1][inputs] + state @ recur[1])
        carried = state @ recur[2]
        fresh = np.tanh(table[2][inputs] + reset * carried)
        trace.append((step, state, keep, reset, carried, fresh))
        state = fresh + keep * (state - fresh)
        states[step] = state
    return states


def position_probabilities(weights: dict, data: np.ndarray) -> np.ndarray:
    """Language probabilities (steps, windows, languages) of every byte."""
    half = len(weights["out"]) // 2
    scores = _read_side(weights, "f", data) @ weights["out"][:half]
    scores += _read_side(weights, "b", data) @ weights["out"][half:]
    scores += weights["bias"]
    np.exp(scores - scores.max(axis=-1, keepdims=True), out=scores)
    scores /= scores.sum(axis=-1, keepdims=True)
    return scores


def gradients(weights: dict, data: np.ndarray, labels: np.ndarray) -> tuple[float, dict]:
    """Mean cross-entropy over all positions and its gradient, by backpropagation through time."""
    traces = {"f": [], "b": []}
    states = np.concatenate([_run_side(weights, side, data, traces[side]) for side in "fb"], axis=-1)
    scores = states @ weights["out"] + weights["bias"]
    scores -= scores.max(axis=-1, keepdims=True)
    probabilities = np.exp(scores) / np.exp(scores).sum(axis=-1, keepdims=True)
    columns = np.arange(data.shape[1])
    loss = -np.log(probabilities[:, columns, labels] + 1e-12).mean()
    error = probabilities
    error[:, columns, labels] -= 1
    error /= data.size
    grads = {name: np.zeros_like(w) for name, w in weights.items()}
    grads["out"] = np.tensordot(states, error, ([0, 1], [0, 1]))
    grads["bias"] = error.sum(axis=(0, 1))
    for number, side in enumerate("fb"):
        recur = {g: weights[f"{side}_rec_{g}"] for g in GATES}
        from_output = error @ weights["out"][number * HIDDEN:(number + 1) * HIDDEN].T
        back = np.zeros((data.shape[1], HIDDEN), np.float32)
        for step, before, keep, reset, carried, fresh in reversed(traces[side]):
            back = back + from_output[step]
            at_fresh = back * (1 - keep) * (1 - fresh ** 2)
            at_keep = back * (before - fresh) * keep * (1 - keep)
            at_reset = at_fresh * carried * reset * (1 - reset)
            for gate, at_input, at_state in (("z", at_keep, at_keep), ("r", at_reset, at_reset),
                                             ("n", at_fresh, at_fresh * reset)):
                np.add.at(grads[f"{side}_in_{gate}"], data[step], at_input)
                grads[f"{side}_rec_{gate}"] += before.T @ at_state
            back = back * keep + at_keep @ recur["z"].T + at_reset @ recur["r"].T + (at_fresh * reset) @ recur["n"].T
    return float(loss), grads


def train_language_model(texts: list[str], labels: list[str], steps: int = TRAINING_STEPS) -> LanguageModel:
    """Fit the network on labelled texts with Adam; each step draws windows evenly over the languages."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(0)
    weights = _initial_weights(len(languages), rng)
    encoded = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    members = [[e for e, label in zip(encoded, labels) if label == name and len(e)] for name in languages]
    members = [m or [np.zeros(1, np.uint8)] for m in members]
    moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in weights.items()}
    for step in range(1, steps + 1 if len(languages) > 1 else 1):
        chosen = rng.integers(0, len(languages), BATCH_WINDOWS)
        data = np.full((WINDOW_BYTES, BATCH_WINDOWS), 32, np.uint8)
        for column, language in enumerate(chosen):
            text = members[language][rng.integers(len(members[language]))]
            start = rng.integers(max(1, len(text) - WINDOW_BYTES + 1))
            part = text[start:start + WINDOW_BYTES]
            data[:len(part), column] = part
        _, grads = gradients(weights, data, chosen)
        rate = LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        for name, grad in grads.items():
            mean, square = moments[name]
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad ** 2 - square)
            weights[name] -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return LanguageModel(languages, weights)


def pooled_probabilities(weights: dict, texts: list[bytes]) -> np.ndarray:
    """Mean probabilities (texts, languages) over all positions of each text."""
    sizes = np.array([len(t) for t in texts])
    windows = np.maximum(1, -(-sizes // WINDOW_BYTES))
    firsts = np.concatenate(([0], np.cumsum(windows)[:-1]))
    sums = np.empty((windows.sum(), len(weights["bias"])), np.float32)
    # Padded with spaces to whole windows; the padding is not counted.
    joined = np.frombuffer(b"".join(t.ljust(n * WINDOW_BYTES) for t, n in zip(texts, windows.tolist())),
                           np.uint8).reshape(-1, WINDOW_BYTES)
    filled = np.full(len(joined), WINDOW_BYTES)
    filled[firsts + windows - 1] = sizes - (windows - 1) * WINDOW_BYTES
    for start in range(0, len(joined), WINDOWS_AT_ONCE):
        part = slice(start, start + WINDOWS_AT_ONCE)
        found = position_probabilities(weights, np.ascontiguousarray(joined[part].T))
        found *= (np.arange(WINDOW_BYTES)[:, None] < filled[part])[:, :, None]
        sums[part] = found.sum(axis=0)
    return np.add.reduceat(sums, firsts, axis=0) / np.maximum(sizes, 1)[:, None]


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (its mean probability) of every row.

    A text that is null or has no letter, and every text under a model without
    languages, gives ``und`` with score 0. Repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights = shared.value.languages, shared.value.weights
        for whole in batches:
            for start in range(0, whole.num_rows, 512):
                batch = whole.slice(start, 512)
                chances = pooled_probabilities(weights, batch.column("data").to_pylist())
                best = chances.argmax(axis=1)
                yield pa.record_batch(
                    [batch.column("id"), pa.array([languages[i] for i in best], pa.string()),
                     pa.array(np.clip(chances.max(axis=1).astype(float), 0, 1))], names=["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    kind = rows.schema["id"].dataType.simpleString()
    known = rows.where(readable).select("id", F.col("text").cast("binary").alias("data")) \
        .mapInArrow(predict, f"id {kind}, lang_pred string, score double")
    unknown = rows.where(~readable).select("id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return known.union(unknown).withColumnRenamed("id", id_col)


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Train on at most ``max_rows`` texts with a language, chosen by their hash.

    A stretch of up to ten windows stands for each text of the sample.
    """
    size = 10 * WINDOW_BYTES
    start = F.pmod(F.xxhash64(text_col, F.lit(1)), F.greatest(F.length(text_col) - size, F.lit(1))).cast("int") + 1
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sample = bounded_sample(rows.select(F.substring(text_col, start, F.lit(size)).alias("text"),
                                        F.col(lang_col).alias("lang")), F.col("text"), max_rows).toArrow()
    return train_language_model(sample["text"].to_pylist(), sample["lang"].to_pylist())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    model = fit_language_model(docs.where(~held_out("doc_id")).select("text", "lang"))
    return identify_languages(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
