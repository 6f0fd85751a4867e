"""Resampling documents towards a target corpus by importance weights.

Texts are compared as bags of word runs, hashed into a fixed number of buckets.
A bucket's gain is the log of how much more common it is in the target than in
the documents; a document's weight is the mean gain of its features. Adding
repeatable Gumbel noise to the weights and keeping the highest scores draws
documents without replacement in proportion to their importance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.radix import add_ranks
from strata.session import Workspace
from strata.sources.tables import read_table

BUCKETS = 10_000
MAX_RUN = 1
MIN_WORDS = 20
SHARE_PERCENT = 10
SEED = 2024
# Gains, weights and scores are whole thousandths.
SCALE = 1000
CACHE_WORDS = 1_000_000

# Words are runs of digits, letters and all characters beyond ASCII; A-Z are lower-cased.
_words = bytes(c + 32 if chr(c) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else c if c > 127 or chr(c).isalnum() else 32
               for c in range(256))


class _Buckets(dict):
    """Bucket by feature; a full cache takes no more."""

    def __missing__(self, feature: bytes) -> int:
        bucket = crc32(feature) % BUCKETS
        if len(self) < CACHE_WORDS:
            self[feature] = bucket
        return bucket


def list_words(text: str) -> list[bytes]:
    return text.encode().translate(_words).split()


def feature_buckets(words: list[bytes], cache: _Buckets, max_run: int = MAX_RUN) -> np.ndarray:
    """Buckets of all runs of 1 to ``max_run`` consecutive words, repeats included."""
    runs = (map(b" ".join, zip(*(words[i:] for i in range(n)))) for n in range(2, max_run + 1))
    return np.fromiter(map(cache.__getitem__, chain(words, *runs)), np.int32)


def bucket_counts(texts: DataFrame, text_col: str = "text", max_run: int = MAX_RUN) -> np.ndarray:
    """Features per bucket over all rows."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, total = _Buckets(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                total += np.bincount(feature_buckets(list_words(text.as_py()), cache, max_run), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = texts.select(F.coalesce(text_col, F.lit("")).alias("text")).mapInArrow(scan, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed shares in the target and the source."""
    above = (target + 1.0) * (source.sum() + float(BUCKETS))
    below = (source + 1.0) * (target.sum() + float(BUCKETS))
    return np.floor(SCALE * np.log(above / below)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
          max_run: int = MAX_RUN) -> DataFrame:
    """Per row: ``id_col``, its number of words and of features, and the floored mean gain of the features."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, gains = _Buckets(), shared.value
        for batch in batches:
            words = [list_words(text.as_py()) for text in batch.column("text")]
            found = [feature_buckets(w, cache, max_run) for w in words]
            weights = [int(gains[b].sum()) // max(len(b), 1) for b in found]
            yield pa.record_batch([batch.column("id"), pa.array(map(len, words), pa.int64()),
                                   pa.array(map(len, found), pa.int64()), pa.array(weights, pa.int64())], names=["id", "words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {kind}, words long, n_features long, weight long").withColumnRenamed("id", id_col)


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text", share_percent: int = SHARE_PERCENT, min_words: int = MIN_WORDS,
             max_run: int = MAX_RUN, seed: int = SEED) -> DataFrame:
    """Rank the documents to keep when drawing ``share_percent`` of them towards ``target``.

    Documents of ``min_words`` words or more take part. Returns one row per
    document, drawn or not: ``id_col``, n_features, weight, score and rank, which
    is null for documents that are not drawn. Null texts are empty and weigh 0.
    Ids are whole numbers; equal scores go to the smaller id, and rows that
    share an id or have none (it then counts as 0) each count as a document.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, max_run), bucket_counts(target, target_text_col, max_run))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256),
                              1, 8), 16, 10).cast("double")
    noise = F.floor(-SCALE * F.log(-F.log((draw + 0.5) / float(1 << 32))))
    stored = Workspace.create(docs.sparkSession, "importance").path("weights")
    weigh(docs, gains, id_col, text_col, max_run).withColumn("score", F.col("weight") + noise).write.parquet(stored)
    scored = docs.sparkSession.read.parquet(stored)
    able = F.col("words") >= min_words
    ranked = add_ranks(scored.where(able).withColumns({
        "descending": -F.col("score"), "ascending": F.coalesce(F.col(id_col), F.lit(0))}), ["descending", "ascending"])
    most = share_percent * ranked.count() // 100
    drawn = ranked.withColumn("rank", F.when(F.col("rank") <= most, F.col("rank")))
    columns = [id_col, "n_features", "weight", "score", "rank"]
    return drawn.select(columns).unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("long")).select(columns))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents so that they resemble the benchmark's texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
