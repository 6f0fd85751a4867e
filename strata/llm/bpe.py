"""Byte-level BPE encoding and decoding of whole documents.

Texts are cut into overlapping chunks that are pre-tokenised independently.
Scans that start at different characters fall back into step after a few
pieces, so neighbouring chunks are stitched at the first piece boundary both
see behind the cut. A document of one chunk is encoded where it is read; the
chunks of longer documents are spread over the cluster and gathered again.
Where two chunks never fall into step (one unbroken run longer than the
overlap), the document is encoded from its rejoined text instead.

Ids travel as one binary value per document: little-endian unsigned 32-bit
integers, which is also the usual on-disk form of token streams.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.pieces import (SPLIT_PATTERN, PieceCache, pack, read_ranks, split_pieces,
                               tokenizer_file)
from strata.sources.tables import read_table

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512
# A piece may depend on this many characters behind its end.
LOOKAHEAD = 4

_caches: dict[int, PieceCache] = {}


def _piece_cache(vocabulary: bytes) -> PieceCache:
    """The worker's cache for a vocabulary, kept between tasks."""
    key = hash(vocabulary)
    if key not in _caches:
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN,
                                     mergeable_ranks=read_ranks(vocabulary), special_tokens={})
        _caches[key] = PieceCache(lambda piece: pack(encoding.encode_ordinary(piece)))
    return _caches[key]


def scan_chunk(window: str, offset: int, start: int, stop: int | None) -> tuple[list, int, int]:
    """Pieces of one chunk, and the boundaries where they begin and end.

    ``window`` is the text from character ``offset`` on; the chunk owns the
    pieces from the first boundary at or after ``start`` to the first one at or
    after ``stop`` (None: the end of the document). An end of -1 says that no
    boundary behind ``stop`` lies safely inside the window.
    """
    pieces = split_pieces(window)
    bounds = list(accumulate(map(len, pieces), initial=offset))
    first = bisect_left(bounds, start)
    if stop is None:
        return pieces[first:], bounds[min(first, len(bounds) - 1)], bounds[-1]
    last = bisect_left(bounds, stop)
    safe = last < len(bounds) and bounds[last] + LOOKAHEAD <= offset + len(window)
    if not safe or first > last:
        return [], -1, -1
    return pieces[first:last], bounds[first], bounds[last]


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
           chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Token ids of every text: ``id_col`` and ``token_ids`` (packed, see the module).

    One row per input row, repeated rows and null ids included; a null text
    counts as empty and has no ids. Other columns are ignored. ``ranks_path``
    is a rank file read by the driver and shipped to the tasks (its size is
    that of the vocabulary, not of the data).
    """
    with open(ranks_path, "rb") as handle:
        vocabulary = docs.sparkSession.sparkContext.broadcast(handle.read())
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType
    short = rows.where(F.length("text") <= chunk_chars)
    long = rows.where(F.length("text") > chunk_chars)

    def encode_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _piece_cache(vocabulary.value)
        for batch in batches:
            ids = [cache.join(split_pieces(text)) for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("id"), pa.array(ids, pa.binary())],
                                  names=["id", "token_ids"])

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _piece_cache(vocabulary.value)
        for batch in batches:
            out = []
            for window, start, last in zip(*(batch.column(c).to_pylist()
                                             for c in ("window", "start", "last"))):
                offset = max(0, start - overlap_chars)
                pieces, begin, end = scan_chunk(window, offset, start,
                                                None if last else start + chunk_chars)
                core = window[start - offset:start - offset + chunk_chars]
                out.append((begin, end, cache.join(pieces), core))
            names = ["begin", "end", "ids", "core"]
            columns = [pa.array(c, t) for c, t in zip(
                zip(*out), (pa.int64(), pa.int64(), pa.binary(), pa.string()))] if out else [
                pa.array([], t) for t in (pa.int64(), pa.int64(), pa.binary(), pa.string())]
            yield pa.record_batch([batch.column(c) for c in ("id", "text_key", "start")] + columns,
                                  names=["id", "text_key", "start", *names])

    def stitch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _piece_cache(vocabulary.value)
        for batch in batches:
            for row in range(batch.num_rows):
                chunks = batch.column("chunks")[row].as_py()
                joined = all(a["end"] == b["begin"] != -1 for a, b in zip(chunks, chunks[1:]))
                ids = (b"".join(c["ids"] for c in chunks) if joined else
                       cache.join(split_pieces("".join(c["core"] for c in chunks))))
                yield pa.record_batch([batch.column("id").slice(row, 1), pa.array([ids], pa.binary()),
                                       batch.column("copies").slice(row, 1)],
                                      names=["id", "token_ids", "copies"])

    result = T.StructType([T.StructField("id", id_type), T.StructField("token_ids", T.BinaryType())])
    length = F.length("text")
    chunks = (long.withColumn("text_key", F.sha2("text", 256))
              .withColumn("start", F.explode(F.sequence(F.lit(0), length - 1, F.lit(chunk_chars))))
              .select("id", "text_key", F.col("start").cast("long"),
                      (F.col("start") + chunk_chars >= length).alias("last"),
                      F.substring("text", F.greatest(F.lit(0), F.col("start") - overlap_chars) + 1,
                                  F.least(F.col("start"), F.lit(overlap_chars))
                                  + chunk_chars + overlap_chars).alias("window"))
              .repartition("id", "text_key", "start"))
    scanned = chunks.mapInArrow(encode_chunks, T.StructType([
        T.StructField("id", id_type), T.StructField("text_key", T.StringType()),
        *(T.StructField(c, T.LongType()) for c in ("start", "begin", "end")),
        T.StructField("ids", T.BinaryType()), T.StructField("core", T.StringType())]))
    # Rows repeated with the same id and text share their chunks; they are told apart again by count.
    gathered = (scanned.groupBy("id", "text_key", "start")
                .agg(F.count("*").alias("copies"),
                     *(F.first(c).alias(c) for c in ("begin", "end", "ids", "core")))
                .groupBy("id", "text_key")
                .agg(F.max("copies").alias("copies"),
                     F.sort_array(F.collect_list(F.struct("start", "begin", "end", "ids", "core")))
                     .alias("chunks")))
    stitched = (gathered.select("id", "copies", "chunks")
                .mapInArrow(stitch, T.StructType([*result.fields, T.StructField("copies", T.LongType())]))
                .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
                .select("id", "token_ids"))
    return short.mapInArrow(encode_whole, result).union(stitched).withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, ranks_path: str, ids_col: str = "token_ids",
           bytes_col: str = "decoded") -> DataFrame:
    """Add ``bytes_col``, the joined bytes of each row's packed ids (null ids stay null).

    Cast it to a string for text; any id sequence decodes, even one that cuts a
    character. An id outside the vocabulary fails the job.
    """
    with open(ranks_path, "rb") as handle:
        vocabulary = tokens.sparkSession.sparkContext.broadcast(handle.read())

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = {rank: token for token, rank in read_ranks(vocabulary.value).items()}
        for batch in batches:
            texts = [None if ids is None else
                     b"".join(map(token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                     for ids in batch.column(ids_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=[*batch.schema.names, bytes_col])

    kept = tokens.drop(bytes_col)
    return kept.mapInArrow(decode_batches, T.StructType(
        [*kept.schema.fields, T.StructField(bytes_col, T.BinaryType())]))


def encoded_document_digests(spark, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode all documents: token count and digests of ids and decoded bytes.

    ``ranks_path`` defaults to the multilingual vocabulary in ``TOKENIZER_DIR``.
    """
    ranks_path = ranks_path or tokenizer_file("byte_bpe_multi_50k.tiktoken")
    tokens = encode(read_table(spark, folder, "documents"), ranks_path)
    return decode(tokens, ranks_path).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
