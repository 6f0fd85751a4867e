"""Long byte strings that occur more than once in a corpus, found by suffix sorting.

A document's windows of ``length`` bytes are dealt into short segments: each
window belongs to the place inside it where a hash of a few bytes is smallest,
and that place and hash depend on the window's bytes alone. Equal windows, in
whatever documents, therefore meet in segments of one key, at one distance from
their anchor. Segments that are equal as a whole are counted as copies first.
The different segments of a key are joined and their suffixes sorted in two
stages: suffixes smaller than their successor are sorted directly, the others
follow from them in one scan over the buckets of first bytes. Neighbours in that
order with a common prefix of ``length`` bytes are repeated windows.

A key shared by very many different segments (the edge of a passage that
countless texts quote) is not sorted in one task. Its segments are halved, and
halved again, by distance from the anchor: a part is repeated as a whole if
another is equal, has no repeated window if no other shares the bytes common to
all its windows, and is halved again otherwise.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import running_hashes
from strata.session import Workspace
from strata.sources.tables import read_table

REPEAT_BYTES = 400
ANCHOR_BYTES = 40
# Bytes of a text handled at once; also the most that fits the position bits below.
BLOCK_BYTES = 1 << 20
POSITION_BITS = 21
# Different segments of one key that are sorted together, at most.
SORTED_SEGMENTS = 300


def text_segments(data: bytes, length: int = REPEAT_BYTES) -> Iterator[tuple[int, int, int, int]]:
    """Segments of a text as (key, first window, windows, anchor's distance from the first window)."""
    anchor = min(ANCHOR_BYTES, length)
    for block in range(0, max(0, len(data) - length + 1), BLOCK_BYTES):
        values = np.frombuffer(data[block:block + BLOCK_BYTES + length - 1], np.uint8)
        hashes = running_hashes(values, anchor)
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        # The smallest hash, and among equal ones the leftmost place.
        least = (hashes >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS)) | np.arange(
            len(hashes), dtype=np.uint64)
        span, width = length - anchor + 1, 1
        while width < span:
            step = min(width, span - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        firsts = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
        counts = np.diff(np.append(firsts, len(least)))
        anchors = least[firsts] & np.uint64((1 << POSITION_BITS) - 1)
        yield from zip((least[firsts] >> np.uint64(POSITION_BITS)).tolist(), (firsts + block).tolist(),
                       counts.tolist(), (anchors.astype(np.int64) - firsts).tolist())


def suffix_order(data: bytes, depth: int) -> list[int]:
    """Suffixes in lexicographic order of their first ``depth`` bytes at least, in two stages."""
    size = len(data)
    values = np.frombuffer(data, np.uint8)
    # A suffix compares with its successor as the first pair of different bytes does.
    differs = np.flatnonzero(values[1:] != values[:-1])
    ascending = np.zeros(size, bool)
    if len(differs):
        following = np.searchsorted(differs, np.arange(size))
        known = following < len(differs)
        at = differs[following[known]]
        ascending[known] = values[at] < values[at + 1]
    direct = sorted(np.flatnonzero(ascending).tolist(), key=lambda i: data[i:i + depth])
    ends = np.cumsum(np.bincount(values, minlength=256))
    heads = (ends - np.bincount(values, minlength=256)).tolist()
    order = [-1] * size
    # Within a bucket, suffixes larger than their successor come first.
    free = ends.tolist()
    for suffix in reversed(direct):
        free[data[suffix]] -= 1
        order[free[data[suffix]]] = suffix
    smaller = ascending.tolist()

    if size:
        order[heads[data[-1]]] = size - 1
        heads[data[-1]] += 1
    for place in range(size):
        before = order[place] - 1
        if before >= 0 and not smaller[before]:
            first = data[before]
            order[heads[first]] = before
            heads[first] += 1
    return order


def repeated_windows(segments: list[bytes], length: int = REPEAT_BYTES) -> list[list[tuple[int, int]]]:
    """For each segment, the runs (first, windows) of its windows that occur elsewhere in ``segments``."""
    data = b"".join(segments)
    starts = np.cumsum([0] + [len(s) for s in segments])
    owner = np.repeat(np.arange(len(segments)), np.diff(starts))
    whole = np.arange(len(data)) + length <= starts[owner + 1]
    order = np.array(suffix_order(data, length))
    order = order[whole[order]].tolist()
    repeated = np.zeros(len(data), bool)
    previous, text = None, b""
    for suffix in order:
        window = data[suffix:suffix + length]
        if window == text:
            repeated[[previous, suffix]] = True
        previous, text = suffix, window
    return [_runs(repeated[a:b]) for a, b in zip(starts[:-1], starts[1:])]


def sharing_halves(members: list[tuple[int, int, bytes]], length: int) -> list[bool]:
    """Which (reach, windows, bytes) of one key can hold a repeated window at all.

    A window whose anchor lies in its first half has the half window from the
    anchor on, any other the half window before it; equal windows share these.
    """
    half = length // 2
    after = [text[reach:reach + half] if reach - windows < half else None for reach, windows, text in members]
    before = [text[reach - half:reach] if reach > half else None for reach, _, text in members]
    seen_after, seen_before = Counter(after), Counter(before)
    return [(a is not None and seen_after[a] > 1) or (b is not None and seen_before[b] > 1)
            for a, b in zip(after, before)]


def _runs(marked: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([False], marked, [False])).astype(np.int8))).tolist()
    return [(a, b - a) for a, b in zip(edges[::2], edges[1::2])]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _schema(**types) -> pa.Schema:
    return pa.schema(list(types.items()))


LONG, INT = pa.int64(), pa.int32()


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 length: int = REPEAT_BYTES) -> DataFrame:
    """Every row's repeated byte ranges and the text without them.

    Returns ``id_col``, ``n_bytes``, ``removed`` (start and end of maximal runs
    of bytes that a string of ``length`` bytes starting anywhere else covers)
    and ``kept`` (the remaining bytes). Matches stay inside a document but may
    lie in the same one and may overlap. ``id_col`` is an integer column. Null
    texts count as empty; a repeated row repeats all its strings, so texts of
    ``length`` bytes or more lose everything there; null ids are allowed.
    """
    spark = docs.sparkSession
    space = Workspace.create(spark, "repeats")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(space.path(name))
        return spark.read.parquet(space.path(name))

    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(data).alias("text_key"), data.alias("data"))
    place = ["id", "text_key"]
    same_text = lambda a, b: a["id"].eqNullSafe(b["id"]) & (a["text_key"] == b["text_key"])

    segment = _schema(id=LONG, text_key=LONG, key=LONG, digest=LONG, start=INT, windows=INT, reach=INT)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                found = []
                for doc, text_key, text in zip(*(c.to_pylist() for c in batch.slice(row, 256).columns)):
                    for key, start, windows, reach in text_segments(text, length):
                        digest = xxhash.xxh3_64_intdigest(text[start:start + windows + length - 1]) - (1 << 63)
                        found.append((doc, text_key, key, digest, start, windows, reach))
                yield _batch(found, segment)

    segments = stored(rows.where(F.length("data") >= length).mapInArrow(
        cut, "id long, text_key long, key long, digest long, start int, windows int, reach int"), "segments")
    contents = stored(segments.groupBy("key", "digest").agg(
        F.count("*").alias("copies"), F.min(F.struct(*place, "start", "windows", "reach")).alias("at")), "contents")
    kinds = stored(contents.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1"), "kinds")

    # Bytes of the different segments that share a key, cut from one document each.
    wanted = (contents.join(kinds, "key").groupBy("at.id", "at.text_key")
              .agg(F.collect_list(F.struct("key", "kinds", "copies", "at.start", "at.windows", "at.reach")).alias("parts")))
    pieces = rows.join(wanted, same_text(rows, wanted)).select(
        rows["id"], rows["text_key"], "data", F.explode("parts").alias("part"))
    content = stored(pieces.select(*place, "part.*", F.substring("data", F.col("part.start") + 1,
                                                                 F.col("part.windows") + length - 1).alias("bytes"))
                     .dropDuplicates([*place, "start"]), "bytes")

    run = _schema(id=LONG, text_key=LONG, start=INT, windows=INT)
    run_type = "id long, text_key long, start int, windows int"

    def sort_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, group in groupby(listed, key=lambda row: row[0]):
            members = list(group)
            shared = sharing_halves([m[4:] for m in members], length)
            members = [m for m, likely in zip(members, shared) if likely]
            if len(members) < 2:
                continue
            found = repeated_windows([m[-1] for m in members], length)
            yield _batch([(m[1], m[2], m[3] + first, windows) for m, runs in zip(members, found)
                          for first, windows in runs], run)

    small = content.where(F.col("kinds") <= SORTED_SEGMENTS).select("key", *place, "start", "reach", "windows", "bytes")
    runs = stored(small.repartition("key").sortWithinPartitions("key").mapInArrow(sort_groups, run_type), "sorted")

    # Very common keys: halve by distance from the anchor until whole parts are equal or nothing is shared.
    part = _schema(id=LONG, text_key=LONG, key=LONG, start=INT, windows=INT, reach=INT, bytes=pa.binary(),
                   whole=pa.binary(), core=pa.binary())
    open_parts = content.where(F.col("kinds") > SORTED_SEGMENTS).select("key", *place, "start", "windows", "reach", "bytes")
    block = 1 << (length - 1).bit_length()
    while block > 1 and not open_parts.isEmpty():
        block //= 2

        def halve(batches: Iterator[pa.RecordBatch], block: int = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for key, doc, text_key, start, windows, reach, text in zip(*(c.to_pylist() for c in batch.columns)):
                    first = 0
                    while first < windows:
                        # Windows whose distance to the anchor lies in one block of distances.
                        count = min(windows - first, (reach - first) % block + 1)
                        held = text[first:first + count + length - 1]
                        named = b"%d %d " % (key, (reach - first) // block)
                        found.append((doc, text_key, key, start + first, count, reach - first, held,
                                      hashlib.blake2b(named + held, digest_size=16).digest(),
                                      # All parts of a block have the bytes around the anchor that its windows share.
                                      hashlib.blake2b(named + _core(held, count, reach - first, block, length),
                                                      digest_size=16).digest()))
                        first += count
                yield _batch(found, part)

        halves = stored(open_parts.mapInArrow(
            halve, "id long, text_key long, key long, start int, windows int, reach int, bytes binary, "
                   "whole binary, core binary"), f"halves_{block}")
        wholes = stored(halves.groupBy("whole").agg(F.count("*").alias("equals")).where("equals > 1"), f"wholes_{block}")
        # One of each group of equal parts goes on, as a partner for the others.
        different = halves.dropDuplicates(["whole"])
        cores = stored(different.groupBy("core").agg(F.count("*").alias("sharers")).where("sharers > 1"), f"cores_{block}")
        runs = runs.union(halves.join(wholes, "whole", "left_semi").select("id", "text_key", "start", "windows"))
        open_parts = different.join(cores, "core", "left_semi").select(
            "key", *place, "start", "windows", "reach", "bytes")

    copied = segments.join(contents.where("copies > 1").select("key", "digest"), ["key", "digest"], "left_semi")
    ranges = copied.select("id", "text_key", "start", "windows").union(runs).groupBy(*place).agg(
        F.collect_list(F.struct("start", (F.col("start") + F.col("windows") + length - 1).alias("end"))).alias("ranges"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", INT), ("end", INT)])
        for batch in batches:
            removed, kept = [], []
            for text, found in zip(batch.column("data"), batch.column("ranges").to_pylist()):
                text, merged = text.as_py(), []
                for start, end in sorted((r["start"], r["end"]) for r in found or ()):
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(end, merged[-1]["end"])
                    else:
                        merged.append({"start": start, "end": end})
                edges = [0, *(e for m in merged for e in (m["start"], m["end"])), len(text)]
                removed.append(merged)
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.record_batch([batch.column("id"), pa.array(map(len, batch.column("data").to_pylist()), LONG),
                                   pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary())],
                                  names=["id", "n_bytes", "removed", "kept"])

    return (rows.join(ranges, same_text(rows, ranges), "left").select(rows["id"], "data", "ranges")
            .mapInArrow(remove, "id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary")
            .withColumnRenamed("id", id_col))


def _core(held: bytes, count: int, reach: int, block: int, length: int) -> bytes:
    """The bytes that every window of a block of anchor distances has, whichever of them a part holds."""
    farthest, nearest = reach // block * block + block - 1, reach // block * block
    # Offsets from the anchor: windows begin at -farthest to -nearest.
    first, last = -nearest, length - farthest
    return held[first + reach:last + reach]


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's repeated bytes: how many, in how many runs, and the digest of the rest."""
    found = find_repeats(read_table(spark, folder, "documents"))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + (r["end"] - r["start"]))
    return found.select("doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
