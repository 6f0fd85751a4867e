"""Near-duplicate texts by SimHash fingerprints and tiled exact comparison.

Each text gets a 64-bit fingerprint: a bit is set where more than half of its
word shingles have that bit in their hash. Distinct fingerprints are sorted into
cells by how many bits are set in each 16-bit quarter. Two fingerprints within
``radius`` bits differ by at most ``radius`` in the sum of those counts, so only
tiles of such neighbouring cells are compared; every other pair of tiles is
skipped and nothing is missed. A tile pair is compared as one exclusive-or table
whose bits are counted, and gives back just enough links to keep its groups
together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.session import Workspace
from strata.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
TILE_ROWS = 1024
QUARTERS = 4


def text_fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles (repeats count); 0 for a text without words.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1])).tolist()
    last = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, last)),
                         np.uint64, len(last))
    counts = np.zeros(64, np.int64)
    for block in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[block:block + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def add_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_col`` and ``fingerprint`` (the 64 bits as a long) of every row; null texts count as empty."""
    def fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([text_fingerprint(t.as_py(), shingle_words) for t in batch.column("text")],
                              np.uint64)
            yield pa.record_batch([batch.column("id"), pa.array(prints.view(np.int64))],
                                  names=["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return (rows.mapInArrow(fingerprint_batches, "id long, fingerprint long")
            .withColumnRenamed("id", id_col))


def spanning_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between two tiles that join the same groups as all their close pairs do."""
    rows, cols = np.nonzero(np.bitwise_count(left[:, None] ^ right[None, :]) <= radius)
    nodes, ends = np.unique(np.concatenate((left[rows], right[cols])), return_inverse=True)
    a, b = ends[:len(rows)], ends[len(rows):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    linked = label != np.arange(len(nodes))
    return nodes[linked], nodes[label[linked]]


def close_links(prints: DataFrame, radius: int = MAX_BITS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``radius`` bits.

    ``prints`` has one distinct ``fingerprint`` per row.
    """
    space = Workspace.create(prints.sparkSession, "simhash_tiles")
    quarter = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(0xFFFF)) for i in range(QUARTERS)]
    cell = sum((count * 32 ** i for i, count in enumerate(quarter)), F.lit(0)).cast("int")
    celled = prints.select("fingerprint", cell.alias("cell"))
    # Cells number 17^4 at most, whatever the corpus holds.
    sizes = celled.groupBy("cell").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles"))
    (celled.join(sizes, "cell")
     .groupBy("cell", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int").alias("tile"))
     .agg(F.collect_list("fingerprint").alias("prints"))
     .write.parquet(space.path("tiles")))
    tiles = prints.sparkSession.read.parquet(space.path("tiles"))

    # Steps from a cell to the neighbours that come after it, and to itself.
    steps = [d for d in product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, d)) <= radius]
    offsets = sorted({o for d in steps if (o := sum(x * 32 ** i for i, x in enumerate(d))) >= 0})
    left = tiles.select(F.col("cell").alias("left_cell"), F.col("tile").alias("left_tile"),
                        F.col("prints").alias("left"),
                        F.explode(F.array(*map(F.lit, offsets))).alias("step")) \
        .withColumn("cell", F.col("left_cell") + F.col("step"))
    pairs = left.join(tiles, "cell").where("step > 0 or left_tile <= tile").select("left", F.col("prints").alias("right"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for a, b in zip(batch.column("left"), batch.column("right")):
                a, b = (x.values.to_numpy().view(np.uint64) for x in (a, b))
                for start in range(0, len(a), TILE_ROWS):
                    for other in range(0, len(b), TILE_ROWS):
                        found.append(spanning_links(a[start:start + TILE_ROWS], b[other:other + TILE_ROWS], radius))
            ends = [np.concatenate(side).view(np.int64) for side in zip(*found)] or [np.array([], np.int64)] * 2
            yield pa.record_batch([pa.array(e) for e in ends], names=["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The near-duplicate group of every row: ``id_col``, ``fingerprint``, ``component_id``.

    ``id_col`` is an integer column. Two rows share a group if a chain of
    fingerprints, each within ``max_bits`` bits of the next, leads from one to
    the other; ``component_id`` is the smallest id in the group (null only if
    all its ids are null). Texts that are null, empty or without words have
    fingerprint 0 and are linked like any other. Repeated rows come back as
    often as they came.
    """
    spark = docs.sparkSession
    space = Workspace.create(spark, "simhash")
    add_fingerprints(docs, id_col, text_col, shingle_words).write.parquet(space.path("prints"))
    prints = spark.read.parquet(space.path("prints"))
    groups = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    members = connected_components(close_links(groups.select("fingerprint"), max_bits))
    (groups.join(members.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
     .withColumn("component", F.coalesce("component", "fingerprint"))
     .write.parquet(space.path("classes")))
    classes = spark.read.parquet(space.path("classes"))
    classes.groupBy("component").agg(F.min("first_id").alias("component_id")).write.parquet(space.path("groups"))
    (classes.join(spark.read.parquet(space.path("groups")), "component")
     .select("fingerprint", "component_id").write.parquet(space.path("membership")))
    return prints.join(spark.read.parquet(space.path("membership")), "fingerprint") \
        .select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Rows that repeat this id all stay, and so do rows without an id.
    """
    found = find_near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    dropped = found.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its near-duplicate group."""
    found = find_near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
