"""Exact duplicate texts by deterministic block naming.

Texts are cut into blocks of a fixed number of bytes. Every distinct block gets
an integer name: its 64-bit hash, plus its place in sorted order among the
distinct blocks that share that hash, so two blocks have one name only if they
are equal. Adjacent names are then paired and the pairs named the same way,
level by level, until each document has a single name. Equal names at the same
level mean equal texts; nothing rests on the hash being free of collisions.

Blocks are combined before they are shuffled, so a text copied a million times
travels once per task. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import Workspace
from strata.sources.tables import read_table

BLOCK_BYTES = 16_384
IDENTITY = ["level", "hash", "place"]


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _name_units(units: DataFrame, unit: str, path: str) -> DataFrame:
    """Replace column ``unit`` by its name: ``hash`` and ``place``.

    ``place`` is 0 unless different units share a hash; those are few if any,
    are sorted and stored first, and are looked up by content.
    """
    hashed = units.withColumn("hash", F.xxhash64(unit))
    clashes = _stored(
        hashed.groupBy("hash").agg(F.sort_array(F.collect_set(unit)).alias("sorted"))
        .where(F.size("sorted") > 1).select("hash", F.posexplode("sorted").alias("place", unit)),
        f"{path}/clashes")
    return (hashed.join(clashes, ["hash", unit], "left").drop(unit)
            .withColumn("place", F.coalesce("place", F.lit(0))))


def _blocks(text: str, size: int) -> Column:
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    starts = F.sequence(F.lit(0), F.greatest(F.length(data) - 1, F.lit(0)), F.lit(size))
    return F.transform(starts, lambda start: F.substring(data, start + 1, F.lit(size)))


def find_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          carry: tuple[str, ...] = (), block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Groups of rows with identical texts, one output row per input row.

    Returns ``id_col``, ``keep_id`` (the largest id of the group), ``group_size``
    (rows), ``kept`` and the columns named in ``carry``. A null text equals an
    empty one. Exactly one row of a group has ``kept`` true, also where a row is
    repeated with its id; null ids rank below all others. An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    space = Workspace.create(spark, "exact_dedup")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       *(F.col(c).alias(f"carried_{c}") for c in carry),
                       _blocks(text_col, block_bytes).alias("blocks"))
    units = rows.select("*", F.size("blocks").alias("width"),
                        F.posexplode("blocks").alias("position", "unit")).drop("blocks")
    named = _stored(_name_units(units, "unit", space.path("0")), space.path("0/named"))
    finished = named.where("width = 1").withColumn("level", F.lit(0))
    widest = named.agg(F.max("width")).first()[0] or 0
    no_partner = F.struct(F.lit(0).cast("long").alias("hash"), F.lit(-1).alias("place"))
    level = 0
    while widest > 1:
        level, widest = level + 1, -(-widest // 2)
        name = F.struct("hash", "place")
        keys = ["row", "id", *(f"carried_{c}" for c in carry)]
        pairs = (named.where("width > 1")
                 .groupBy(*keys, F.ceil(F.col("width") / 2).cast("int").alias("width"),
                          F.floor(F.col("position") / 2).cast("int").alias("position"))
                 .agg(F.max(F.when(F.col("position") % 2 == 0, name)).alias("left"),
                      F.coalesce(F.max(F.when(F.col("position") % 2 == 1, name)), no_partner).alias("right"))
                 .withColumn("unit", F.struct("left", "right")).drop("left", "right"))
        named = _stored(_name_units(pairs, "unit", space.path(str(level))), space.path(f"{level}/named"))
        finished = finished.unionByName(named.where("width = 1").withColumn("level", F.lit(level)))

    # Stored first: joining two stored tables lets a very large group be split between tasks.
    groups = _stored(
        finished.groupBy(*IDENTITY).agg(F.count("*").alias("group_size"),
                                        F.max(F.struct("id", "row")).alias("keep"))
        .where("group_size > 1"), space.path("groups"))
    return finished.join(groups, IDENTITY, "left").select(
        F.col("id").alias(id_col), F.coalesce("keep.id", "id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"),
        *(F.col(f"carried_{c}").alias(c) for c in carry))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of identical texts, the one with the largest id."""
    space = Workspace.create(docs.sparkSession, "drop_exact_duplicates")
    decisions = (find_exact_duplicates(docs, id_col, text_col)
                 .groupBy(F.col(id_col).alias("decided_id"))
                 .agg(F.sum(F.col("kept").cast("int")).alias("stay"), F.count("*").alias("rows"))
                 .where("stay < rows"))
    decisions = _stored(decisions, space.path("decisions"))
    same_id = docs[id_col].eqNullSafe(decisions["decided_id"])
    rest = docs.join(decisions, same_id, "left_anti")
    if decisions.where("stay > 0").isEmpty():
        return rest
    # Ids that repeat and lose only some of their rows: one row per different text that stays.
    repeated = docs.join(decisions.where("stay > 0"), same_id, "left_semi")
    texts = find_exact_duplicates(
        docs.withColumn("text_key", F.sha2(F.coalesce(text_col, F.lit("")), 256)), id_col, text_col,
        carry=("text_key",)).where("kept").select(F.col(id_col).alias("decided_id"), "text_key")
    # Longer than every column name of the table, so that it is none of them.
    digest = "digest".ljust(1 + max(map(len, docs.columns)), "_")
    return rest.unionByName(
        repeated.withColumn(digest, F.sha2(F.coalesce(text_col, F.lit("")), 256))
        .dropDuplicates([id_col, digest]).alias("d")
        .join(texts.alias("t"), F.col(f"d.{id_col}").eqNullSafe(F.col("t.decided_id"))
              & (F.col(f"d.{digest}") == F.col("t.text_key")), "left_semi").drop(digest))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it and the digest of its text."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return find_exact_duplicates(docs, carry=("text_sha256",))


EXACT_DUPLICATE_DOCUMENTS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
