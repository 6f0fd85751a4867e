"""Token ids of a corpus as Arrow files of equal-length sequences.

Documents are range-partitioned and sorted by id, encoded, ended with an end
id and laid end to end. Each partition becomes one *shard*: an Arrow IPC file
whose record batches hold fixed-size lists, ``ids`` and ``mask`` (true where an
id is real, false in the padding behind a shard's last one). All sequences of a
shard have the same length and all batches but the last the same number of
them, so sequence *n* is found by arithmetic and, on a memory-mapped file,
read without copying. A second file beside it lists the shard's documents.

Every task writes files of its own name and reports them in a row; the rows
that Spark commits form the manifest. Files of failed or repeated attempts are
in no manifest and are never read. Folders may be local, on a shared mount or
any store that Arrow opens by address.
"""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Iterator
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.pieces import PieceCache, pack, split_pieces, tokenizer_file
from strata.session import Workspace
from strata.sources.tables import read_table

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
END_ID = 2
UNITS_CACHED = 800_000
TOKEN_ID = attrgetter("id")


def _byte_alphabet() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class TextEncoder:
    """Encodes texts with a byte-level BPE vocabulary of the ``tokenizers`` library.

    Special-token strings inside a text are ordinary text. Texts are split at
    single spaces into units whose ids are cached: a piece always ends before a
    space that follows a visible character. Texts with other runs of white
    space are split by the pre-token pattern first.
    """

    def __init__(self, vocabulary: str, dtype: str):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(vocabulary).model
        self.alphabet = "".join(_byte_alphabet())
        self.typecode = np.dtype(dtype).char
        self.pieces = PieceCache(self._encode_piece)
        self.units = PieceCache(self._encode_unit, UNITS_CACHED)

    def _encode_piece(self, piece: str) -> bytes:
        symbols = piece.encode().decode("latin-1").translate(self.alphabet)
        return array(self.typecode, map(TOKEN_ID, self.model.tokenize(symbols))).tobytes()

    def _encode_unit(self, unit: str) -> bytes:
        """Ids of a space and the unit; a word before punctuation is looked up as a unit itself."""
        if unit.isascii() and unit.isalpha():
            return self._encode_piece(" " + unit)
        word, *rest = split_pieces(" " + unit)
        if not rest:
            return self._encode_piece(word)
        return (self.units[word[1:]] if len(word) > 1 else self.pieces[word]) + self.pieces.join(rest)

    def encode(self, text: str) -> bytes:
        if " ".join(text.split()) != text.replace("\n", " "):
            return self.pieces.join(split_pieces(text))
        first, space, rest = text.partition(" ")
        return self.pieces.join(split_pieces(first)) + (
            self.units.join(rest.split(" ")) if space else b"")


_encoders: dict[int, TextEncoder] = {}


def _encoder(vocabulary: str, dtype: str) -> TextEncoder:
    key = hash((vocabulary, dtype))
    if key not in _encoders:
        _encoders[key] = TextEncoder(vocabulary, dtype)
    return _encoders[key]


class ShardWriter:
    """Cuts a stream of packed ids into masked sequences and writes them in equal batches."""

    def __init__(self, stream, dtype: np.dtype, length: int, per_batch: int):
        self.dtype, self.length, self.per_batch = np.dtype(dtype), length, per_batch
        value = pa.from_numpy_dtype(self.dtype)
        self.schema = pa.schema([("ids", pa.list_(value, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(stream, self.schema)
        self.pending = bytearray()

    def add(self, packed: bytes) -> None:
        self.pending += packed
        full = self.length * self.per_batch * self.dtype.itemsize
        while len(self.pending) >= full:
            self._write(np.frombuffer(bytes(self.pending[:full]), self.dtype))
            del self.pending[:full]

    def _write(self, ids: np.ndarray) -> None:
        size = -(-len(ids) // self.length) * self.length
        padded = np.zeros(size, self.dtype)
        padded[:len(ids)] = ids
        self.file.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(pa.array(values), self.length)
             for values in (padded, np.arange(size) < len(ids))], schema=self.schema))

    def close(self) -> None:
        if self.pending:
            self._write(np.frombuffer(bytes(self.pending), self.dtype))
        self.file.close()


class ShardReader:
    """Random access to the sequences and id ranges of one shard."""

    def __init__(self, path: str):
        fs, name = FileSystem.from_uri(path)
        source = pa.memory_map(name) if isinstance(fs, LocalFileSystem) else fs.open_input_file(name)
        self.file = pa.ipc.open_file(source)
        self.length = self.file.schema.field("ids").type.list_size
        batches = self.file.num_record_batches
        self.per_batch = self.file.get_batch(0).num_rows if batches else 1
        self.sequences = (batches - 1) * self.per_batch + self.file.get_batch(batches - 1).num_rows \
            if batches else 0

    def sequence(self, number: int) -> tuple[np.ndarray, pa.Array]:
        """Ids and mask of one sequence; the ids are a view into the file where it is mapped."""
        batch, row = divmod(number, self.per_batch)
        rows = self.file.get_batch(batch).slice(row, 1)
        return rows.column("ids").flatten().to_numpy(), rows.column("mask").flatten()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from position ``start`` up to ``stop``, across sequences and batches."""
        size = self.length * self.per_batch
        parts = []
        for batch in range(start // size, -(-stop // size)):
            values = self.file.get_batch(batch).column("ids").flatten().to_numpy()
            parts.append(values[max(0, start - batch * size):stop - batch * size])
        return np.concatenate(parts) if len(parts) != 1 else parts[0]


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = END_ID,
                      sequence_length: int = SEQUENCE_LENGTH) -> None:
    """Write the corpus's token ids to a new ``folder``, in ascending order of ``id_col``.

    ``id_col`` is an integer column. A null text counts as empty and leaves its
    end id only; null ids come first; rows with equal ids lie next to each
    other, ordered by text. An empty table gives an empty manifest. Ids take two
    bytes each where the vocabulary allows, else four.
    """
    with open(tokenizer_path, encoding="utf-8") as handle:
        source = handle.read()
    from tokenizers import Tokenizer

    dtype = "<u2" if max(Tokenizer.from_str(source).get_vocab_size(), end_id + 1) <= 65_536 else "<u4"
    vocabulary = docs.sparkSession.sparkContext.broadcast(source)
    end = pack([end_id], dtype)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder)
        fs.create_dir(f"{root}/shards", recursive=True)
        encoder = _encoder(vocabulary.value, dtype)
        name = uuid.uuid4().hex
        shard = index = None
        first, documents, tokens = None, 0, 0
        index_schema = pa.schema([("id", pa.int64()), ("n_tokens", pa.int64())])
        for batch in batches:
            if not batch.num_rows:
                continue
            if shard is None:
                stream = fs.open_output_stream(f"{root}/shards/{name}.arrow")
                listing = fs.open_output_stream(f"{root}/shards/{name}.documents.arrow")
                shard = ShardWriter(stream, dtype, sequence_length, SEQUENCES_PER_BATCH)
                index = pa.ipc.new_stream(listing, index_schema)
                first = batch.column("id")[0].as_py()
            sizes = []
            for text in batch.column("text"):
                packed = encoder.encode(text.as_py()) + end
                shard.add(packed)
                sizes.append(len(packed) // len(end))
            index.write_batch(pa.record_batch([batch.column("id"), pa.array(sizes, pa.int64())],
                                              schema=index_schema))
            documents, tokens = documents + len(sizes), tokens + sum(sizes)
        if shard is not None:
            for part in (shard, stream, index, listing):
                part.close()
            yield pa.record_batch([[name], pa.array([first], pa.int64()), [documents], [tokens]],
                                  names=["shard", "first_id", "documents", "tokens"])

    (docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(write_shard, "shard string, first_id long, documents long, tokens long")
     .write.parquet(f"{folder}/manifest"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder of token files: ``id``, ``start``, ``token_ids``.

    ``start`` counts the ids of all documents before this one; ``token_ids`` are
    packed as little-endian unsigned 32-bit integers, the end id included. Each
    shard is read by one task, document by document.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    # One row per shard, so this running total stays small whatever the corpus holds.
    earlier = Window.orderBy(F.col("first_id").asc_nulls_first(), "shard").rowsBetween(
        Window.unboundedPreceding, -1)
    shards = manifest.select("shard", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"))

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns)):
                reader, position = ShardReader(f"{folder}/shards/{name}.arrow"), 0
                with fs.open_input_stream(f"{root}/shards/{name}.documents.arrow") as listing:
                    for part in pa.ipc.open_stream(listing):
                        starts, ids = [], []
                        for size in part.column("n_tokens").to_pylist():
                            starts.append(start + position)
                            ids.append(pack(reader.ids(position, position + size)))
                            position += size
                        yield pa.record_batch([part.column("id"), pa.array(starts, pa.int64()),
                                               pa.array(ids, pa.binary())],
                                              names=["id", "start", "token_ids"])

    return (shards.repartition(max(1, manifest.count()), "shard")
            .mapInArrow(read_shards, "id long, start long, token_ids binary"))


def token_file_digests(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token files in a new shared folder and read each one back.

    ``tokenizer_path`` defaults to the byte-level vocabulary in ``TOKENIZER_DIR``.
    """
    target = Workspace.create(spark, "token_files").path("tokens")
    write_token_files(read_table(spark, folder, "documents"), target,
                      tokenizer_path or tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, target).select(
        F.col("id").alias("doc_id"), "start", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))
