"""Encoding, decoding and token files against direct calls of the tokenizer libraries."""

import os
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from strata.llm import bpe, token_files
from strata.llm.pieces import SPLIT_PATTERN, read_ranks, tokenizer_file
from strata.session import Workspace

RANKS = "byte_bpe_multi_50k.tiktoken"
ODD_TEXTS = [None, "", " ", "  a  b\n\n c\t", "word " * 40, "x" * 300, "don't  stop\n  it's 42!!",
             "é́漢字   ñandú\r\n", "<|endoftext|> end", "tail   ", "\n lead", "a \n b"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "other") for i, text in enumerate(ODD_TEXTS)]
    rows += [(None, "no id", None), (4, "word " * 40, "other"), (4, "same id", "other")]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string").repartition(3)


@pytest.mark.parametrize("chunk, overlap", [(32_768, 512), (16, 8), (7, 3)])
def test_chunked_encoding_equals_encoding_whole_texts(documents, chunk, overlap):
    ranks = read_ranks(open(tokenizer_file(RANKS), "rb").read())
    plain = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode(documents, tokenizer_file(RANKS), chunk_chars=chunk, overlap_chars=overlap)
    got = [(r.doc_id, np.frombuffer(r.token_ids, "<u4").tolist(), bytes(r.decoded).decode())
           for r in bpe.decode(encoded, tokenizer_file(RANKS)).collect()]
    want = [(r.doc_id, plain.encode_ordinary(r.text or ""), r.text or "") for r in documents.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_token_files_hold_every_document_in_order(spark, documents):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    folder = Workspace.create(spark, "token_test").path("tokens")
    token_files.write_token_files(documents, folder, tokenizer_file("byte_bpe_50k.json"),
                                  sequence_length=16)
    got = token_files.read_token_files(spark, folder).orderBy("start").collect()
    rows = sorted(documents.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    start = 0
    for row, read in zip(rows, got, strict=True):
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2]
        assert (read.id, read.start) == (row.doc_id, start)
        assert np.frombuffer(read.token_ids, "<u4").tolist() == ids
        start += len(ids)


def test_sequences_are_random_access_with_masks(tmp_path):
    path = str(tmp_path / "shard.arrow")
    with open(path, "wb") as stream:
        writer = token_files.ShardWriter(stream, "<u2", 4, 2)
        writer.add(np.arange(21, dtype="<u2").tobytes())
        writer.close()
    reader = token_files.ShardReader(path)
    assert reader.sequences == 6
    assert reader.sequence(3)[0].tolist() == [12, 13, 14, 15]
    ids, mask = reader.sequence(5)
    assert ids.tolist() == [20, 0, 0, 0] and mask.to_pylist() == [True, False, False, False]
    assert reader.ids(6, 19).tolist() == list(range(6, 19))


def test_empty_table(spark, documents):
    none = documents.where("false")
    folder = Workspace.create(spark, "token_test").path("tokens")
    token_files.write_token_files(none, folder, tokenizer_file("byte_bpe_50k.json"))
    assert token_files.read_token_files(spark, folder).count() == 0
    assert bpe.encode(none, tokenizer_file(RANKS)).count() == 0


def test_digest_queries_cover_all_documents(spark, sf0001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    files = token_files.token_file_digests(spark, sf0001).collect()
    digests = bpe.encoded_document_digests(spark, sf0001).collect()
    assert {r.doc_id for r in files} == {r.doc_id for r in digests} == set(docs)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start = 0
    for r in sorted(files, key=lambda r: r.doc_id):
        ids = [*tokenizer.encode(docs[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens) == (start, len(ids))
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
