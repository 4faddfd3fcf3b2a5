"""Byte-pair encoding and packing against the tokenizers library and simple rules."""

from __future__ import annotations

import os
import random
import zlib
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from millrace.llm import bpe, packing
from millrace.llm.queries import encode_documents
from millrace.sources.tables import read_table

TEXTS = [
    None, "", " ", "plain words", "don't  stop\n\n\tnow ", "a<|endoftext|>b <|endoftext|>", "日本語 🙂🙂é", "\x00\x01",
    "a" * 3000, "ab" * 700 + " " * 500, "words and more words " * 900,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(3, "plain words", "x"), (None, "no id", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, length string")


def test_encoding_equals_the_library(path):
    codec, library = bpe.BytePairCodec(path), Tokenizer.from_file(path)
    draw = random.Random(5)
    texts = [t or "" for t in TEXTS]
    texts += ["".join(draw.choices("abcdetshin  \n'é1日", k=draw.randint(1, 60))) for _ in range(3000)]
    for text, wanted in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert codec.encode(text) == wanted.ids
        assert codec.decode(wanted.ids) == library.decode(wanted.ids, skip_special_tokens=False) == text


def test_encoded_documents(docs, path):
    found = bpe.encode_documents(docs, path).collect()
    assert sorted((r.doc_id or -1, r.decoded) for r in found) == sorted((r.doc_id or -1, r.text or "") for r in docs.collect())
    counts = {(r.doc_id, r.n_tokens) for r in bpe.round_trip_digests(docs, path).collect()}
    assert counts == {(r.doc_id, len(r.ids)) for r in found}


def test_digests_of_documents(spark, odd, path):
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    wanted = set()
    for row in read_table(spark, odd, "documents").collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        listed = ",".join(map(str, ids))
        wanted.add((row.doc_id, len(ids), sha256(listed.encode()).hexdigest(), sha256(decoded.encode()).hexdigest()))
    found = encode_documents(spark, odd)
    assert {tuple(r) for r in found.collect()} == wanted
    assert [t for _, t in found.dtypes] == ["bigint", "bigint", "string", "string"]


def test_packed_pieces_hold_all_documents(docs, path):
    found = packing.pack(packing.cut_documents(docs, path, capacity=64), capacity=64).toPandas()
    ids = bpe.BytePairCodec(path)
    for i, text in enumerate(TEXTS):
        whole = np.array([*ids.encode(text or ""), 2], "<u4")
        pieces = found[found.doc_id == i].drop_duplicates("piece").sort_values("piece")
        assert pieces.length.sum() == len(whole)
        assert (pieces.length.iloc[1:] == 64).all()
        for p in pieces.itertuples():
            assert zlib.crc32(whole[p.start : p.start + p.length].tobytes()) == p.ids_crc32
    ordered = found.sort_values(["sequence_id", "offset"])
    filled = ordered.groupby("sequence_id").length.cumsum()
    assert (filled - ordered.length == ordered.offset).all()
    assert filled.max() <= 64


def test_very_long_white_space_is_packed(spark, path):
    text = "a" + " " * 2_000_000 + "b\n\n"
    found = packing.cut_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), path).toPandas()
    library = Tokenizer.from_file(path)
    library.no_truncation()
    ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4")
    assert found.length.sum() == len(ids)
    for p in found.itertuples():
        assert zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32


def test_null_lengths_and_repeated_pieces_are_packed(spark):
    pieces = spark.createDataFrame([(1, 700), (1, 700), (2, None), (None, 300)], "id long, length long")
    found = packing.pack(pieces).collect()
    assert len(found) == 4 and len({(r.sequence_id, r.offset) for r in found if r.length}) == 3


def test_packing_wastes_little_over_many_partitions(spark):
    pieces = spark.range(20_000, numPartitions=20).selectExpr("id", "1 + pmod(xxhash64(id), 900) as length")
    found = packing.pack(pieces).toPandas()
    assert len(found) == 20_000
    assert found.groupby("sequence_id").length.sum().max() <= 1024
    assert found.sequence_id.nunique() <= 1.01 * found.length.sum() / 1024


def test_best_fit_takes_the_fullest_bin():
    where, left = packing.best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert where.tolist() == [0, 1, 0, 1, 1]
    assert left.tolist() == [0, 0]


def test_empty_tables(spark, path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_documents(none, path).count() == 0
    assert packing.pack(packing.cut_documents(none, path)).count() == 0
