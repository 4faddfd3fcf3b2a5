"""The jobs over whole tables, odd rows included, against plain Python over the same rows."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from millrace.llm import queries
from millrace.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark, odd) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in read_table(spark, odd, "documents").collect()}


@pytest.fixture(scope="module")
def pages(spark, odd) -> list:
    return read_table(spark, odd, "pages").orderBy("page_id").collect()


def test_repeated_passages(spark, odd, docs):
    seen, wanted = set(), set()
    for doc_id, text in sorted(docs.items()):
        words, gone = WORD.findall(text), set()
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in seen:
                gone.update(range(start, start + 20))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        wanted.add((doc_id, len(words), len(gone), digest(kept)))
    found = queries.remove_repeated_passages(spark, odd)
    assert [t for _, t in found.dtypes] == ["bigint", "bigint", "bigint", "string"]
    assert sorted(map(tuple, found.collect())) == sorted(wanted)
    assert any(gone for _, _, gone, _ in wanted)


def test_exact_copies(spark, odd, docs):
    texts = {doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", text) for doc_id, text in docs.items()}
    groups = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        groups[text].append(doc_id)
    wanted = [(i, groups[t][0], len(groups[t]), groups[t][0] == i, digest(t)) for i, t in sorted(texts.items())]
    found = queries.exact_copies(spark, odd).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert [t for _, t in found.dtypes] == ["bigint", "bigint", "bigint", "boolean", "string"]
    assert sorted(map(tuple, found.collect())) == wanted


def test_nearest_vectors(spark, odd):
    rows = read_table(spark, odd, "embeddings").collect()
    whole = [r for r in rows if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)]
    vectors = {r.vec_id: np.floor(np.array(r.embedding, float) * 256).astype(int) for r in whole}
    wanted = []
    for query in (i for i in vectors if i % 50 == 0):
        same = [i for i in vectors if i != query and len(vectors[i]) == len(vectors[query])]
        best = sorted((-int(vectors[i] @ vectors[query]), i) for i in same)[:5]
        wanted += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    found = queries.nearest_vectors(spark, odd)
    assert found.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, found.collect())) == sorted(wanted)


def test_judged_pages(spark, odd, pages):
    wanted = []
    for page in pages:
        parts = re.search(r"://([^/?#]*)([^?#]*)", page.url or "")
        host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), parts[1]), parts[2]) if parts else ("", "")
        fits = [
            (len(h + p), h + p, verdict)
            for h, p, verdict in queries.URL_RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)
        ]
        wanted.append((page.page_id, host, path, *max(fits, default=(0, None, "allow"))[1:]))
    assert sorted(map(tuple, queries.judge_pages(spark, odd).collect())) == wanted


def test_archived_pages(spark, odd, pages):
    first, wanted = {}, []
    for page in pages:
        payload = (page.html or "").encode()
        source = first.setdefault(payload, page.page_id) if len(payload) >= 100 else page.page_id
        kind = ("response", None) if source == page.page_id else ("revisit", source)
        wanted.append((page.page_id, len(payload), sha256(payload).hexdigest(), *kind))
    found = queries.archive_pages(spark, odd)
    found = found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(map(tuple, found.collect())) == wanted


def test_packed_documents(spark, odd, docs):
    library = Tokenizer.from_file(queries.tokenizer_file())
    library.no_truncation()
    library.no_padding()
    pieces, sequences = defaultdict(list), defaultdict(list)
    found = queries.pack_documents(spark, odd).collect()
    for r in found:
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(docs)
    total = 0
    for doc_id, text in docs.items():
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4")
        total += len(ids)
        mine = sorted(pieces[doc_id])
        assert [p[0] for p in mine] == list(range(-(-len(ids) // 1024)))
        assert all(length == 1024 for _, _, length, _ in mine[1:])
        at = 0
        for _, start, length, crc in mine:
            assert (start, crc) == (at, zlib.crc32(ids[start : start + length].tobytes()))
            at += length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= 1.01 * total / 1024 + 1
