"""Deduplication operators against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from millrace.llm import exact_dedup, near_dedup, substring_dedup
from millrace.llm.words import hash_words, word_bounds

SCHEMA = "doc_id long, text string, digest string, id int, n_words string, kept string"
WORDS = [f"w{i}" for i in range(400)]


def made_up_texts() -> list[tuple]:
    """Copies, near copies, shared passages, and null, empty, blank, short and repeated rows."""
    draw = random.Random(3)
    base = [" ".join(draw.choices(WORDS, k=draw.randint(30, 120))) for _ in range(25)]
    passage = " ".join(draw.choices(WORDS, k=40))
    texts: list[str | None] = list(base)
    for text in base[:10]:
        words = text.split()
        texts.append(text.replace(" ", "\n\t ", 3))
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    texts += [f"{text} {passage} end{i}" for i, text in enumerate(base[10:18])]
    texts += [f"{passage} {passage}", None, None, "", " \t ", "one", "one", "one two three", "é ü " * 30, "same " * 60, "x" * 5000]
    draw.shuffle(texts)
    rows = [(i * 3, text) for i, text in enumerate(texts)]
    rows += [rows[0], rows[0], (None, "no id"), (None, "no id"), (6, "another text under a used id")]
    return [(i, text, "d", 1, "n", "k") for i, text in rows]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def normal(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_copies(docs, rows):
    found = exact_dedup.find_copies(docs).collect()
    groups: dict[str, list] = {}
    for row in rows:
        groups.setdefault(normal(row[1]), []).append(row[0])
    assert len(found) == len(rows)
    assert sum(r.kept for r in found) == len(groups)
    wanted = Counter()
    for ids in groups.values():
        smallest = min((i for i in ids if i is not None), default=None)
        wanted.update((i, smallest, len(ids)) for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found) == wanted
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_exact_copies_leave_with_all_columns(docs, rows):
    left = exact_dedup.remove_copies(docs)
    assert left.columns == docs.columns
    assert Counter(normal(r.text) for r in left.collect()) == Counter({normal(r[1]): 1 for r in rows})


def shingles(text: str | None) -> Counter:
    words = normal(text).strip().split(" ")
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def test_near_duplicate_classes(docs, rows):
    found = near_dedup.find_classes(docs)
    labels = {r.doc_id: r.class_id for r in found.where("doc_id is not null").collect()}
    assert found.count() == len(rows)
    plain = [(i, text) for i, text, *_ in rows if i is not None]
    parent = {i: i for i, _ in plain}

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for a, text in plain:
        for b, other in plain:
            x, y = shingles(text), shingles(other)
            union = sum((x | y).values())
            same = normal(text).strip() == normal(other).strip()
            if same or union and sum((x & y).values()) / union >= 0.8:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    assert labels == {i: root(i) for i in parent}
    assert near_dedup.remove_near_copies(docs).columns == docs.columns


def test_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(1)
    errors = []
    for run in range(40):
        a = Counter(draw.integers(0, 200, 400).tolist())
        b = a + Counter(draw.integers(0, 200, draw.integers(1, 200)).tolist())
        row = np.repeat([0, 1], [len(a), len(b)])
        items = np.array([*a, *b], np.uint64) + np.uint64(1000 * run)
        first, second = near_dedup.signatures(row, items, np.array([*a.values(), *b.values()]), 2)
        errors.append((first == second).mean() - sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(errors)) < 0.02
    assert np.std(errors) < 0.06


def test_sketching_takes_little_memory():
    def most_mb(work, *given) -> float:
        tracemalloc.start()
        try:
            work(*given)
            return tracemalloc.get_traced_memory()[1] / 1e6
        finally:
            tracemalloc.stop()

    # Made-up text of 4 MB, and made-up documents of 600 shingles each.
    text = np.frombuffer(b"word " * 800_000, np.uint8)
    starts = word_bounds(text, np.array([0, len(text)]))[0]
    assert most_mb(hash_words, text, starts) < 32
    row = np.repeat(np.arange(1000), 600)
    shingle = np.arange(len(row), dtype=np.uint64)
    assert most_mb(near_dedup.signatures, row, shingle, np.ones(len(row), np.int64), 1000) < 40


def test_bands_rarely_miss_a_pair_at_the_threshold():
    draw, missed = np.random.default_rng(5), 0
    for _ in range(20):
        first, second = draw.integers(0, 2**63, (2, 10_000, near_dedup.SLOTS), np.uint64)
        second = np.where(draw.random(first.shape) < 0.8, first, second)
        missed += np.count_nonzero((near_dedup._bands(first) != near_dedup._bands(second)).all(axis=1))
    assert missed <= 10  # of 200,000


def test_large_family_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 4)
    words = [f"u{i}" for i in range(200)]
    copies = [(i, " ".join([*words[:i], "edit", *words[i + 1 :]])) for i in range(30)]
    found = near_dedup.find_classes(spark.createDataFrame(copies, "doc_id long, text string"))
    assert {(r.class_id, r.class_size) for r in found.collect()} == {(0, 30)}


def without_repeats(rows: list[tuple], window: int = 20) -> dict[int, tuple[int, int, str]]:
    seen, out = set(), {}
    for i, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        keep = [True] * len(words)
        for at in range(len(words) - window + 1):
            phrase = tuple(words[at : at + window])
            if phrase in seen:
                keep[at : at + window] = [False] * window
            seen.add(phrase)
        out[i] = len(words), keep.count(False), " ".join(w for w, k in zip(words, keep) if k)
    return out


@pytest.mark.parametrize("chunk, block", [(1 << 20, 8 << 20), (50, 300)])
def test_repeated_passages(docs, rows, monkeypatch, chunk, block):
    monkeypatch.setattr(substring_dedup, "CHUNK_WORDS", chunk)
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", block)
    found = substring_dedup.remove_repeats(docs)
    assert found.count() == len(rows)
    assert set(found.columns) == set(docs.columns) | {"n_removed"}
    once = [r[:2] for r in rows if r[0] is not None and r[1] != "another text under a used id"]
    wanted = without_repeats(sorted(set(once), key=lambda r: r[0]))
    for r in found.where("doc_id is not null and text is distinct from 'another text under a used id'").collect():
        assert (r.n_words, r.n_removed, normal(r.text).strip()) == wanted[r.doc_id]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.find_copies(none).count() == 0
    assert exact_dedup.remove_copies(none).count() == 0
    assert near_dedup.find_classes(none).count() == 0
    assert substring_dedup.remove_repeats(none).count() == 0
