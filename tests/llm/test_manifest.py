"""The dataset manifest against trees built plainly in memory."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from millrace.llm import merkle
from millrace.llm.queries import verify_documents
from millrace.sources.tables import read_table


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def build(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def branch(levels: list[list[str]], at: int) -> list[tuple[list[str], list[str]]]:
    found = []
    for nodes in levels[:-1]:
        first = at - at % 3
        found.append((nodes[first:at], nodes[at + 1 : first + 3]))
        at //= 3
    return found


def expected(rows: list[tuple]) -> set[tuple]:
    """Rows of (id, group, digest, digest of today), the last of which may be null."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[2])):
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: build([r[2] for r in groups[g]]) for g in names}
    top = build([trees[g][-1][0] for g in names])
    found = set()
    for place, name in enumerate(names):
        for at, (key, _, leaf, now) in enumerate(groups[name]):
            path, root = branch(trees[name], at) + branch(top, place), now
            for left, right in path if now is not None else []:
                root = digest(*left, root, *right)
            proof = digest(*(x for pair in path for side in pair for x in side))
            found.add((key, leaf, trees[name][-1][0], top[-1][0], proof, root, root == top[-1][0]))
    return found


def test_manifest_of_documents(spark, odd):
    def leaf(row, text):
        fields = [row.doc_id, row.source, row.lang, row.n_chars, text]
        return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in fields))

    rows = []
    for row in read_table(spark, odd, "documents").collect():
        stripped = zlib.crc32(str(row.doc_id).encode()) % 2 == 0 and row.text is not None
        text = row.text.replace("\n", "") if stripped else row.text
        rows.append((row.doc_id, row.source, leaf(row, row.text), leaf(row, text)))
    found = verify_documents(spark, odd)
    assert {tuple(r) for r in found.collect()} == expected(rows)
    types = {"doc_id": "bigint", "verified": "boolean"}
    assert all(t == types.get(c, "string") for c, t in found.dtypes)


def test_trees_of_many_blocks_and_odd_rows(spark):
    rows = [(i, "hot", digest(str(i)), digest(str(i // 2 * 2))) for i in range(200)]
    rows += [(i, f"small {i % 30}", digest(str(i)), digest(str(i))) for i in range(50)]
    rows += [(1, None, digest("a"), None), (None, None, digest("b"), digest("b")), (5, "twice", digest("c"), digest("c"))]
    rows += [(5, "twice", digest("d"), digest("d")), (6, "", digest("e"), digest("f")), (7, "é", digest("g"), digest("g"))]
    columns = "doc_id long, source string, leaf string, leaf_now string, root int"
    table = spark.createDataFrame([(*r, 1) for r in rows], columns)
    found = [tuple(r) for r in merkle.verify(table, levels=2).collect()]
    want = {(*r[:-1], bool(r[-1])) for r in expected(rows)}
    assert len(found) == len(rows) and set(found) == want


def test_empty_table(spark):
    assert merkle.verify(spark.createDataFrame([], "doc_id long, source string, leaf string, leaf_now string")).count() == 0


def test_leaf_tells_null_from_dash_and_counts_bytes(spark):
    rows = spark.createDataFrame([(None, 1), ("-", 1), ("é", 12)], "a string, b int")
    found = [r[0] for r in rows.select(merkle.leaf_digest(F.col("a"), F.col("b"))).collect()]
    assert found == [digest("-1:1"), digest("1:-1:1"), digest("2:é2:12")]
