"""Hard negatives against a search through all rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from millrace.llm import hard_negatives
from millrace.llm.queries import mine_hard_negatives, whole_vectors


def brute_force(rows: list[tuple], anchors: set[int], positives: int = 5, negatives: int = 3) -> set[tuple]:
    """Rows of (id, label, vector), all of them usable."""
    found = set()
    for anchor, label, vector in rows:
        if anchor not in anchors:
            continue
        scored = [(-int(np.dot(v, vector)), i, l) for i, l, v in rows if i != anchor and len(v) == len(vector)]
        ranked = [(-s, i, l) for s, i, l in sorted(scored)]
        for best, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            close = [r for r in ranked if r[2] != label and 50 * best <= 100 * r[0] <= 95 * best]
            for rank, (score, negative, _) in enumerate(close[:negatives]):
                found.add((anchor, positive, rank + 1, negative, best, score))
    return found


def test_embeddings(spark, odd):
    rows = []
    for row in whole_vectors(spark, odd).where("label is not null").collect():
        rows.append((row.id, (row.label + 1) % 10 if row.id % 7 == 0 else row.label, row.vector))
    found = [tuple(r) for r in mine_hard_negatives(spark, odd).collect()]
    assert found and len(found) == len(set(found))
    assert set(found) == brute_force(rows, {r[0] for r in rows if r[0] % 50 == 0})


def test_many_blocks_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "DATA_BLOCK", 60)
    monkeypatch.setattr(hard_negatives, "QUERY_BLOCK", 15)
    draw = np.random.default_rng(3)
    middles = draw.integers(-40, 40, (6, 6))
    rows = [(i, int(draw.integers(3)), (middles[i % 6] + draw.integers(-3, 4, 6)).tolist()) for i in range(500)]
    rows += [(1000 + i, i % 3, [7, 7, 7, 7, 7, 7]) for i in range(80)]  # one vector in many copies
    rows += [(2000, 0, [5]), (2001, 0, [6]), (2002, 1, [4]), (2003, 1, [0, 0, 0, 0, 0, 0])]
    unusable = [(3000, None, [1] * 6), (3001, 1, None), (3002, 1, [1, None, 1, 1, 1, 1]), (None, 1, [9] * 6), rows[0]]
    table = spark.createDataFrame(rows + unusable, "id long, label int, vector array<long>")
    anchors = table.where("id % 5 = 0 or id is null").withColumn("score", F.lit("clashing name"))
    found = [tuple(r) for r in hard_negatives.mine(table, anchors).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force(rows, {r[0] for r in rows if r[0] % 5 == 0})


def test_few_or_no_rows(spark):
    none = spark.createDataFrame([], "id long, label int, vector array<long>")
    one = spark.createDataFrame([(0, 1, [1, 2])], none.schema)
    assert hard_negatives.mine(none, none).count() == 0
    assert hard_negatives.mine(one, one).count() == 0


def test_cells_come_in_order_and_far_ones_are_never_visited():
    draw = np.random.default_rng(0)
    middles = draw.normal(size=(20, 8)) * 50
    values = np.round(middles[draw.integers(20, size=4000)] + draw.normal(size=(4000, 8)))
    books = [hard_negatives.learn_codes(part, 12) for part in np.split(values, 2, axis=1)]
    index = hard_negatives.MultiIndex(books, values)
    rows = values[index.order]
    visited = list(index.visit(values[0]))
    bounds = [most for most, _, _ in visited]
    assert bounds == sorted(bounds, reverse=True)
    assert sum(len(rows[part]) for _, _, part in visited) == len(rows)
    assert all(least <= (rows[part] @ values[0]).min() and (rows[part] @ values[0]).max() <= most for most, least, part in visited)
    seen = []

    def score(part):
        seen.append(part)
        return rows[part] @ values[0], index.order[part]

    best = hard_negatives.best_in_windows(index.visit(values[0]), score, np.array([-np.inf]), np.array([np.inf]), 5)
    assert sorted(best[0][0]) == sorted(np.sort(values @ values[0])[-5:])
    assert len(seen) < len(visited) / 2
