"""Exact search for the largest inner products with pairs of cover trees.

Queries and data are both indexed by trees whose nodes know a centre and the
radius that covers their points.  For two nodes, no pair of points can have a
larger inner product than ``cq.cr + |cq| rr + |cr| rq + rq rr``.  A pair of
nodes is skipped when this is below the k-th best score of every query in the
node.

A common tree deals nearby vectors to the same block.  Every block of queries
first searches its most promising block of data; the k-th scores found there
rule out most other blocks, and go along to those that remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.sampling import drawn
from millrace.operators.numbering import number_in_groups
from millrace.session import ensure_checkpoint_dir

LEAF, CHILDREN = 128, 16
QUERY_BLOCK, DATA_BLOCK = 4096, 8192
#: About how many vectors the common tree is built from.  Results do not depend on it.
SAMPLE = 20_000


@dataclass
class Node:
    """A part of a point set: ``rows`` are all its points, covered by ``radius`` around ``centre``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    norm: float
    children: list[Node] = field(default_factory=list)


def build_tree(
    points: np.ndarray, rows: np.ndarray | None = None, centre: int | None = None, leaf: int = LEAF
) -> Node:
    """Cover tree of ``points``: centres of children are at least their covering radius apart.

    Each next centre is the point farthest from those chosen, until half the
    parent's radius covers all points or a node has ``CHILDREN`` children.
    """
    rows = np.arange(len(points)) if rows is None else rows
    middle = points[rows[0] if centre is None else centre]
    away = np.linalg.norm(points[rows] - middle, axis=1)
    node = Node(rows, middle, float(away.max()), float(np.linalg.norm(middle)))
    if len(rows) <= leaf or node.radius == 0:
        return node
    nearest, owner, centres = away, np.zeros(len(rows), np.int64), [rows[int(away.argmin())]]
    while len(centres) < CHILDREN and nearest.max() > node.radius / 2:
        centres.append(rows[int(nearest.argmax())])
        distance = np.linalg.norm(points[rows] - points[centres[-1]], axis=1)
        closer = distance < nearest
        owner[closer], nearest = len(centres) - 1, np.minimum(distance, nearest)
    if len(centres) == 1:
        return node
    for i, chosen in enumerate(centres):
        part = rows[owner == i]
        if len(part):
            node.children.append(build_tree(points, part, chosen, leaf))
    return node


class Search:
    """The k best scores of each query so far, improved by walking two trees together.

    ``floors`` are scores that a row must reach to be of use to each query.
    """

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, k: int, floors: np.ndarray | None = None) -> None:
        self.queries, self.query_ids, self.k = queries, query_ids, k
        self.scores = np.full((len(queries), k), -np.inf)
        if floors is not None:
            self.scores[:] = floors[:, None] - 0.5  # scores are whole, so ties still get in
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.tree = build_tree(queries)

    def add(self, points: np.ndarray, ids: np.ndarray) -> None:
        """Take in another block of data."""
        self.points, self.point_ids = points, ids
        self._visit(self.tree, build_tree(points))

    def found(self) -> pd.DataFrame:
        """The rows found for each query: ``query_id``, ``id`` and ``score``."""
        hit = (self.ids < np.iinfo(np.int64).max) & (self.scores > -np.inf)
        scores = self.scores[hit].astype(np.int64)
        return pd.DataFrame({"query_id": np.repeat(self.query_ids, hit.sum(axis=1)), "id": self.ids[hit], "score": scores})

    def _bound(self, q: Node, r: Node) -> float:
        spread = q.norm * r.radius + r.norm * q.radius + q.radius * r.radius
        # The factor makes up for rounding, so that ties are never pruned.
        return float(q.centre @ r.centre) + spread * (1 + 1e-9) + 1e-6

    def _visit(self, q: Node, r: Node) -> None:
        if self._bound(q, r) < self.scores[q.rows, -1].min():
            return
        if q.children and (not r.children or q.radius > r.radius):
            for child in q.children:
                self._visit(child, r)
        elif r.children:
            for child in sorted(r.children, key=lambda c: -self._bound(q, c)):
                self._visit(q, child)
        else:
            self._compare(q.rows, r.rows)

    def _compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        found = self.queries[queries] @ self.points[rows].T
        ids = np.broadcast_to(self.point_ids[rows], found.shape)
        found[ids == self.query_ids[queries][:, None]] = -np.inf
        scores = np.concatenate([self.scores[queries], found], axis=1)
        ids = np.concatenate([self.ids[queries], ids], axis=1)
        best = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.scores[queries] = np.take_along_axis(scores, best, 1)
        self.ids[queries] = np.take_along_axis(ids, best, 1)


def _leaves(node: Node) -> Iterator[Node]:
    if not node.children:
        yield node
    for child in node.children:
        yield from _leaves(child)


def _common_cells(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Centres of the leaves of a common tree for each vector size, so many that blocks hold several leaves.

    Leaves that are close in the tree are close in the list.
    """
    count = max(1, vectors.count())
    sample = vectors.where(drawn("id", SAMPLE, F.lit(count))).select("size", "vector").toPandas()
    leaf = max(1, min(SAMPLE, count) * DATA_BLOCK // (4 * count))
    cells = {}
    for size, rows in sample.groupby("size")["vector"]:
        tree = build_tree(np.stack(rows.to_list()).astype(float), leaf=leaf)
        cells[size] = np.stack([node.centre for node in _leaves(tree)])
    return cells


def _packed(vectors: DataFrame, cells, rows_per_block: int, name: str) -> DataFrame:
    """Blocks of nearby vectors of one size as single rows, each with a ball that holds all its vectors."""

    @F.pandas_udf("int")
    def cell(vectors: pd.Series) -> pd.Series:
        found = []
        for vector in vectors:
            centres = cells.value.get(len(vector))  # a size that the sample missed has one cell
            found.append(0 if centres is None else int(((centres - vector) ** 2).sum(axis=1).argmin()))
        return pd.Series(found, dtype="int32")

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        values = np.stack(block["vector"].to_list()).astype(np.float64)
        centre = values.mean(axis=0)
        radius = np.linalg.norm(values - centre, axis=1).max()
        head = [block["size"].iloc[0], block[name].iloc[0], len(block), centre, np.linalg.norm(centre), radius]
        return pd.DataFrame([[*head, block["id"].to_numpy(np.int64).tobytes(), values.tobytes()]])

    dealt = number_in_groups(vectors.withColumn("cell", cell.asNondeterministic()("vector")), "size", ["cell", "id"])
    dealt = dealt.select("size", F.floor(F.col("position") / rows_per_block).alias(name), "id", "vector")
    columns = {"rows": "long", "centre": "array<double>", "norm": "double", "radius": "double", "ids": "binary", "values": "binary"}
    schema = f"size int, {name} long, " + ", ".join(f"{name}_{column} {kind}" for column, kind in columns.items())
    return dealt.groupBy("size", name).applyInPandas(pack, schema).checkpoint()


def _meetings(asked: DataFrame, data: DataFrame) -> DataFrame:
    """Each block of queries with each block of data of its size, and the highest score (``most``) they allow.

    ``turn`` numbers the blocks of data from the most promising one.  Only the balls are paired here, no vectors.
    """
    balls = [
        blocks.select("size", name, *(f"{name}_{part}" for part in ("centre", "norm", "radius")))
        for blocks, name in ((asked, "query"), (data, "data"))
    ]
    products = F.zip_with("query_centre", "data_centre", lambda a, b: a * b)
    spread = (
        F.col("query_norm") * F.col("data_radius")
        + F.col("data_norm") * F.col("query_radius")
        + F.col("query_radius") * F.col("data_radius")
    )
    # The factor makes up for rounding, so that ties are never ruled out.
    most = F.aggregate(products, F.lit(0.0), lambda total, x: total + x) + spread * (1 + 1e-9) + 1e-3
    turns = Window.partitionBy("size", "query").orderBy(F.desc("most"), "data")
    pairs = balls[0].join(balls[1], "size").select("size", "query", "data", most.alias("most"))
    return pairs.withColumn("turn", F.row_number().over(turns)).checkpoint()


def remaining(meetings: DataFrame, asked: DataFrame, floors: DataFrame) -> DataFrame:
    """The meetings after the first that may still improve the result of a query.

    ``floors`` has the k-th score (``worst``) of each query that has found k rows.
    """
    blocks = floors.groupBy("size", "query").agg(
        F.count(F.lit(1)).alias("full"),
        F.min("worst").alias("worst"),
        F.collect_list(F.struct("query_id", "worst")).alias("floors"),
    )
    rest = meetings.where("turn > 1").join(blocks, ["size", "query"], "left")
    rest = rest.join(asked.select("size", "query", "query_rows"), ["size", "query"])
    useless = (F.col("full") == F.col("query_rows")) & (F.col("most") < F.col("worst"))
    return rest.where(~F.coalesce(useless, F.lit(False))).select(
        "size", "query", "data", F.col("floors.query_id").alias("full_ids"), F.col("floors.worst").alias("full_scores")
    )


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Both frames have ``id`` (a long) and ``vector`` (an array of whole numbers
    whose products stay below 2**53, so that scores are exact).  Null vectors
    and vectors with null components take no part; only vectors of equal size
    are compared, and repeated rows count once.  A query never finds its own
    id; ties go to the smaller id.  Returns ``query_id``, ``rank`` (from 1),
    ``id`` and ``score``.
    """
    ensure_checkpoint_dir(vectors.sparkSession)

    def usable(frame: DataFrame) -> DataFrame:
        whole = F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
        return frame.where(whole).select("id", "vector", F.size("vector").alias("size")).dropDuplicates().checkpoint()

    rows = usable(vectors)
    cells = vectors.sparkSession.sparkContext.broadcast(_common_cells(rows))
    data = _packed(rows, cells, DATA_BLOCK, "data")
    asked = _packed(usable(queries), cells, QUERY_BLOCK, "query")
    meetings = _meetings(asked, data)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, points = np.frombuffer(row.query_ids, np.int64), np.frombuffer(row.data_ids, np.int64)
                floors = np.full(len(ids), -np.inf)
                if row.full_ids is not None:
                    known = dict(zip(row.full_ids, row.full_scores))
                    floors = np.array([known.get(i, -np.inf) for i in ids])
                run = Search(np.frombuffer(row.query_values).reshape(len(ids), -1), ids, k, floors)
                run.add(np.frombuffer(row.data_values).reshape(len(points), -1), points)
                yield run.found().assign(size=row.size, query=row.query)

    def look(chosen: DataFrame) -> DataFrame:
        # A pair of blocks is a lot of work for its few bytes, so it counts as a task; past some thousands they share tasks.
        tasks = min(max(1, chosen.count()), 10_000)
        work = chosen.join(data.select("size", "data", "data_ids", "data_values"), ["size", "data"])
        work = work.join(asked.select("size", "query", "query_ids", "query_values"), ["size", "query"])
        return work.repartition(tasks).mapInPandas(find, "query_id long, id long, score long, size int, query long").checkpoint()

    unknown = [F.lit(None).cast("array<long>").alias(c) for c in ("full_ids", "full_scores")]
    first = look(meetings.where("turn = 1").select("size", "query", "data", *unknown))
    floors = first.groupBy("size", "query", "query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("worst"))
    rest = remaining(meetings, asked, floors.where(F.col("n") >= k)).checkpoint()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = first.unionByName(look(rest)).withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
