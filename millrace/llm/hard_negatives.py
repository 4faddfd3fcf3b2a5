"""Hard negatives for contrastive training, found exactly with an inverted multi-index.

Vectors are halved, and each half has a codebook of its own.  A pair of codes
is a cell.  For a query, no row of a cell can score more than the sum of two
half scores, each the product with the code plus what the code's radius
allows.  A heap walks both sorted lists of half scores at once and so visits
cells from the most promising down, until no window can gain anything more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from millrace.llm.sampling import drawn
from millrace.operators.numbering import number_in_groups
from millrace.session import ensure_checkpoint_dir

#: Rows of a block of data, of a block of queries, and of a cell if all were alike.
DATA_BLOCK, QUERY_BLOCK, CELL = 16_384, 4_096, 200
#: Most codes of a codebook, and about how many rows the codebooks are learnt from.
MOST_CODES, SAMPLE = 256, 20_000


def learn_codes(points: np.ndarray, codes: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``codes`` clusters at most, by Lloyd's rounds from evenly spaced rows."""
    centres = np.unique(points[np.linspace(0, len(points) - 1, codes).astype(int)], axis=0).astype(float)
    for _ in range(rounds):
        owner = nearest_code(points, centres)
        size = np.bincount(owner, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, owner, points)
        centres[size > 0] = total[size > 0] / size[size > 0, None]
    return centres


def nearest_code(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Index of the closest centre of each point."""
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


class MultiIndex:
    """One block of vectors, sorted into the cells of two half-space codebooks."""

    def __init__(self, books: list[np.ndarray], values: np.ndarray) -> None:
        self.middle = books[0].shape[1]
        codes = [nearest_code(part, book) for part, book in zip(self.halves(values), books)]
        cell = codes[0] * len(books[1]) + codes[1]
        self.order = np.argsort(cell, kind="stable")
        cells, starts = np.unique(cell[self.order], return_index=True)
        ends = np.append(starts[1:], len(cell))
        self.cells = {divmod(int(c), len(books[1])): slice(a, b) for c, a, b in zip(cells, starts, ends)}
        self.books, self.reach = books, []
        for code, part, book in zip(codes, self.halves(values), books):
            reach = np.full(len(book), -1.0)  # stays negative for codes without rows
            np.maximum.at(reach, code, np.linalg.norm(part - book[code], axis=1))
            self.reach.append(reach)

    def halves(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return values[..., : self.middle], values[..., self.middle :]

    def visit(self, query: np.ndarray) -> Iterator[tuple[float, float, slice]]:
        """Cells from the highest bound down: the most and the least that a row can score, and its rows."""
        lists = []
        for part, book, reach in zip(self.halves(query), self.books, self.reach):
            used = np.flatnonzero(reach >= 0)
            middle = book[used] @ part
            # The slack makes up for rounding, so that ties are never lost.
            spread = np.linalg.norm(part) * reach[used] * (1 + 1e-9) + 1e-6
            rank = np.argsort(-(middle + spread), kind="stable")
            lists.append((used[rank].tolist(), (middle + spread)[rank].tolist(), (middle - spread)[rank].tolist()))
        (codes_a, most_a, least_a), (codes_b, most_b, least_b) = lists
        heap = [(-most_a[0] - most_b[0], 0, 0)]
        while heap:
            bound, a, b = heapq.heappop(heap)
            rows = self.cells.get((codes_a[a], codes_b[b]))
            if rows is not None:
                yield -bound, least_a[a] + least_b[b], rows
            if b + 1 < len(codes_b):
                heapq.heappush(heap, (-most_a[a] - most_b[b + 1], a, b + 1))
            if b == 0 and a + 1 < len(codes_a):
                heapq.heappush(heap, (-most_a[a + 1] - most_b[0], a + 1, 0))


def best_in_windows(
    cells: Iterator[tuple[float, float, slice]], score, lows: np.ndarray, highs: np.ndarray, k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """The ``k`` best (scores, ids) between each low and high; ties go to the smaller id.

    ``score`` gives the scores and ids of the rows of a cell that may be taken.
    Stops at the first cell whose bound no window can use.
    """
    found = [(np.zeros(0), np.zeros(0, np.int64)) for _ in lows]
    floors = np.where(lows <= highs, lows, np.inf)
    highest = highs.max()
    for most, least, rows in cells:
        needed = floors.min()
        if most < needed:
            break
        if least > highest:
            continue
        scores, ids = score(rows)
        for w, (low, high) in enumerate(zip(floors, highs)):
            fits = (scores >= low) & (scores <= high)
            if fits.any():
                scores_w, ids_w = np.append(found[w][0], scores[fits]), np.append(found[w][1], ids[fits])
                best = np.lexsort((ids_w, -scores_w))[:k]
                found[w] = scores_w[best], ids_w[best]
                if len(best) == k:
                    floors[w] = found[w][0][-1]
    return found


def _codebooks(vectors: DataFrame) -> dict[int, list[np.ndarray]]:
    """Two codebooks for each vector size, learnt from a bounded sample; more rows get more codes."""
    counts = {r["size"]: r["n"] for r in vectors.groupBy("size").agg(F.count(F.lit(1)).alias("n")).collect()}
    sample = vectors.where(drawn("id", SAMPLE, F.lit(max(1, sum(counts.values()))))).select("size", "vector").toPandas()
    books = {}
    for size, rows in sample.groupby("size")["vector"]:
        points = np.stack(rows.to_list()).astype(float)
        codes = int(min(MOST_CODES, max(1, (counts[size] / CELL) ** 0.5)))
        books[size] = [learn_codes(part, codes) for part in np.split(points, [size // 2], axis=1)]
    return books


def _books_of(books: dict[int, list[np.ndarray]], size: int) -> list[np.ndarray]:
    """The codebooks for a size; one that the sample missed has a single code at zero."""
    return books.get(size) or [np.zeros((1, size // 2)), np.zeros((1, size - size // 2))]


def _packed(rows: DataFrame, books, block_rows: int, name: str) -> DataFrame:
    """Blocks of nearby vectors of one size as single rows, each with a ball per half that holds all its vectors.

    ``lows`` and ``highs`` hold the windows of each row's scores.
    """

    @F.pandas_udf("array<int>")
    def codes(vectors: pd.Series) -> pd.Series:
        found = []
        for vector in vectors:
            halves = np.split(vector.astype(float)[None], [len(vector) // 2], axis=1)
            found.append([int(nearest_code(h, b)[0]) for h, b in zip(halves, _books_of(books.value, len(vector)))])
        return pd.Series(found, dtype=object)

    rows = number_in_groups(rows.withColumn("codes", codes.asNondeterministic()("vector")), "size", ["codes", "id"])
    rows = rows.withColumn(name, F.floor(F.col("position") / block_rows))

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        values = np.stack(block["vector"].to_list()).astype(float)
        lows, highs = (np.stack(block[c].to_list()).astype(float) for c in ("lows", "highs"))
        ball = []
        for part in np.split(values, [values.shape[1] // 2], axis=1):
            centre = part.mean(axis=0)
            ball.append([*centre, np.linalg.norm(part - centre, axis=1).max()])
        whole = [block["id"].to_numpy(np.int64), block["label"].to_numpy(np.int64), values, lows, highs]
        head = [block["size"].iloc[0], block[name].iloc[0], ball, int((lows <= highs).sum()), lows.min()]
        return pd.DataFrame([[*head, *(x.tobytes() for x in whole)]])

    columns = {"size": "int", name: "long", "ball": "array<array<double>>", "windows": "long", "lowest": "double"}
    columns |= {part: "binary" for part in ("ids", "labels", "values", "lows", "highs")}
    schema = ", ".join(f"{c if c in ('size', name) else f'{name}_{c}'} {t}" for c, t in columns.items())
    packed = rows.select("size", name, "id", "label", "vector", "lows", "highs").groupBy("size", name)
    return packed.applyInPandas(pack, schema).checkpoint()


@F.pandas_udf(DoubleType())
def _most_between(queries: pd.Series, data: pd.Series) -> pd.Series:
    """The highest product that vectors of two blocks can have, from the balls that hold them."""
    found = []
    for pair in zip(queries, data):
        total = 0.0
        for q, d in zip(*pair):
            spread = np.linalg.norm(q[:-1]) * d[-1] + np.linalg.norm(d[:-1]) * q[-1] + q[-1] * d[-1]
            total += float(q[:-1] @ d[:-1]) + spread * (1 + 1e-9) + 1e-6
        found.append(total)
    return pd.Series(found, dtype=float)


def _search(data: DataFrame, asked: DataFrame, books, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows in each window of each query: (query_id, window, rank, id, score).

    Every block of queries first looks into its most promising block of data.
    Scores found there rule out the blocks that cannot reach them.
    """
    turns = Window.partitionBy("size", "query").orderBy(F.desc("most"), "data")
    pairs = (
        asked.select("size", "query", "query_ball", "query_windows", "query_lowest")
        .join(data.select("size", "data", "data_ball"), "size")
        .withColumn("most", _most_between.asNondeterministic()("query_ball", "data_ball"))
        .drop("query_ball", "data_ball")
        .withColumn("turn", F.row_number().over(turns))
        .checkpoint()
    )

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, labels = np.frombuffer(row.data_ids, np.int64), np.frombuffer(row.data_labels, np.int64)
                values = np.frombuffer(row.data_values).reshape(len(ids), -1)
                index = MultiIndex(_books_of(books.value, row.size), values)
                ids, labels, values = ids[index.order], labels[index.order], values[index.order]
                owns = np.frombuffer(row.query_ids, np.int64)
                queries, lows, highs = (
                    np.frombuffer(x).reshape(len(owns), -1) for x in (row.query_values, row.query_lows, row.query_highs)
                )
                out = []
                for query, own, label, low, high in zip(queries, owns, np.frombuffer(row.query_labels, np.int64), lows, highs):

                    def score(rows: slice, query=query, own=own, label=label) -> tuple[np.ndarray, np.ndarray]:
                        taken = ((labels[rows] == label) == same_label) & (ids[rows] != own)
                        return values[rows][taken] @ query, ids[rows][taken]

                    best = best_in_windows(index.visit(query), score, np.maximum(low, row.floor), high, k)
                    out += [(row.query, own, w, i, s) for w, found in enumerate(best) for s, i in zip(*found)]
                yield pd.DataFrame(out, columns=["query", "query_id", "window", "id", "score"]).astype("int64")

    def look(chosen: DataFrame) -> DataFrame:
        # A pair of blocks is a lot of work for its few bytes, so it counts as a task; past some thousands they share tasks.
        tasks = min(max(1, chosen.count()), 10_000)
        work = chosen.select("size", "query", "data", "floor").join(data, ["size", "data"]).join(asked, ["size", "query"])
        schema = "query long, query_id long, window long, id long, score long"
        return work.repartition(tasks).mapInPandas(find, schema).checkpoint()

    nearest = look(pairs.where("turn = 1").withColumn("floor", F.col("query_lowest")))
    filled = nearest.groupBy("query", "query_id", "window").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("worst"))
    floors = filled.where(F.col("n") >= k).groupBy("query").agg(F.count(F.lit(1)).alias("full"), F.min("worst").alias("worst"))
    # Once all windows of a block are full, rows below the worst score in them are of no use to any.
    floor = F.when(F.col("full") >= F.col("query_windows"), F.col("worst").cast("double")).otherwise(F.col("query_lowest"))
    rest = pairs.where("turn > 1").join(floors, "query", "left").withColumn("floor", floor)
    found = nearest.unionByName(look(rest.where(F.col("most") >= F.col("floor"))))
    best = Window.partitionBy("query_id", "window").orderBy(F.desc("score"), "id")
    return found.drop("query").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _percent(score: Column, percent: int) -> Column:
    """``percent`` hundredths of a whole score, rounded down exactly."""
    scaled = score * percent
    return ((scaled - F.pmod(scaled, F.lit(100))) / 100).cast("double")


def mine(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score a little less.

    Both frames have ``id`` (a long), ``label`` (a whole number) and ``vector``
    (an array of whole numbers whose products stay below 2**53, so that scores
    are exact).  A row's score is its inner product with the anchor; ties go to
    the smaller id.  The positives are the anchor's best ``positives`` other
    rows of its label.  A negative has another label and scores from ``low`` to
    ``high`` per cent of the positive; a positive below zero has none.

    Rows with a null id, label, vector or component take no part; only vectors
    of equal size are compared, and repeated rows count once.  Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    anything = {"lows": F.array(F.lit(float("-inf"))), "highs": F.array(F.lit(float("inf")))}

    def usable(frame: DataFrame) -> DataFrame:
        whole = F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
        rows = frame.where(whole).select("id", F.col("label").cast("long"), "vector", F.size("vector").alias("size"))
        return rows.dropDuplicates().withColumns(anything).checkpoint()

    rows, queries = usable(vectors), usable(anchors)
    books = vectors.sparkSession.sparkContext.broadcast(_codebooks(rows))
    data = _packed(rows, books, DATA_BLOCK, "data")
    near = _search(data, _packed(queries, books, QUERY_BLOCK, "query"), books, True, positives)
    near = near.select("query_id", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    near = near.checkpoint()
    windows = near.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("window", "positive_score"))).alias("found"))
    missing = F.lit(positives) - F.size("found")
    lows = F.concat(F.transform("found", lambda x: -_percent(-x.positive_score, low)), F.array_repeat(F.lit(float("inf")), missing))
    highs = F.concat(F.transform("found", lambda x: _percent(x.positive_score, high)), F.array_repeat(F.lit(float("-inf")), missing))
    windows = windows.select(F.col("query_id").alias("id"), lows.alias("lows"), highs.alias("highs"))
    asked = _packed(queries.drop("lows", "highs").join(windows, "id"), books, QUERY_BLOCK, "query")
    found = _search(data, asked, books, False, negatives).join(near, ["query_id", "window"])
    return found.select(
        F.col("query_id").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
