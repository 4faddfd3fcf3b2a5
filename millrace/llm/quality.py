"""Text quality scores from an additive model with pairwise interactions.

A document is described by a few numbers about its characters and words.  Each
number is cut into bins, and boosting fits shallow trees to one feature after
the other in a cycle, then to pairs of features.  As every tree sees only one
feature or one pair, their sum is a lookup table per feature and per pair: a
score is the sum of the table cells that a document falls into.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.sampling import drawn
from millrace.llm.words import hash_words, text_buffer, word_bounds

FEATURES = [
    "log_words", "word_length", "longest_word", "letters", "upper", "digits", "punctuation",
    "inner_symbols", "brackets", "non_ascii", "lines", "sentence_ends", "distinct_words",
    "top_word", "repeated_next", "short_words", "capital_words", "symbol_ends",
]


def _byte_set(chars: str) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[[ord(c) for c in chars]] = 1
    return table


_UPPER = _byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LOWER = _byte_set("abcdefghijklmnopqrstuvwxyz")
_DIGIT = _byte_set("0123456789")
_COMMON = _byte_set(".,;:'\"?-")
_SYMBOL = _byte_set("!#$%&*+/=@^_|~")
_BRACKET = _byte_set("<>{}[]()\\")
_HIGH = (np.arange(256) >= 0xC0).astype(np.int64)
_LINE = _byte_set("\n")
_END = _byte_set(".?")
_CLASSES = [_UPPER, _LOWER, _DIGIT, _COMMON, _SYMBOL, _BRACKET, _HIGH, _LINE, _END]


def describe(column: pa.Array) -> np.ndarray:
    """The ``FEATURES`` of each text of an Arrow column; null and empty texts give zeros."""
    data, offsets = text_buffer(column)
    out = np.zeros((len(column), len(FEATURES)))
    for row in range(len(column)):
        part = data[offsets[row] : offsets[row + 1]]
        if len(part):
            out[row] = _describe_one(part)
    return out


def _describe_one(data: np.ndarray) -> np.ndarray:
    counts = np.bincount(data, minlength=256)
    upper, lower, digit, common, symbol, bracket, high, line, end = (c @ counts for c in _CLASSES)
    starts, ends, _ = word_bounds(data, np.array([0, len(data)]))
    n = len(starts)
    if not n:
        return np.zeros(len(FEATURES))
    lengths, hashes = ends - starts, np.sort(hash_words(data, starts))
    runs = np.diff(np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1], True]))
    chars = max(upper + lower + digit + common + symbol + bracket + high, 1)  # none in a text of backticks
    first, last = data[starts], data[ends - 1]
    repeated = np.count_nonzero((first[1:] == first[:-1]) & (lengths[1:] == lengths[:-1]))
    return np.array([
        np.log1p(n), lengths.mean(), min(lengths.max(), 1000), (upper + lower + high) / chars,
        upper / chars, digit / chars, common / chars, symbol / chars, bracket / chars,
        high / chars, line / n, end / n, len(runs) / n ** 0.8, runs.max() / n, repeated / n,
        np.mean(lengths <= 2), np.mean(_UPPER[first]), np.mean(_SYMBOL[last]),
    ])


@dataclass(frozen=True)
class QualityModel:
    """Bin edges per feature, and additive lookup tables per feature and per pair."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    bias: float
    single: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``features``."""
        total = np.full(len(features), self.bias)
        for f, table in enumerate(self.single):
            total += table[np.searchsorted(self.edges[f], features[:, f], side="right")]
        for (a, b), table in self.pairs.items():
            total += table[_cell(self.coarse, features, a), _cell(self.coarse, features, b)]
        return 1 / (1 + np.exp(-total))


def _cell(edges: list[np.ndarray], features: np.ndarray, f: int) -> np.ndarray:
    return np.searchsorted(edges[f], features[:, f], side="right")


def _quantile_edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _tree_step(gradient: np.ndarray, hessian: np.ndarray, smoothing: float) -> np.ndarray:
    """A tree of at most three leaves over ordered bins, as one value per bin."""

    def gain(g, h):
        return g * g / (h + smoothing)

    cuts = [0, len(gradient)]
    for _ in range(2):
        best = (1e-9, None)
        for lo, hi in zip(cuts, cuts[1:]):
            if hi - lo < 2:
                continue
            g, h = np.cumsum(gradient[lo:hi]), np.cumsum(hessian[lo:hi])
            left, right = gain(g[:-1], h[:-1]), gain(g[-1] - g[:-1], h[-1] - h[:-1])
            found = left + right - gain(g[-1], h[-1])
            at = int(found.argmax())
            best = max(best, (float(found[at]), lo + at + 1), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    step = np.zeros(len(gradient))
    for lo, hi in zip(cuts, cuts[1:]):
        step[lo:hi] = gradient[lo:hi].sum() / (hessian[lo:hi].sum() + smoothing)
    return step


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    bins: int = 64,
    pair_bins: int = 8,
    cycles: int = 150,
    max_pairs: int = 10,
    rate: float = 0.1,
    smoothing: float = 5.0,
) -> QualityModel:
    """Boost feature tables in cycles, then the pairs that explain most of what is left."""
    n, width = features.shape
    edges = [_quantile_edges(features[:, f], bins) for f in range(width)] if n else [np.zeros(0)] * width
    coarse = [_quantile_edges(features[:, f], pair_bins) for f in range(width)] if n else edges
    mean = (labels.sum() + 1) / (n + 2)
    bias = float(np.log(mean / (1 - mean)))
    total = np.full(n, bias)
    cells = [_cell(edges, features, f) for f in range(width)]
    single = [np.zeros(len(e) + 1) for e in edges]

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(cycles if n else 0):
        for f, cell in enumerate(cells):
            g, h = (np.bincount(cell, x, len(single[f])) for x in slopes())
            step = rate * _tree_step(g, h, smoothing)
            single[f] += step
            total += step[cell]

    shapes = [len(e) + 1 for e in coarse]
    rough = [_cell(coarse, features, f) for f in range(width)]

    def pair_step(a: int, b: int) -> tuple[float, np.ndarray, np.ndarray]:
        """Gain, and a value for each cell of the pair's grid."""
        cell = rough[a] * shapes[b] + rough[b]
        g, h = (np.bincount(cell, x, shapes[a] * shapes[b]) for x in slopes())
        return float((g * g / (h + smoothing)).sum()), g / (h + smoothing), cell

    ranked = sorted(combinations(range(width), 2), key=lambda p: -pair_step(*p)[0]) if n else []
    pairs = {p: np.zeros((shapes[p[0]], shapes[p[1]])) for p in ranked[:max_pairs]}
    for _ in range(cycles // 3):
        for (a, b), table in pairs.items():
            _, step, cell = pair_step(a, b)
            table += rate * step.reshape(table.shape)
            total += rate * step[cell]
    return QualityModel(edges, coarse, bias, single, pairs)


def train(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_documents: int = 30_000,
) -> QualityModel:
    """Fit on about ``max_documents`` labelled texts at most, drawn by a hash of the id.

    Texts are described where they are; only a row of numbers for each drawn
    document reaches the driver.  Null labels take no part; without labelled
    documents every text scores 0.5.
    """
    rows = labelled.where(F.col(label_col).isNotNull())
    rows = rows.where(drawn(id_col, max_documents, F.lit(max(1, rows.count())))).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"), F.col(text_col).alias("text")
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(list(describe(batch.column("text"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], found], ["id", "label", "features"])

    id_type = rows.schema["id"].dataType.simpleString()
    seen = rows.mapInArrow(features, f"id {id_type}, label double, features array<double>").toPandas()
    seen = seen.sort_values("id", kind="stable")
    table = np.stack(seen["features"].to_list()) if len(seen) else np.zeros((0, len(FEATURES)))
    return fit(table, seen["label"].to_numpy())


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id_col`` and ``score`` (0 to 1) for every row; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.score(describe(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], [id_col, "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scored, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double")
