"""Toxicity scores from character n-grams, scaled by naive Bayes log-count ratios.

A text is the set of its character n-grams, hashed into a fixed number of
buckets.  Each bucket is worth the logarithm of how much more often toxic
texts hold it than clean ones.  Buckets without a clear difference are left
out, and a logistic regression over the others, so scaled, gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.sampling import drawn
from millrace.session import ensure_checkpoint_dir

SHORTEST, LONGEST = 3, 6
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
#: Characters hashed at once, so that memory does not follow the length of a text.
SLICE = 1 << 20


def letters_of(text_col: str) -> Column:
    """The text in lower case with one space for everything between letters, and one at both ends."""
    words = F.regexp_replace(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"[^\p{L}\p{M}]+", " ")
    return F.concat(F.lit(" "), F.trim(words), F.lit(" "))


def find_buckets(letters: str, among: np.ndarray | None = None) -> np.ndarray:
    """The distinct buckets of all n-grams of a text, in ascending order, or those that ``among`` marks."""
    found = [np.zeros(0, np.uint32)]
    for first in range(0, len(letters), SLICE):
        part = letters[first : first + SLICE + LONGEST - 1]
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32) * np.uint32(0x9E3779B1)
        hashes = codes
        for size in range(2, min(LONGEST, len(codes)) + 1):
            hashes = hashes[:-1] * np.uint32(0x85EBCA6B)
            hashes ^= hashes >> np.uint32(15)
            hashes += codes[size - 1 :]
            if size >= SHORTEST:
                buckets = (hashes * np.uint32(0xC2B2AE35)) >> np.uint32(32 - BUCKET_BITS)
                found.append(buckets if among is None else buckets[among[buckets]])
        found = [np.unique(np.concatenate(found))]
    return found[0]


@dataclass(frozen=True)
class ToxicityModel:
    """A weight per bucket, zero where a bucket says nothing, and the score of a text without any."""

    weights: np.ndarray
    bias: float

    def score(self, letters: str, telling: np.ndarray) -> float:
        """Probability that a text is toxic; ``telling`` marks the weights that are not zero."""
        total = self.bias + float(self.weights[find_buckets(letters, telling)].sum())
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def log_count_ratios(toxic: np.ndarray, clean: np.ndarray, n_toxic: float, n_clean: float, significance: float) -> np.ndarray:
    """Log ratio of each bucket's share of toxic and of clean texts, zero if within ``significance`` errors of it."""
    ratio = np.log((toxic + 1) / (n_toxic + 2)) - np.log((clean + 1) / (n_clean + 2))
    error = np.sqrt(1 / (toxic + 1) + 1 / (clean + 1))
    return np.where(np.abs(ratio) > significance * error, ratio, 0.0)


def fit(
    texts: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, ratios: np.ndarray, steps: int = 120, penalty: float = 1.0
) -> ToxicityModel:
    """Logistic regression on buckets scaled by ``ratios``; ``weights`` say how many texts each one stands for.

    Adaptive gradient steps over all texts; ``penalty`` is the weight of the
    squared coefficients.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    buckets = np.concatenate(texts) if len(texts) else np.zeros(0, np.int32)
    used, columns = np.unique(buckets, return_inverse=True)
    columns, row = columns.astype(np.int32), np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    scale = ratios[used]
    toxic = float(weights @ labels)
    bias = float(np.log((toxic + 1) / (weights.sum() - toxic + 1)))
    coefficients, squares, bias_squares = np.zeros(len(used)), np.full(len(used), 1e-9), 1e-9
    for _ in range(steps if len(used) else 0):
        total = np.bincount(row, (scale * coefficients)[columns], len(texts)) + bias
        wrong = weights * (1 / (1 + np.exp(-np.clip(total, -500, 500))) - labels)
        slope = scale * np.bincount(columns, wrong[row], len(used)) + penalty * coefficients
        squares += slope**2
        coefficients -= 0.1 * slope / np.sqrt(squares)
        bias_squares += wrong.sum() ** 2
        bias -= 0.1 * wrong.sum() / np.sqrt(bias_squares)
    table = np.zeros(BUCKETS)
    table[used] = scale * coefficients
    return ToxicityModel(table, bias)


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_documents: int = 5_000,
    significance: float = 3.5,
) -> ToxicityModel:
    """Learn from the texts that ``labels`` (id, label) calls 1 (toxic) or 0; other labels take no part.

    About ``max_documents`` of each label at most are used, drawn by a hash of
    the id, each with its whole text; they are weighted so that the scores
    still follow the shares of the whole table.  Texts are turned into buckets
    where they are, and the driver gets only the telling buckets of the drawn
    documents.  An id with several labels is toxic if one of them says so.
    Without labelled documents every text scores 0.5.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    labels = labels.groupBy("id").agg(F.max("label").alias("label")).checkpoint()
    found = {0: 1, 1: 1} | {r["label"]: r["n"] for r in labels.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    of_label = F.when(F.col("label") == 1, F.lit(found[1])).otherwise(F.lit(found[0]))
    # The drawn labels are few whatever the tables hold, so texts stay where they are until they are chosen.
    chosen = F.broadcast(labels.where(drawn("id", max_documents, of_label)))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")
    sample = texts.select("id", "label", letters_of("text").alias("letters")).repartition("id").checkpoint()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for label, letters in zip(batch["label"].to_pylist(), batch["letters"]):
                holding[label, find_buckets(letters.as_py())] += 1
        some = np.flatnonzero(holding.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (some, *holding[:, some])], ["bucket", "clean", "toxic"])

    counts = (
        sample.select("label", "letters")
        .mapInArrow(count, "bucket long, clean long, toxic long")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .toArrow()
    )
    clean, toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    clean[counts["bucket"].to_numpy()] = counts["clean"].to_numpy()
    toxic[counts["bucket"].to_numpy()] = counts["toxic"].to_numpy()
    drawn_of = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    ratios = log_count_ratios(toxic, clean, drawn_of.get(1, 0), drawn_of.get(0, 0), significance)
    telling = docs.sparkSession.sparkContext.broadcast(ratios != 0)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_buckets(letters.as_py(), telling.value).astype(np.int32) for letters in batch["letters"]]
            kept = pa.array(found, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], kept], ["id", "label", "buckets"])

    id_type = sample.schema["id"].dataType.simpleString()
    texts = sample.mapInArrow(describe, f"id {id_type}, label int, buckets array<int>").toArrow().sort_by("id")
    labels = texts["label"].to_numpy().astype(float)
    share = {label: found[label] / n for label, n in drawn_of.items()}
    weights = np.array([share[int(label)] for label in labels])
    weights *= len(weights) / max(weights.sum(), 1)
    return fit([b.values.to_numpy() for b in texts["buckets"]], labels, weights, ratios)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id_col`` and ``score`` (0 to 1, higher: more likely toxic) for every row.

    Whole texts are read, whatever their length.  Null texts and texts without
    any letter get the score of an empty text.  Repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        telling = shared.value.weights != 0
        for batch in batches:
            found = [shared.value.score(letters.as_py(), telling) for letters in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], [id_col, "score"])

    rows = docs.select(F.col(id_col).alias("id"), letters_of(text_col).alias("letters"))
    return rows.mapInArrow(scored, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double")
