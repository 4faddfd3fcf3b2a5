"""Language identification by known words, backing off to character n-grams.

A model holds, per language, smoothed log frequencies of whole words and of
character n-grams.  A known word is scored by its own frequencies.  An unseen
word falls back to its longest n-grams that the model knows: five letters,
then four, down to single letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.sampling import drawn
from millrace.operators.relational import top_k_per_group
from millrace.session import ensure_checkpoint_dir

LETTERS = regex.compile(r"\p{L}+")
UNDETERMINED = "und"
LONGEST_GRAM = 5
#: Unseen words whose scores a task remembers before it starts afresh.
REMEMBERED = 100_000


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies: a row of ``word_scores`` and ``gram_scores`` per item, a column per language."""

    languages: list[str]
    words: list[str]
    word_scores: np.ndarray
    grams: dict[str, int]
    gram_scores: np.ndarray

    def score_unseen(self, word: str) -> np.ndarray:
        """Mean score of the word's longest known n-grams; zeros if none is known."""
        marked = f"<{word}>"
        for n in range(min(LONGEST_GRAM, len(marked)), 0, -1):
            pieces = (marked[i : i + n] for i in range(len(marked) - n + 1))
            known = [self.grams[g] for g in pieces if g in self.grams]
            if known:
                return self.gram_scores[known].mean(axis=0)
        return np.zeros(len(self.languages))


class _WordScores(dict):
    """Row of each word in a growing score matrix; unseen words are scored once."""

    def __init__(self, model: LanguageModel) -> None:
        super().__init__((w, i) for i, w in enumerate(model.words))
        self.model, self.known = model, len(model.words)
        self.matrix = np.zeros((self.known + REMEMBERED, len(model.languages)))
        self.matrix[: self.known] = model.word_scores

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.matrix):
            self.matrix = np.concatenate([self.matrix, np.zeros_like(self.matrix[:REMEMBERED])])
        self.matrix[row] = self.model.score_unseen(word)
        self[word] = row
        return row

    def forget(self) -> None:
        """Drop the unseen words once they exceed their bound."""
        if len(self) > self.known + REMEMBERED:
            for word in list(self)[self.known :]:
                del self[word]
            self.matrix = self.matrix[: self.known + REMEMBERED].copy()


def _frequencies(counts: DataFrame, most: int, languages: list[str]) -> tuple[list[str], np.ndarray]:
    """The ``most`` frequent items of each language in (item, lang, n), and all their smoothed log frequencies."""
    counts = counts.checkpoint()
    frequent = top_k_per_group(counts, ["lang"], [F.desc("n"), F.asc("item")], most, spread=F.col("item")).select("item").distinct()
    by_language = F.map_from_entries(F.collect_list(F.struct("lang", "n")))
    row = [F.coalesce(F.element_at("by_lang", F.lit(lang)), F.lit(0)).cast("float") for lang in languages]
    top = (
        counts.join(frequent, "item", "left_semi")
        .groupBy("item")
        .agg(by_language.alias("by_lang"))
        .select("item", F.array(*row).alias("n"))
        .toArrow()
        .sort_by("item")
    )
    if not top.num_rows:
        return [], np.zeros((0, len(languages)), np.float32)
    table = top["n"].combine_chunks().flatten().to_numpy().reshape(top.num_rows, -1) + np.float32(0.1)
    return top["item"].to_pylist(), np.log(table / table.sum(axis=0, dtype=float)).astype(np.float32)


def train(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    max_documents: int = 20_000,
    max_words: int = 20_000,
    max_grams: int = 5_000,
) -> LanguageModel:
    """Learn from documents whose text and language are not null.

    About ``max_documents`` of each language at most are used, drawn by a hash
    of the id, each with its whole text, so that a rare language is learnt
    however many documents the others have.  Of each language the ``max_words``
    most frequent words and, of each length, the ``max_grams`` most frequent
    n-grams are kept, which bounds the model.  Without such documents the model knows no language.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    )
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("documents"))
    letters = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))
    words = (
        # One row per language, as many as the model has columns; texts stay where they are.
        rows.join(F.broadcast(sizes), "lang")
        .where(drawn("id", max_documents, F.col("documents")))
        .select("lang", F.explode(letters).alias("item"))
        .groupBy("item", "lang")
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    marked = F.concat(F.lit("<"), "item", F.lit(">"))
    if not languages:
        return LanguageModel([], [], np.zeros((0, 0)), {}, np.zeros((0, 0)))
    grams, scores = [], []
    for size in range(1, LONGEST_GRAM + 1):
        starts = F.sequence(F.lit(1), F.length(marked) - size + 1)
        pieces = F.transform(starts, lambda i, n=size: F.substring(marked, i, F.lit(n)))
        counts = (
            words.where(F.length(marked) >= size)
            .select("lang", "n", F.explode(pieces).alias("item"))
            .groupBy("item", "lang")
            .agg(F.sum("n").alias("n"))
        )
        items, table = _frequencies(counts, max_grams, languages)
        grams += items
        scores.append(table)
    rows = {gram: row for row, gram in enumerate(grams)}
    return LanguageModel(languages, *_frequencies(words, max_words, languages), rows, np.concatenate(scores))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the posterior probability of that language.

    A text that is null or has no letter gets ``und`` and 0, as does every
    text under a model without languages.  Ties go to the first language in
    alphabetical order.  Columns of those names in ``docs`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores, languages = _WordScores(shared.value), shared.value.languages
        for texts in batches:
            found = []
            for text in texts:
                words = LETTERS.findall(text.lower()) if text and languages else []
                if not words:
                    found.append((UNDETERMINED, 0.0))
                    continue
                rows = np.fromiter(map(scores.__getitem__, words), np.int64, len(words))
                total = scores.matrix[rows].sum(axis=0)
                best = int(total.argmax())
                found.append((languages[best], float(1 / np.exp(total - total[best]).sum())))
                scores.forget()
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    # Marked so that a filter on the result does not make Spark predict twice.
    answer = predict.asNondeterministic()(F.col(text_col))
    return docs.withColumn("_answer", answer).withColumns(
        {"lang_pred": F.col("_answer.lang_pred"), "score": F.col("_answer.score")}
    ).drop("_answer")
