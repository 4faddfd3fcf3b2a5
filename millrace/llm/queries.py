"""Jobs that run each operator over whole tables.

Every job takes the session and a tables folder and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import (
    bpe,
    exact_dedup,
    hard_negatives,
    language_id,
    merkle,
    near_dedup,
    packing,
    quality,
    substring_dedup,
    topk,
    toxicity,
    url_filter,
    warc,
)
from millrace.sources.tables import read_table


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the quarter that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def predict_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by a model learnt from the rows that are not held out."""
    docs = read_table(spark, sf_dir, "documents")
    model = language_id.train(docs.where(~held_out()))
    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return language_id.identify(rows, model).drop("text")


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, by a model learnt from labels that are not held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality").where(~held_out())
    model = quality.train(docs.join(labels, "doc_id"))
    scored = quality.score(docs, model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the row of each that stays."""
    return exact_dedup.find_copies(read_table(spark, sf_dir, "documents"))


URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which crawled pages the URL rules allow or block, and by which rule."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page in seekable bundles, and read all records back."""
    return warc.read_bundles(warc.write_bundles(read_table(spark, sf_dir, "pages")))


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens that hold every document with little waste."""
    pieces = packing.cut_documents(read_table(spark, sf_dir, "documents"), tokenizer_file())
    return packing.pack(pieces)


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.round_trip_digests(read_table(spark, sf_dir, "documents"), tokenizer_file())


def whole_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The embeddings without null or infinite components, each component as floor(256 x)."""
    rows = read_table(spark, sf_dir, "embeddings").select(F.col("vec_id").alias("id"), "embedding", "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return rows.where(finite).select("id", "label", vector.alias("vector"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five embeddings with the largest inner product for one vector in fifty."""
    vectors = whole_vectors(spark, sf_dir)
    found = topk.search(vectors, vectors.where(F.col("id") % 50 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def mine_hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near misses for one embedding in fifty: rows of other labels that score close below its positives.

    One label in seven is moved to the next class, so that classes overlap.
    """
    moved = F.when(F.col("id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = whole_vectors(spark, sf_dir).withColumn("label", moved)
    return hard_negatives.mine(vectors, vectors.where(F.col("id") % 50 == 0))


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the 20-word passages that occur earlier, as counts and a digest."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    words = F.trim(exact_dedup.normalized_text("text"))
    return substring_dedup.remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_dedup.find_classes(read_table(spark, sf_dir, "documents"))


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, by a model learnt from labels that are not held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic").where(~held_out())
    model = toxicity.train(docs, labels)
    return toxicity.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def verify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in the manifest, and whether it still fits after losing its line breaks.

    Half of the documents, by a hash of their ids, are checked without their
    line breaks, the others as they are.
    """
    docs = read_table(spark, sf_dir, "documents")
    fixed = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    stripped = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
    now = F.coalesce(stripped, F.col("text"))
    rows = docs.select(
        "doc_id", "source", merkle.leaf_digest(*fixed, F.col("text")).alias("leaf"), merkle.leaf_digest(*fixed, now).alias("leaf_now")
    )
    return merkle.verify(rows)
