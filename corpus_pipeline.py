"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it left and
the tables folder, and returns a DataFrame.  ``run`` writes every result to the
shared checkpoint folder and reads it back for the next stage, so a lost
executor never makes an earlier stage run again.  Shuffle files are dropped as
soon as the job that wrote them ends, so they do not pile up over the stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import exact_dedup, language_id, near_dedup, packing, substring_dedup
from millrace.llm.queries import held_out, tokenizer_file
from millrace.session import SMALL_BATCHES, scratch_dir, session_settings
from millrace.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language; documents without any letter go."""
    model = language_id.train(docs.where(~held_out()))
    found = language_id.identify(docs, model).where(F.col("lang_pred") != language_id.UNDETERMINED)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the smallest id."""
    return exact_dedup.remove_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that nearly repeat each other, keep the one with the smallest id."""
    return near_dedup.remove_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus; every document stays, if perhaps empty."""
    cut = substring_dedup.remove_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 tokens."""
    return packing.pack(packing.cut_documents(docs, tokenizer_file()))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    with session_settings(spark, SMALL_BATCHES | {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
        for name, stage in STAGES:
            path = scratch_dir(spark, name)
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
