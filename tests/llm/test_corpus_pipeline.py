"""The pipeline's stages, each on documents with odd rows and on none."""

from __future__ import annotations

import os
import time
from pathlib import Path

import corpus_pipeline
from millrace.sources.tables import read_table


def test_stages_keep_the_columns_of_documents(spark, odd, tmp_path):
    docs = read_table(spark, odd, "documents")
    columns = docs.columns
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, odd)
        path = str(tmp_path / f"{number}-{name}")
        out.write.parquet(path)
        docs = spark.read.parquet(path)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
    assert docs.count() > 0
    assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0


def test_stages_accept_an_empty_table(spark, odd):
    none = read_table(spark, odd, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, odd).count() == 0


def test_no_shuffle_files_are_left_behind(spark, tmp_path, monkeypatch):
    local = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", "/tmp")
    folders = [f for root in local.split(",") for f in Path(root).glob("blockmgr-*")]
    assert folders

    def shuffled() -> set[Path]:
        return {f for folder in folders for f in folder.glob("*/shuffle_*")}

    # Made-up documents, each text twice.
    rows = [(i, "web", "en", 6, f"text {i % 50}") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[1:2])
    before = shuffled()
    kept = corpus_pipeline.run(spark, str(tmp_path))
    # Executors delete the files a moment after the job has ended.
    until = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.2)
    assert not shuffled() - before
    assert kept.count() == 50
