"""Language, quality and toxicity models on held-out rows of the test tables, and on odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from millrace.llm import language_id, quality, toxicity
from millrace.llm.queries import predict_languages, score_quality, score_toxicity
from millrace.sources.tables import read_table

ODD = [(1, None), (2, ""), (3, "123 --- ½ ② Ⅷ"), (4, "q"), (5, "the and of " * 20_000), (5, "the"), (None, "the house")]


def test_languages_of_held_out_documents(spark, sf001):
    truth = read_table(spark, sf001, "documents").select("doc_id", "lang")
    found = predict_languages(spark, sf001).join(truth, "doc_id").where("held_out and lang_pred != 'und'")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_languages_of_odd_texts(spark):
    known = [(1, "the house and the garden", "en"), (2, "das haus und der garten", "de"), (3, None, "de"), (4, "x", None)]
    model = language_id.train(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    assert model.languages == ["de", "en"]
    docs = spark.createDataFrame([(*r, "x", 1) for r in ODD], "doc_id long, text string, lang_pred string, score int")
    found = language_id.identify(docs, model).collect()
    assert len(found) == len(ODD)
    assert all((r.lang_pred, r.score) == ("und", 0) for r in found if r.doc_id in (1, 2, 3))
    assert all(r.lang_pred == "en" for r in found if r.doc_id == 5 or r.doc_id is None)
    assert all(0 <= r.score <= 1 for r in found)


def test_rare_language_is_learnt_beside_a_frequent_one(spark):
    known = [(i, "the house", "en") for i in range(1000)] + [(1000, "das haus", "de")]
    model = language_id.train(spark.createDataFrame(known, "doc_id long, text string, lang string"), max_documents=10)
    assert model.languages == ["de", "en"]


def test_every_language_keeps_its_words(spark):
    # 50 made-up languages; each has texts of five words of its own, the first far more than the last.
    known = [(100 * i + j, " ".join(f"{chr(97 + i // 10)}{chr(97 + i % 10)}{c}" for c in "vwxyz"), f"l{i:02}") for i in range(50) for j in range(100 - 2 * i)]
    model = language_id.train(spark.createDataFrame(known, "doc_id long, text string, lang string"), max_words=5, max_grams=5)
    assert len(model.words) == 250
    found = language_id.identify(spark.createDataFrame(known, "doc_id long, text string, lang string"), model)
    assert found.where("lang != lang_pred").count() == 0


def test_unseen_words_back_off_to_their_letters(spark):
    known = [(1, "nation station ration", "en"), (2, "freiheit einheit hoheit", "de")]
    model = language_id.train(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    unseen = spark.createDataFrame([(1, "cation"), (2, "weisheit")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language_id.identify(unseen, model).collect()} == {1: "en", 2: "de"}


def test_quality_of_held_out_documents(spark, sf001):
    labels = read_table(spark, sf001, "labels")
    found = score_quality(spark, sf001).join(labels, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.9


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame([(*r, 7, None) for r in ODD], "doc_id long, text string, score int, quality int")
    found = quality.score(docs, quality.train(docs)).collect()
    assert [r.score for r in found] == [0.5] * len(ODD)


def test_one_odd_text_spoils_no_feature():
    texts = [f"Word{i} and {'more ' * (i % 9)}words {i}." for i in range(300)]
    labels = np.arange(300) % 9 > 4
    plain = quality.fit(quality.describe(pa.array(texts)), labels.astype(float))
    with_odd = quality.fit(quality.describe(pa.array([*texts, "```", "\x01\x02"])), np.append(labels, [0, 0]).astype(float))
    assert all(np.isfinite(edges).all() for edges in with_odd.edges + with_odd.coarse)
    features = quality.describe(pa.array(texts))
    assert np.abs(plain.score(features) - with_odd.score(features)).max() < 0.1


def test_small_share_of_a_large_table_still_teaches(spark):
    labelled = spark.range(8_000_000).select(F.col("id").alias("doc_id"), F.lit("words").alias("text"), F.lit(1).alias("quality"))
    assert quality.train(labelled, max_documents=7).bias > 0


def test_model_without_any_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, quality int")
    assert language_id.identify(none, language_id.train(none)).count() == 0
    assert quality.score(none, quality.train(none)).count() == 0
    docs = spark.createDataFrame([(1, "words")], "doc_id long, text string")
    assert language_id.identify(docs, language_id.train(none)).first().lang_pred == "und"


def test_pairs_learn_what_single_features_cannot():
    draw = np.random.default_rng(0)
    features = draw.random((4000, 3))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 1] > 0.5)).astype(float)
    model = quality.fit(features[:3000], labels[:3000])
    right = (model.score(features[3000:]) > 0.5) == labels[3000:]
    assert right.mean() > 0.9


def test_toxicity_of_held_out_documents(spark, sf01):
    labels = read_table(spark, sf01, "labels")
    scored = score_toxicity(spark, sf01)
    assert scored.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    found = scored.join(labels, "doc_id").where("held_out")
    caught = found.where("toxic = 1").agg(F.avg("predicted")).first()[0]
    wrong = found.where("toxic = 0").agg(F.avg("predicted")).first()[0]
    assert caught > 0.85 and wrong < 0.02


def test_toxicity_of_odd_texts(spark):
    # Made-up insults, one of them inside a long text.
    known = [(i, f"what a nice day number {i} it is", 0) for i in range(60)]
    known += [(100 + i, f"what a grubnik day number {i} it is", 1) for i in range(30)]
    known += [(200, None, 1), (201, "", 0), (202, "```", 1), (203, "a grubnik", None), (None, "fine", 0), (204, "fine", 7)]
    table = spark.createDataFrame(known, "doc_id long, text string, toxic int")
    model = toxicity.train(table, table.select("doc_id", "toxic").unionByName(table.limit(3).select("doc_id", "toxic")))
    long = "it is a nice day " * 100_000
    docs = [*ODD, (10, "GRUBNIK!!!"), (11, long), (12, long + "grubnik"), (13, "```"), (10, "GRUBNIK!!!")]
    table = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, score string")
    found = toxicity.score(table, model).collect()
    assert len(found) == len(docs) and all(0 <= r.score <= 1 for r in found)
    score = {r.doc_id: r.score for r in found}
    assert score[1] == score[2] == score[3] == score[13]
    assert score[10] > 0.5 and score[12] > score[11] < 0.3


def test_toxicity_without_labels_or_with_one_kind(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    none = toxicity.train(docs, docs.withColumn("toxic", F.lit(None).cast("int")))
    assert [r.score for r in toxicity.score(docs, none).collect()] == [0.5, 0.5]
    clean = toxicity.train(docs, docs.withColumn("toxic", F.lit(0)))
    assert all(r.score < 0.5 for r in toxicity.score(docs, clean).collect())
    assert toxicity.score(docs.limit(0), clean).count() == 0


def test_buckets_of_a_long_text_do_not_depend_on_slices(monkeypatch):
    text = " " + " ".join(f"word{i} æther" for i in range(300)) + " "
    whole = toxicity.find_buckets(text)
    monkeypatch.setattr(toxicity, "SLICE", 64)
    assert (toxicity.find_buckets(text) == whole).all()
