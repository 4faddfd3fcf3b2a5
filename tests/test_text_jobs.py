"""Word counting jobs over the line corpus match their SQL statements."""

from __future__ import annotations

import pytest
from table_checks import assert_same, rows_of

from millrace.plans import text_jobs as J


@pytest.mark.parametrize(
    "job,sql",
    [
        (J.word_count_job, J.WORD_COUNT_SQL),
        (J.top_words_job, J.TOP_WORDS_SQL),
        (J.top_words_per_corpus_job, J.TOP_WORDS_PER_CORPUS_SQL),
        (J.top_words_unicode_job, J.TOP_WORDS_UNICODE_SQL),
        (J.vocabulary_size_job, J.VOCABULARY_SIZE_SQL),
        (J.top_bigrams_job, J.TOP_BIGRAMS_SQL),
        (J.corpus_stats_job, J.CORPUS_STATS_SQL),
        (J.repeated_lines_job, J.REPEATED_LINES_SQL),
        (J.inverted_index_job, J.INVERTED_INDEX_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), root, sql)


def test_top_words_is_prefix_of_sorted_counts(spark, sf001):
    top = rows_of(J.top_words_job(spark, sf001, k=50))
    counts = J.word_count_job(spark, sf001).orderBy("cnt", "word").collect()
    ordered = sorted(((r.word, r.cnt) for r in counts), key=lambda t: (-t[1], t[0]))[:50]
    assert [(w, c) for _, w, c in sorted(top)] == ordered


def test_approx_vocabulary_size_within_five_percent(spark, sf001):
    exact = {r.corpus: r for r in J.vocabulary_size_job(spark, sf001).collect()}
    for r in J.approx_vocabulary_size_job(spark, sf001).collect():
        assert r.n_tokens == exact[r.corpus].n_tokens
        assert abs(r.n_words - exact[r.corpus].n_words) <= 0.05 * exact[r.corpus].n_words


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_heavy_hitters_meet_their_bounds(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = {r.word: r.cnt for r in J.word_count_job(spark, root).collect()}
    n = sum(exact.values())
    got = {r.word: r.est_cnt for r in J.approx_heavy_hitter_words_job(spark, root).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * n} <= set(got)
    for w, est in got.items():
        assert exact[w] >= 0.0005 * n
        assert abs(est - exact[w]) <= 0.0005 * n


def test_heavy_hitters_take_one_pass_without_python(spark, sf001):
    plan = J.approx_heavy_hitter_words_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") == 1
    assert "Python" not in plan and "Pandas" not in plan
