"""URL rules, web archives and exact search against brute force."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import zstandard

from millrace.llm import topk, url_filter, warc

RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
]
URLS = [
    "http://a.example.net/en/1", "http://example.net/de/1?x=/en/", "https://EXAMPLE.com/de/", "http://example.com/d",
    "http://notexample.com/de/1", "http://x.org/fr/#top", "http://org/fr/", "http://net", "http://net/", "ftp://u@b.net:80/q",
    "no scheme", "", None, "://", "http://" + "a." * 30_000 + "net/", "HTTP://Ünï.NET/en/", "http://x.org/FR/",
]


def judged(url: str | None) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), parts[1]), parts[2]) if parts else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits, default=(0, None, "allow"))[1:])


def test_url_rules(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = [(i, url, "x", "y") for i, url in enumerate([*URLS, URLS[0]])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, key string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, rules).collect()}
    assert found == {i: judged(url) for i, url, *_ in rows}
    assert {r.verdict for r in url_filter.judge(pages, rules.limit(0)).collect()} == {"allow"}
    assert url_filter.judge(pages.limit(0), rules).count() == 0


def test_cascade_is_exact_on_the_corpus(spark):
    corpus = spark.range(60_000).selectExpr("concat('k', id) as key")
    listed = corpus.where("crc32(key) % 7 = 0")
    cascade = url_filter.build_cascade(listed, corpus, 60_000)
    rows = corpus.select("key", url_filter._hashes(corpus["key"]).alias("h")).toPandas()
    hashes = np.array(rows["h"].to_list(), np.int64).astype(np.uint64)
    inside = set(listed.toPandas()["key"])
    assert (cascade.contains(hashes) == rows["key"].isin(inside)).all()
    assert len(cascade.levels) > 2


def test_archives_round_trip(spark, tmp_path):
    long = "é<p>" * 100
    bodies = [long, long, "short", "short", None, "", "x\r\n\r\ny" * 50, "z" * 3_000_000, long]
    rows = [(i, f"http://a/{i}\r\n", body, "x") for i, body in enumerate(bodies)]
    rows += [rows[0], (None, None, long, "x"), (None, None, None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    index = warc.write_bundles(pages, str(tmp_path))
    found = warc.read_bundles(index, with_payload=True).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.page_id is not None:
            body = (bodies[r.page_id] or "").encode()
            assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
            revisit = r.page_id in (1, 8)
            assert (r.record_type, r.refers_to) == (("revisit", 0) if revisit else ("response", None))
            assert r.payload == (None if revisit else body.decode())
    for path in tmp_path.glob("*.warc.zst"):
        plain = zstandard.ZstdDecompressor().stream_reader(path.open("rb"), read_across_frames=True).read()
        assert plain.startswith(b"WARC/1.1\r\n")
    assert warc.read_bundles(warc.write_bundles(pages.limit(0), str(tmp_path / "none"))).count() == 0


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERY_BLOCK", 20)
    monkeypatch.setattr(topk, "DATA_BLOCK", 300)
    draw = np.random.default_rng(2)
    centres = draw.integers(-200, 200, (8, 6))
    values = centres[draw.integers(0, 8, 900)] + draw.integers(-9, 9, (900, 6))
    values[50:60] = values[40]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(values)]
    odd = [(1000, None, "x"), (1010, [1, None, 2, 3, 4, 5], "x"), (1020, [1, 2], "x"), (None, [1] * 6, "x")]
    # Repeated rows, a query among them, count once.
    vectors = spark.createDataFrame(rows + odd + rows[40:45], "id long, vector array<long>, size string")
    found = topk.search(vectors, vectors.where("id % 10 = 0"), 5).collect()
    wanted = set()
    for q in range(0, 900, 10):
        scores = values @ values[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        wanted |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in found} == wanted
    assert len(found) == len(wanted)
    assert topk.search(vectors.limit(0), vectors.limit(0)).count() == 0


def test_far_blocks_are_never_searched(spark, monkeypatch):
    """On clustered vectors, the scores of the first block rule out most others."""
    monkeypatch.setattr(topk, "QUERY_BLOCK", 10)
    monkeypatch.setattr(topk, "DATA_BLOCK", 100)
    draw = np.random.default_rng(5)
    centres = np.eye(12, dtype=int) * 1000
    values = np.repeat(centres, 200, axis=0) + draw.integers(-9, 9, (2400, 12))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "id long, vector array<long>")
    kept = []
    plain = topk.remaining
    monkeypatch.setattr(topk, "remaining", lambda all_, *more: kept.append((all_.count(), plain(all_, *more))) or kept[0][1])
    found = topk.search(vectors, vectors.where("id % 20 = 0"), 3).collect()
    scores = values[::20] @ values.T
    scores[np.arange(120), np.arange(0, 2400, 20)] = -(10**9)
    best = np.argsort(-scores, axis=1, kind="stable")[:, :3]
    assert {(r.query_id, r["rank"], r.id) for r in found} == {
        (q * 20, rank + 1, int(i)) for q, row in enumerate(best) for rank, i in enumerate(row)
    }
    meetings, rest = kept[0]
    assert meetings >= 12 * 24 and rest.count() < meetings / 4


def test_trees_skip_far_data():
    draw = np.random.default_rng(4)
    near, far = draw.normal(0, 1, (2000, 8)) + 50, draw.normal(0, 1, (2000, 8)) - 50
    search = topk.Search(near[:100], np.arange(100), 3)
    compared = []
    plain = search._compare
    search._compare = lambda q, r: (compared.append(len(q) * len(r)), plain(q, r))
    search.add(np.concatenate([near, far]), np.arange(4000))
    assert sum(compared) <= 100 * 2100
