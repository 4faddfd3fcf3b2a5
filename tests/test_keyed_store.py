"""The keyed store: newest rows win, merges lose nothing, and the number of runs stays small."""

from __future__ import annotations

import pytest

from millrace.sources.keyed_store import KeyedStore

SCHEMA = "key string, version long, part int, text string"


def store(spark, folder, **options) -> KeyedStore:
    return KeyedStore(spark, str(folder), SCHEMA, "key", "version", **options)


def rows(table: KeyedStore) -> list[tuple]:
    return sorted((tuple(r) for r in table.read().collect()), key=repr)


def test_newest_version_wins_whatever_the_order_of_commits(spark, tmp_path):
    table = store(spark, tmp_path, fan_in=3)
    assert rows(table) == []
    commits = [
        [("a", 1, 0, "one"), ("b", 5, 0, "b5"), (None, 1, 0, "null key")],
        [("a", 2, 0, "two"), ("a", 2, 1, "parts")],
        [("b", 4, 0, "late"), ("c", 1, 0, None)],
        [("a", 2, 0, "two again")],
    ]
    for batch, commit in enumerate(commits):
        for _ in range(2):  # a repeated batch changes nothing
            table.commit(spark.createDataFrame(commit, SCHEMA), "writer", batch)
    want = [("a", 2, 0, "two again"), ("b", 5, 0, "b5"), ("c", 1, 0, None), (None, 1, 0, "null key")]
    assert rows(table) == sorted(want, key=repr)
    wanted = spark.createDataFrame([("a",), (None,)], "k string")
    assert {r.key for r in table.read(wanted).collect()} == {"a", None}


def test_many_commits_leave_few_runs_and_manifests(spark, tmp_path):
    table = store(spark, tmp_path, fan_in=2)
    for batch in range(12):
        table.commit(spark.createDataFrame([(f"k{batch % 5}", batch, 0, str(batch))], SCHEMA), "writer", batch)
    assert [run["level"] for run in table.manifest()["runs"]] == [3, 2]
    assert len(list((tmp_path / "manifest").glob("*.json"))) <= 2
    assert {r[0]: r[3] for r in rows(table)} == {f"k{b % 5}": str(b) for b in range(12)}
    used = {run["name"] for run in table.manifest()["runs"]}
    assert len(used) + len(table.unused()) == len(list(tmp_path.glob("run-*")))
    assert rows(store(spark, tmp_path)) == rows(table)


@pytest.mark.parametrize("stop", ["_write", "_switch"])
def test_a_merge_that_is_cut_off_loses_nothing(spark, tmp_path, monkeypatch, stop):
    table = store(spark, tmp_path, fan_in=3)
    for batch in range(2):
        table.commit(spark.createDataFrame([("k", batch, 0, str(batch)), (str(batch), 0, 0, "x")], SCHEMA), "writer", batch)
    calls, real = [], getattr(KeyedStore, stop)

    def fail_second_time(self, *args):
        calls.append(1)
        if len(calls) == 2:
            raise OSError("stopped half way")
        return real(self, *args)

    monkeypatch.setattr(KeyedStore, stop, fail_second_time)
    last = spark.createDataFrame([("k", 2, 0, "2")], SCHEMA)
    with pytest.raises(OSError):
        table.commit(last, "writer", 2)
    monkeypatch.undo()
    restarted = store(spark, tmp_path, fan_in=3)
    want = [("0", 0, 0, "x"), ("1", 0, 0, "x"), ("k", 2, 0, "2")]
    assert len(restarted.manifest()["runs"]) == 3 and rows(restarted) == sorted(want, key=repr)
    restarted.commit(last, "writer", 2)  # the repeated batch is known
    restarted.merge()
    assert len(restarted.manifest()["runs"]) == 1 and rows(restarted) == sorted(want, key=repr)


def test_two_writers_number_their_batches_apart(spark, tmp_path):
    table = store(spark, tmp_path)
    table.commit(spark.createDataFrame([("a", 1, 0, "x")], SCHEMA), "first", 7)
    assert table.has("first", 7) and not table.has("second", 0)
    table.commit(spark.createDataFrame([("a", 2, 0, "y")], SCHEMA), "second", 0)
    assert rows(table) == [("a", 2, 0, "y")]
