"""Text files read in parts, followed as they are overwritten, and cleaned."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.fs as pafs
import pytest
from pyspark.sql import functions as F

from millrace.functions.text import kept_tokens
from millrace.sources import files as source
from millrace.sources.files import read_files
from millrace.streaming import files as S


def put(folder, name: str, body: bytes) -> None:
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(body)


def test_border_moves_past_the_next_white_space(tmp_path, monkeypatch):
    monkeypatch.setattr(source, "LOOK_AHEAD", 3)
    put(tmp_path, "f", b"ab cdefghijkl\tmn")
    with pafs.LocalFileSystem().open_input_file(str(tmp_path / "f")) as file:
        found = [source.cut_after_space(file, border, 16) for border in range(18)]
    assert found == [0, 3, 3, 3, *[14] * 11, 16, 16, 16]


def test_parts_make_up_the_file_and_tear_no_word(spark, tmp_path):
    text = "Größe  naïve\n\n日本語テキスト 😀😀 a\tb " * 40 + "x" * 300 + " " * 50 + "end"
    bodies = {"long.txt": text.encode(), "one word": b"w" * 500, "empty": b"", "a/b c+d%20.txt": b"short one", "spaces": b" " * 100}
    for name, body in bodies.items():
        put(tmp_path, name, body)
    rows = read_files(spark, str(tmp_path), part_bytes=64).orderBy("path", "part").collect()
    parts = defaultdict(list)
    for row in rows:
        parts[row.path].append(bytes(row.content))
        assert row.length == len(bodies[row.path]) and row.part == len(parts[row.path]) - 1
        row.content.decode()  # no character is torn
    assert {name: b"".join(found) for name, found in parts.items()} == bodies
    assert all(len(parts[r.path]) == r.parts for r in rows)
    whole = spark.createDataFrame([(text,)], "text string").select(F.explode(kept_tokens("text", "unicode"))).collect()
    cut = spark.createDataFrame([(p.decode(),) for p in parts["long.txt"]], "text string")
    assert cut.select(F.explode(kept_tokens("text", "unicode"))).collect() == whole


def test_files_share_tasks_by_size():
    files = [source.FileVersion(str(i), 0, size) for i, size in enumerate([10, 10, 10, 5_000_000, 0])]
    tasks = source.plan(files, part_bytes=1_000_000)
    assert len(tasks) < 8 and sum(len(t.slices) for t in tasks) == 4 + 5
    assert [s[3:] for t in tasks for s in t.slices if s[0].path == "3"] == [(i * 1_000_000, (i + 1) * 1_000_000) for i in range(5)]


def test_offset_tells_files_of_the_same_moment_apart(tmp_path):
    reader = source._Changes(str(tmp_path), 100)
    start = reader.initialOffset()
    assert reader.partitions(start, reader.latestOffset()) == []
    for name in ("a", "b"):
        put(tmp_path, name, b"x")
        os.utime(tmp_path / name, ns=(5, 5))
    first = reader.latestOffset()
    put(tmp_path, "c", b"x")
    put(tmp_path, "b", b"longer")
    for name in ("b", "c"):
        os.utime(tmp_path / name, ns=(5, 5))
    second = reader.latestOffset()

    def paths(start: dict, end: dict) -> list[str]:
        return sorted(s[0].path for task in reader.partitions(start, end) for s in task.slices)

    assert paths(first, second) == ["b", "c"]
    assert paths(start, first) == ["a"]  # the former content of b is gone
    assert paths(second, second) == []


@pytest.mark.parametrize("part_bytes", [8, 1 << 20])
def test_overwritten_files_are_cleaned_again(spark, tmp_path, part_bytes):
    folder, run = tmp_path / "in", tmp_path / "run"
    # Made-up uploads: two are replaced under their names, one of them by bytes that are no text.
    rounds = [
        {"a b.txt": b"The Cat sat on seven chairs", "x/c+d.txt": b"dogs", "e.txt": b""},
        {"a b.txt": b"Birds fly", "x/c+d.txt": b"fine words \xff\xfe"},
        {},
        {"e.txt": b"late words"},
    ]
    for number, uploads in enumerate(rounds):
        for name, body in uploads.items():
            put(folder, name, body)
        for _ in range(2):  # a second start without news changes nothing
            S.start_clean_files(
                spark, str(folder), f"{run}/store", f"{run}/rejected", f"{run}/checkpoint", part_bytes=part_bytes
            )
        found = {r.object_key: r.text for r in S.read_clean_files(spark, f"{run}/store").collect()}
        assert found["a b.txt"] == ("cat sat seven chairs" if number == 0 else "birds fly")
        assert found["x/c+d.txt"] == "dogs" and found["e.txt"] == ("late words" if number == 3 else "")
    assert [r.object_key for r in spark.read.parquet(f"{run}/rejected").collect()] == ["x/c+d.txt"]


def test_highest_version_of_a_key_counts(spark, tmp_path):
    folder, run = tmp_path / "in", tmp_path / "run"
    for name, body in [("2/a.txt", b"newer"), ("1/a.txt", b"older"), ("3/a.txt", b"\xff")]:
        put(folder, name, body)
        S.start_clean_files(
            spark, str(folder), f"{run}/store", f"{run}/rejected", f"{run}/checkpoint",
            F.regexp_replace("path", "^[0-9]+/", ""), F.regexp_extract("path", "^([0-9]+)/", 1),
        )
    assert [tuple(r) for r in S.read_clean_files(spark, f"{run}/store").collect()] == [("a.txt", "newer")]


def test_changes_between_versions(spark, tmp_path):
    folder, run = tmp_path / "in", tmp_path / "run"
    bodies = [b"\xff", b"red red green", b"red blue", b"\xff", b"", b"red blue"]
    for body in bodies:
        put(folder, "f.txt", body)
        S.start_file_changes(spark, str(folder), f"{run}/store", f"{run}/report", f"{run}/checkpoint", part_bytes=4)
    found = sorted(tuple(r)[1:] for r in S.read_file_changes(spark, f"{run}/report").collect())
    assert found == [(1, None, None, None), (2, 3, 3, 0), (3, 2, 1, 2), (4, None, None, None), (5, 0, 0, 2), (6, 2, 2, 0)]
