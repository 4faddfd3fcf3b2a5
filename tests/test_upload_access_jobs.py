"""Upload and access-log jobs match their SQL statements and laws."""

from __future__ import annotations

import pytest


def test_cleaning_edge_cases(spark):
    from millrace.functions.text import clean_text

    # Made-up texts covering the separators and case mappings of both tokenizers.
    texts = [
        "Well, it's a well-known FACT: 42 cats; cats!",
        "café Straße",
        "&quot;Great&quot; <br/>",
        "foo bar",
        "foo\u000bbar",
        "Kelvin İstanbul",
        "the 123",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(clean_text("t", "ascii").alias("a"), clean_text("t", "unicode").alias("u")).collect()
    assert [r.a for r in got] == [
        "wellknown fact cats cats", "caf strae", "quotgreatquot br", "foobar", "foobar",
        "elvin stanbul", "", "",
    ]
    assert [r.u for r in got] == [
        "wellknown fact cats cats", "caf strae", "quotgreatquot br", "foo bar", "foo bar",
        "kelvin istanbul", "", "",
    ]
