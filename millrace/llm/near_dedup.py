"""Near-duplicate documents by weighted MinHash signatures of word shingles.

A document is the multiset of its runs of five words.  BagMinHash gives it a
signature whose agreement with another one estimates their weighted Jaccard
similarity.  Every shingle has random points on the plane of weight and time,
spread over slots; a document sees those below the shingle's count, and each
slot keeps its earliest point.  The weight axis is divided into intervals that
double in length, each with a Poisson process of its own, so that equal
shingles share their points whatever their counts, and generation stops at the
time by which all slots are filled.

Documents that agree in a band of slots are candidates.  Chains of candidates
form families, and inside a family the exact multiset overlap is computed for
blocks of documents at a time.  Only links that connect new documents leave a
task, so a family of thousands of copies does not yield millions of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.exact_dedup import choose_survivors
from millrace.llm.words import hash_words, inside, mix, row_slices, text_buffer, windows, word_bounds
from millrace.operators.graph import link_components
from millrace.session import SMALL_BATCHES, ensure_checkpoint_dir, session_settings, stored

SHINGLE = 5
#: Each band has slots of its own: bands that share slots tend to miss a pair together.
#: At similarity 0.8 a pair misses all of them about once in 80,000.
BANDS, BAND_SLOTS = 48, 7
SLOTS = BANDS * BAND_SLOTS
#: Documents and shingles that one block of a family holds on average at most.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 512, 500_000
#: Bytes of text that a task sketches at once, and shingles whose points it draws at once.
SKETCHED_TOGETHER, DRAWN_TOGETHER = 2 << 20, 1 << 17


def signatures(row: np.ndarray, shingle: np.ndarray, count: np.ndarray, rows: int) -> np.ndarray:
    """BagMinHash signatures (rows x ``SLOTS``) of multisets given as distinct (row, shingle, count)."""
    empty = np.iinfo(np.uint64).max
    slots = np.full(rows * SLOTS, empty)
    weight = np.bincount(row, count, rows)
    until = (np.log(SLOTS) + 2) / np.maximum(weight, 1)
    open_rows = weight > 0
    while open_rows.any():
        part = open_rows[row]
        _fill(slots, row[part], mix(shingle[part]), count[part], until)
        unfilled = (slots.reshape(rows, SLOTS) == empty).any(axis=1)
        open_rows &= unfilled
        until = np.where(open_rows, until * 2, until)
    return slots.reshape(rows, SLOTS)


def _fill(slots: np.ndarray, row: np.ndarray, shingle: np.ndarray, count: np.ndarray, until: np.ndarray) -> None:
    """Enter the points of all shingles up to the time ``until`` of each row."""
    low, length, level = 0, 1, 0
    while len(row):
        for first in range(0, len(row), DRAWN_TOGETHER):
            part = slice(first, first + DRAWN_TOGETHER)
            _draw(slots, row[part], shingle[part] + np.uint64(level << 32), count[part], until, low, length)
        low, length, level = low + length, max(1, low + length), level + 1
        more = count > low
        row, shingle, count = row[more], shingle[more], count[more]


def _draw(
    slots: np.ndarray, row: np.ndarray, seed: np.ndarray, weight: np.ndarray, until: np.ndarray, low: int, length: int
) -> None:
    """Enter the points of one interval of the weight axis, which starts at ``low``."""
    time, step = np.zeros(len(row)), 0
    while len(row):
        random = mix(seed + np.uint64(step + 1))
        time = time - np.log((random.astype(np.float64) + 1) / 2.0**64) / (SLOTS * length)
        early = time <= until[row]
        row, seed, weight, time, random = (x[early] for x in (row, seed, weight, time, random))
        random = mix(random)
        height = low + (random >> np.uint64(40)) % np.uint64(length)
        seen = height < weight
        place = row * SLOTS + (random % np.uint64(SLOTS)).astype(np.int64)
        # The earliest point wins: its time in the high bits, random bits below to tell points apart.
        point = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
        point |= random >> np.uint64(32)
        np.minimum.at(slots, place[seen], point[seen])
        step += 1


def _bands(signature: np.ndarray) -> np.ndarray:
    """A key for each band of each signature."""
    keys = np.zeros((len(signature), BANDS), np.uint64)
    for slot in range(BAND_SLOTS):
        keys = mix(keys + signature[:, slot::BAND_SLOTS])
    return keys ^ np.arange(BANDS, dtype=np.uint64)


def sketch(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``digest`` of the words, ``bands`` and ``shingles`` of each document.

    ``shingles`` packs the sorted 32-bit hashes of all shingles, repeats
    included.  Texts of fewer than five words have none, and no bands.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(part, row_slices(batch, "text", SKETCHED_TOGETHER))

    def part(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_buffer(batch.column("text"))
        starts, _, offsets = word_bounds(data, offsets)
        words = hash_words(data, starts)
        n = len(batch)
        places = np.flatnonzero(inside(offsets, SHINGLE, len(words) - SHINGLE + 1)) if len(words) >= SHINGLE else np.zeros(0, np.int64)
        row = np.searchsorted(offsets, places, side="right") - 1
        hashes = windows(words, SHINGLE)[places] >> np.uint64(32)
        keys = np.sort((row.astype(np.uint64) << np.uint64(32)) | hashes)
        bounds = np.searchsorted(keys, np.arange(n + 1, dtype=np.uint64) << np.uint64(32))
        packed = keys.astype(np.uint32)
        distinct = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
        counts = np.diff(np.r_[distinct, len(keys)])
        rows = (keys[distinct] >> np.uint64(32)).astype(np.int64)
        found = _bands(signatures(rows, packed[distinct].astype(np.uint64), counts, n)).view(np.int64)
        bands = [keys if b > a else [] for keys, a, b in zip(found, bounds, bounds[1:])]
        shingles = [packed[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("digest"), pa.array(bands, pa.list_(pa.int64())), pa.array(shingles, pa.binary())],
            ["id", "digest", "bands", "shingles"],
        )

    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "))
    rows = docs.select(F.col(id_col).alias("id"), F.sha2(words, 256).alias("digest"), text.alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, digest string, bands array<long>, shingles binary")


def overlaps(shingles: list[np.ndarray]) -> np.ndarray:
    """Weighted Jaccard similarity of all pairs of sorted multisets."""
    size = np.array([len(s) for s in shingles])
    row = np.repeat(np.arange(len(size)), size)
    value = np.concatenate(shingles).astype(np.uint64)
    # The second, third ... copy of a shingle in one document counts as a shingle of its own.
    start = np.flatnonzero(np.r_[True, (value[1:] != value[:-1]) | (row[1:] != row[:-1])]) if len(value) else row
    copy = np.arange(len(value)) - np.repeat(start, np.diff(np.r_[start, len(value)]))
    _, column, uses = np.unique(value << np.uint64(32) | copy.astype(np.uint64), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(size), len(size)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        table = np.zeros((len(size), 4096), np.float32)
        table[row[a:b], column[a:b] - first] = 1
        common += table @ table.T
    return common / np.maximum(size[:, None] + size - common, 1)


def _spanning_links(similar: np.ndarray) -> list[tuple[int, int]]:
    """Enough of the links in a boolean matrix to connect all that it connects."""
    links, unseen = [], np.ones(len(similar), bool)
    for root in range(len(similar)):
        if unseen[root]:
            unseen[root] = False
            front = [root]
            while front:
                node = front.pop()
                found = np.flatnonzero(similar[node] & unseen)
                unseen[found] = False
                links += [(node, int(other)) for other in found]
                front += found.tolist()
    return links


def _verified_links(families: DataFrame, threshold: float, id_type: str) -> DataFrame:
    """Links of at least ``threshold`` among the documents (id, family, shingles) of each family."""
    sizes = families.groupBy("family").agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("shingles") / 4).alias("total"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_DOCUMENTS), F.ceil(F.col("total") / BLOCK_SHINGLES), F.lit(1)).cast("int")
    dealt = families.join(sizes.select("family", blocks.alias("blocks")), "family")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    # Each document meets every block of its family once, its own included.
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = dealt.withColumn("own", own).withColumn("other", others)
    dealt = dealt.withColumns({"x": F.least("own", "other"), "y": F.greatest("own", "other")})

    def verify(block: pa.Table) -> pa.Table:
        ids = block["id"]
        sets = [np.frombuffer(s, np.uint32) for s in block["shingles"].to_pylist()]
        links = _spanning_links(overlaps(sets) >= threshold - 1e-6)
        a, b = (pa.array([link[side] for link in links], pa.int64()) for side in (0, 1))
        return pa.table({"a": ids.take(a), "b": ids.take(b)})

    dealt = dealt.select("family", "x", "y", "id", "shingles")
    return dealt.groupBy("family", "x", "y").applyInArrow(verify, f"a {id_type}, b {id_type}")


def find_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """One row per document with the class of near-duplicates that it belongs to.

    Two documents are linked if the weighted Jaccard similarity of their
    five-word shingles is at least ``threshold``, or if their words are equal;
    a class is everything that links connect.  Texts with fewer than five words
    match only equal ones, as do rows without an id, and null texts are empty.
    Texts that share an id share its class.  Returns ``id_col``,
    ``class_id`` (the smallest id of the class), ``class_size`` and ``kept``,
    true for exactly one row of each class.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    with session_settings(docs.sparkSession, SMALL_BATCHES):
        sketches = sketch(docs, id_col, text_col).checkpoint()
    copies = choose_survivors(sketches, "id", "digest").checkpoint()
    firsts = copies.where(F.col("kept") & F.col("id").isNotNull()).select("id")
    keys = sketches.select("id", F.explode("bands").alias("key"))
    centres = keys.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a != last")
    candidates = keys.join(stored(centres.select("key", "a")), "key").select("a", F.col("id").alias("b"))
    families = link_components(candidates).select(F.col("node").alias("id"), F.col("component").alias("family"))
    names = families.select("family").distinct().select(F.col("family").alias("id"), "family")
    members = families.unionByName(names).join(firsts, "id")
    links = _verified_links(sketches.select("id", "shingles").join(members, "id"), threshold, id_type)
    classes = link_components(links).select(F.col("node").alias("keep_id"), F.col("component").alias("class_id"))

    classes = copies.join(classes, "keep_id", "left").withColumn("class_id", F.coalesce("class_id", "keep_id"))
    sizes = classes.groupBy(F.col("class_id").alias("_class")).agg(F.count(F.lit(1)).alias("class_size"))
    return classes.join(sizes, F.col("class_id").eqNullSafe(F.col("_class"))).select(
        F.col("id").alias(id_col),
        "class_id",
        F.when(F.col("class_id").isNull(), F.col("group_size")).otherwise(F.col("class_size")).alias("class_size"),
        (F.col("kept") & F.col("id").eqNullSafe(F.col("class_id"))).alias("kept"),
    )


def remove_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8
) -> DataFrame:
    """The document with the smallest id of each class, with all its columns."""
    kept = find_classes(docs, id_col, text_col, threshold).where("kept").select(F.col(id_col).alias("_kept"))
    return docs.join(kept, F.col(id_col).eqNullSafe(F.col("_kept")), "left_semi")
