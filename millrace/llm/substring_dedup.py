"""Removal of repeated passages by relative Lempel-Ziv parsing.

Every phrase of ``window`` words is looked up in an index of all phrases of the
corpus, which is split into reference blocks by the phrases' hashes.  A phrase
that starts earlier somewhere gets a pointer to its first place.  Each document
is then parsed greedily: a factor starts at a phrase that has a pointer and
grows for as long as the next word's pointer moves on by one, that is, while
document and source agree.  As every start is looked up, a repeat that crosses
from one factor into the next is found too.  The words in factors are removed.

Phrases never travel one by one.  A task sends each block one packed row per
few million words, and of equal phrases in these words only the first, so a
passage that a third of all documents share is not gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.words import hash_words, inside, row_slices, text_buffer, windows, word_bounds

#: Words whose phrases are compared inside a task before the rest is sent.
CHUNK_WORDS = 1 << 20
#: Text that one reference block indexes, and that one group of documents holds.
BLOCK_BYTES = 8 << 20
_PRIME, _STEP = 2_147_483_647, 48_271

#: Where a phrase stands: document (id and text checksum) and first word; then the same of its source.
PLACE = [("doc", np.int64), ("tag", np.int64), ("start", np.int32)]
SOURCE = [("source_doc", np.int64), ("source_start", np.int32)]


def _planes(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, which compresses similar numbers well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _pack(name: str, values: np.ndarray) -> bytes:
    """Documents as runs, word positions as steps from one to the next, hashes as they are."""
    if name == "hash":
        return values.tobytes()
    if name.endswith("start"):
        return _planes(np.diff(values, prepend=values.dtype.type(0)))
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    lengths = np.diff(np.r_[first, len(values)]).astype(np.int32)
    return len(first).to_bytes(8, "little") + _planes(values[first]) + _planes(lengths)


def _unpack_one(name: str, data: bytes, kind: type) -> np.ndarray:
    if name == "hash":
        return np.frombuffer(data, kind)
    if name.endswith("start"):
        return np.cumsum(_from_planes(data, kind), dtype=kind)
    end = 8 + np.dtype(kind).itemsize * int.from_bytes(data[:8], "little")
    return np.repeat(_from_planes(data[8:end], kind), _from_planes(data[end:], np.int32))


def _unpack(table: pa.Table, name: str, kind: type) -> np.ndarray:
    parts = [_unpack_one(name, data, kind) for data in table[name].to_pylist() if data]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def _group_of(doc: np.ndarray, groups: int) -> np.ndarray:
    return doc % _PRIME * _STEP % _PRIME % groups


def _group_column(doc: Column, groups: int) -> Column:
    """The same as ``_group_of``, for a column."""
    return F.pmod(F.pmod(F.pmod(doc, F.lit(_PRIME)) * _STEP, F.lit(_PRIME)), F.lit(groups)).cast("int")


def _packed_rows(key: str, keys: np.ndarray, columns: dict[str, np.ndarray], names: list[str]) -> pa.RecordBatch:
    """One row per value of ``keys``, each column packed; names without values are null."""
    order = np.lexsort((columns["start"], columns["doc"], keys))
    found, starts = np.unique(keys[order], return_index=True)
    bounds = [*starts.tolist(), len(keys)]
    arrays = [pa.array(found.astype(np.int32))]
    for name in names:
        values = columns[name][order] if name in columns else None
        packed = [None if values is None else _pack(name, values[a:b]) for a, b in zip(bounds, bounds[1:])]
        arrays.append(pa.array(packed, pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, [key, *names])


def _repeats(hashes: np.ndarray, columns: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose hash also occurs at an earlier place, and the row of the earliest place of each."""
    order = np.argsort(hashes, kind="stable")
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = hashes[order][1:] == hashes[order][:-1]
    rows = order[same[:-1] | same[1:]]
    rows = rows[np.lexsort((columns["start"][rows], columns["tag"][rows], columns["doc"][rows], hashes[rows]))]
    if not len(rows):
        return rows, rows
    new = np.r_[True, hashes[rows][1:] != hashes[rows][:-1]]
    first = rows[np.flatnonzero(new)[np.cumsum(new) - 1]]
    # A row that is in the table twice stands at one place.
    later = np.any([columns[name][rows] != columns[name][first] for name, _ in PLACE], axis=0)
    return rows[later], first[later]


def _pointers(columns: dict[str, np.ndarray], rows: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    found = {name: columns[name][rows] for name, _ in PLACE}
    return found | {"source_doc": columns["doc"][first], "source_start": columns["start"][first]}


def find_factors(docs: DataFrame, blocks: int, window: int) -> DataFrame:
    """Pointers from repeated phrases to their first places, packed by group of documents.

    ``docs`` has ``_doc``, ``_tag`` and ``_text``.
    """
    names = [name for name, _ in PLACE + SOURCE] + ["hash"]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, np.ndarray]] = []
        words = 0
        for batch in (part for whole in batches for part in row_slices(whole, "_text")):
            data, offsets = text_buffer(batch.column("_text"))
            starts, _, rows = word_bounds(data, offsets)
            hashes = hash_words(data, starts)
            ids, tags = batch.column("_doc").to_pylist(), batch.column("_tag").to_pylist()
            for doc, tag, a, b in zip(ids, tags, rows, rows[1:]):
                if b - a >= window:
                    held.append((doc, tag, hashes[a:b]))
                    words += b - a
                if words >= CHUNK_WORDS:
                    yield from phrases(held)
                    held, words = [], 0
        if held:
            yield from phrases(held)

    def phrases(held: list[tuple[int, int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        lengths = np.array([len(h) for _, _, h in held])
        offsets = np.r_[0, np.cumsum(lengths)]
        words = np.concatenate([h for _, _, h in held])
        places = np.flatnonzero(inside(offsets, window, len(words) - window + 1))
        row = np.repeat(np.arange(len(held)), lengths)[places]
        columns = {
            "doc": np.array([d for d, _, _ in held], np.int64)[row],
            "tag": np.array([t for _, t, _ in held], np.int64)[row],
            "start": (places - offsets[row]).astype(np.int32),
            "hash": windows(words, window)[places],
        }
        block = (windows(words, window, seed=1)[places] % np.uint64(blocks)).astype(np.int64)
        rows, first = _repeats(columns["hash"], columns)
        if len(rows):
            found = _pointers(columns, rows, first)
            yield _packed_rows("block", _group_of(found["doc"], blocks), found, names)
        sent = np.ones(len(places), bool)
        sent[rows] = False
        yield _packed_rows("block", block[sent], {k: v[sent] for k, v in columns.items()}, names)

    def look_up(block: pa.Table) -> pa.Table:
        known = pa.compute.is_null(block["hash"])
        done, asked = block.filter(known), block.filter(pa.compute.invert(known))
        found = {name: _unpack(done, name, kind) for name, kind in PLACE + SOURCE}
        columns = {name: _unpack(asked, name, kind) for name, kind in PLACE}
        more = _pointers(columns, *_repeats(_unpack(asked, "hash", np.uint64), columns))
        found = {name: np.concatenate([found[name], more[name]]) for name in found}
        return pa.Table.from_batches([_packed_rows("group", _group_of(found["doc"], blocks), found, names[:-1])])

    packed = ", ".join(f"{name} binary" for name in names)
    sent = docs.mapInArrow(index, f"block int, {packed}")
    answers = ", ".join(f"{name} binary" for name in names[:-1])
    return sent.groupBy("block").applyInArrow(look_up, f"group int, {answers}")


def _factors(found: dict[str, np.ndarray], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Greedy parse of one document: first word and number of words of each factor."""
    order = np.argsort(found["start"], kind="stable")
    start, source, at = (found[name][order] for name in ("start", "source_doc", "source_start"))
    goes_on = (np.diff(start) == 1) & (np.diff(source) == 0) & (np.diff(at) == 1)
    first = np.flatnonzero(np.r_[True, ~goes_on])
    last = np.r_[first[1:], len(start)] - 1
    return start[first], start[last] - start[first] + window


def _cut(data: np.ndarray, starts: np.ndarray, removed: np.ndarray) -> str:
    """The text without the removed words and the space after each."""
    edges = np.flatnonzero(np.diff(np.r_[True, removed, True].astype(np.int8)))
    places = np.r_[starts, len(data)]
    raw = data.tobytes()
    parts = [raw[0 if a == 0 else places[a] : places[b]] for a, b in zip(edges[::2], edges[1::2])]
    return b"".join(parts).decode()


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Remove all words of phrases of ``window`` words that also start earlier in the corpus.

    Earlier means in a document with a smaller id, or further up in the same
    one.  Phrases are judged on the given texts, so the first copy of a passage
    always stays.  Returns ``docs`` with the shortened texts and the columns
    ``n_words`` and ``n_removed``; texts without repeats stay as they are, and
    null texts stay null with no words.  Ids are whole numbers, null ones count
    as the largest.  Rows that repeat an id and its text are one document, and
    texts that share an id are ordered by a checksum.
    """
    docs = docs.drop("n_words", "n_removed")
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    blocks = max(1, -(-size // BLOCK_BYTES))
    doc = F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1))
    repeated = not docs.groupBy(id_col).count().where("count > 1").isEmpty()
    keys = {"_doc": doc, "_tag": F.crc32(text) if repeated else F.lit(0).cast("long")}
    pointers = find_factors(docs.select(*(c.alias(n) for n, c in keys.items()), text.alias("_text")), blocks, window)
    grouped = docs.withColumns(keys | {"_group": _group_column(doc, blocks)})
    out = docs.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema

    kept_columns = docs.columns

    def parse(group: pa.Table, answers: pa.Table) -> pa.Table:
        found = {name: _unpack(answers, name, kind) for name, kind in PLACE + SOURCE}
        order = np.lexsort((found["tag"], found["doc"]))
        found = {name: values[order] for name, values in found.items()}
        new = np.diff(found["doc"], prepend=-1) != 0
        new |= np.diff(found["tag"], prepend=-1) != 0
        first = np.flatnonzero(new)
        spans = {
            (int(found["doc"][a]), int(found["tag"][a])): slice(a, b)
            for a, b in zip(first, np.r_[first[1:], len(order)])
        }
        data, offsets = text_buffer(group[text_col])
        starts, _, rows = word_bounds(data, offsets)
        texts, removed = group[text_col].to_pylist(), np.zeros(len(group), np.int64)
        for row, key in enumerate(zip(group["_doc"].to_pylist(), group["_tag"].to_pylist())):
            if key in spans:
                a, b = rows[row], rows[row + 1]
                change = np.zeros(b - a + 1, np.int64)
                begin, length = _factors({n: v[spans[key]] for n, v in found.items()}, window)
                np.add.at(change, begin, 1)
                np.add.at(change, begin + length, -1)
                covered = np.cumsum(change[:-1]) > 0
                removed[row] = covered.sum()
                part = data[offsets[row] : offsets[row + 1]]
                texts[row] = _cut(part, starts[a:b] - offsets[row], covered)
        columns = {name: group[name] for name in kept_columns}
        columns |= {text_col: pa.array(texts, pa.string()), "n_words": pa.array(np.diff(rows)), "n_removed": pa.array(removed)}
        return pa.table(columns)

    return grouped.groupBy("_group").cogroup(pointers.groupBy("group")).applyInArrow(parse, out)
