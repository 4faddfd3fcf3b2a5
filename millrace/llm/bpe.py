"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a piece of text has exactly one BPE encoding, so it is enough
to know that encoding's last token.  For each end position an automaton lists
the tokens that match there.  The right one is the token that also starts at
the beginning, or that is compatible with the last token of the prefix before
it: the two encode to themselves when joined.  Following the last tokens back
gives the ids.  The work is linear in the length of the piece.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import pandas as pd
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

#: How text is cut into pieces before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pieces and pairs of tokens that a task remembers before it starts afresh, and the longest one remembered.
REMEMBERED, LONGEST_REMEMBERED = 300_000, 64


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Remembered(dict):
    """Ids of recent pieces; a missing one is encoded, and the store is bounded."""

    def __init__(self, encode) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> list[int]:
        ids = self.encode(piece)
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


class BytePairCodec:
    """Encodes and decodes with the vocabulary of a ``tokenizers`` JSON file.

    Ids of merged tokens must grow in the order of the merges.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        vocabulary: dict[str, int] = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of: dict[int, bytes] = {
            i: bytes(letters[c] for c in token) for token, i in vocabulary.items() if token not in special
        }
        self.bytes_of |= {i: token.encode() for token, i in special.items()}
        self.special = special
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.merged: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for merge in spec["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self.merged[pair] = whole
            self.parts.setdefault(whole, pair)
        self.matches = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            if token not in special:
                self.matches.add_word(token, (i, len(token)))
        self.matches.make_automaton()
        self.letter_of = {b: c for c, b in letters.items()}
        self.vocabulary = vocabulary
        self.fits: dict[tuple[int, int], bool] = {}
        self.known = _Remembered(self.encode_piece)

    def compatible(self, left: int, right: int) -> bool:
        """Whether BPE leaves the two tokens as they are when their texts are joined.

        Undoes the merges next to the border, latest first.  The tokens do not
        fit if the pieces at the border would have merged before the merge that
        is being undone.
        """
        pair = (left, right)
        if pair not in self.fits:
            if len(self.fits) >= REMEMBERED:
                self.fits.clear()
            self.fits[pair] = self._border_holds(left, right)
        return self.fits[pair]

    def _border_holds(self, left: int, right: int) -> bool:
        before = float("inf")
        while True:
            joined = self.merged.get((left, right))
            if joined is not None and joined < before:
                return False
            whole_left, whole_right = left in self.parts, right in self.parts
            if not whole_left and not whole_right:
                return True
            if whole_left and (not whole_right or left > right):
                before, left = left, self.parts[left][1]
            else:
                # A merge on the left is done before an equal one on the right.
                before, right = right + 0.5, self.parts[right][0]

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece, found from the last token of each prefix."""
        text = "".join(map(self.letter_of.__getitem__, piece.encode()))
        whole = self.vocabulary.get(text)
        if whole is not None:
            return [whole]
        last: list[tuple[int, int] | None] = [None] * (len(text) + 1)
        for at, match in self.matches.iter(text):
            if last[at + 1] is None:
                start = at + 1 - match[1]
                if start == 0 or self.compatible(last[start][0], match[0]):
                    last[at + 1] = match
        ids, at = [], len(text)
        while at:
            token, length = last[at]
            ids.append(token)
            at -= length
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; names of special tokens in it become those tokens."""
        if self.special_pattern is None or not self.special_pattern.search(text):
            return list(chain.from_iterable(map(self.known.__getitem__, PIECES.findall(text))))
        ids: list[int] = []
        for part in self.special_pattern.split(text):
            if part in self.special:
                ids.append(self.special[part])
            else:
                ids += chain.from_iterable(map(self.known.__getitem__, PIECES.findall(part)))
        return ids

    def decode(self, ids: list[int]) -> str:
        """Text of the ids, special tokens included; broken UTF-8 becomes U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", errors="replace")


def share_tokenizer(docs: DataFrame, path: str) -> str:
    """Send a tokenizer file to all executors; returns the name to look it up by."""
    docs.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text and decode it again; null texts count as empty.

    Returns ``id_col``, ``ids`` and ``decoded`` for every row.
    """
    name = share_tokenizer(docs, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(SparkFiles.get(name))
        for batch in batches:
            ids = [codec.encode(text or "") for text in batch.column(1).to_pylist()]
            texts = pa.array(map(codec.decode, ids), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.list_(pa.int32())), texts], [id_col, "ids", "decoded"]
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, ids array<int>, decoded string")


def round_trip_digests(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token count and SHA-256 of the ids and of the decoded text of each document.

    The same encoding as ``encode_documents``, with ids and texts reduced to
    digests where they are made, for comparing corpora without moving them.
    """
    name = share_tokenizer(docs, tokenizer)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = BytePairCodec(SparkFiles.get(name))
        decimal = {i: str(i) for i in codec.bytes_of}
        for batch in batches:
            rows = []
            for text in batch[text_col]:
                ids = codec.encode(text or "")
                written = ",".join(map(decimal.__getitem__, ids)).encode()
                decoded = codec.decode(ids).encode()
                rows.append((len(ids), hashlib.sha256(written).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, id_col, batch[id_col].to_numpy())
            yield out

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(id_col, text_col).mapInPandas(run, schema)
