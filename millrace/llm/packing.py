"""Packing of tokenised documents into sequences of fixed length.

Long documents are cut into pieces.  Pieces are packed best-fit in each
partition; nearly full sequences are final, and the others travel up a tree of
ever fewer partitions, where whole sequences are packed into each other as if
they were pieces.  Only underfull sequences move, and only their piece lists.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.bpe import PIECES, BytePairCodec, share_tokenizer
from millrace.session import SMALL_BATCHES, ensure_checkpoint_dir, session_settings

#: Partitions whose underfull sequences meet in one partition of the next round.
FAN_IN = 8


def load_encoder(codec: BytePairCodec) -> tiktoken.Encoding:
    """A fast encoder with the vocabulary of a codec and equal ids."""
    special = codec.special
    ranks = {token: i for i, token in codec.bytes_of.items() if i not in special.values()}
    return tiktoken.Encoding(
        "byte_bpe", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens=special
    )


def cut_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each text, add ``end_id`` and cut it into pieces of ``capacity`` tokens.

    Only documents longer than that are cut; their first piece takes what is
    left over.  Null texts count as empty and give one piece of one token.
    Returns ``id_col``, ``piece``, ``start``, ``length`` and ``ids_crc32`` (of
    the ids as little-endian unsigned 32-bit numbers).
    """
    name = share_tokenizer(docs, tokenizer)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = BytePairCodec(SparkFiles.get(name))
        encoder = load_encoder(codec)

        def encode(text: str) -> list[int]:
            try:
                return encoder.encode(text, allowed_special="all")
            except ValueError:  # its pattern gives up on very long runs of white space
                return codec.encode(text)

        for batch in batches:
            rows = []
            for row, text in enumerate(batch[text_col]):
                ids = np.array([*encode(text or ""), end_id], "<u4")
                first = len(ids) % capacity or capacity
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    rows.append((row, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            out = pd.DataFrame(rows, columns=["row", "piece", "start", "length", "ids_crc32"])
            out.insert(0, id_col, batch[id_col].take(out.pop("row")).to_numpy())
            yield out

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, piece int, start long, length long, ids_crc32 long"
    return docs.select(id_col, text_col).mapInPandas(cut, schema)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin of each item, and the space left in each bin.

    Items go, largest first, to the fullest bin that still has room.  Bins are
    kept by the space they have left, and the spaces in use are bits of one
    integer, so that the best bin is found in constant time.
    """
    bins_with: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces, left = 0, []
    where = np.empty(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable"):
        size = int(sizes[item])
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            chosen = bins_with[space].pop()
            if not bins_with[space]:
                spaces &= ~(1 << space)
        else:
            space, chosen = capacity, len(left)
            left.append(0)
        where[item] = chosen
        left[chosen] = space - size
        bins_with[space - size].append(chosen)
        spaces |= 1 << (space - size)
    return where, np.array(left, np.int64)


def pack(pieces: DataFrame, capacity: int = 1024, slack: int = 4) -> DataFrame:
    """Assign each piece (with a ``length`` of at most ``capacity``) to a sequence and a place in it.

    Adds ``sequence_id`` and ``offset``; sequences have no gaps.  A sequence
    with at most ``slack`` free tokens is final.  The number of rounds grows
    with the logarithm of the number of partitions.

    Two open sequences of one partition never fit together, so at most one of
    them is half empty.  Only such a sequence can be put into another, and so
    no more sequences than there are partitions can ever take one in: each
    partition passes on that many, its emptiest, and the others are final.
    Repeated pieces are packed like any others; a null length counts as 0.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    # Pieces are stored once: packing must see the same rows when a task is repeated.
    pieces = pieces.drop("sequence_id", "offset")
    with session_settings(pieces.sparkSession, SMALL_BATCHES):
        pieces = pieces.withColumn("_item", F.monotonically_increasing_id()).checkpoint()
    item = F.struct(F.col("_item").alias("item"), F.lit(0).cast("long").alias("offset"))
    bins = pieces.select(F.coalesce("length", F.lit(0)).alias("used"), F.array(item).alias("items"))
    schema = "used long, items array<struct<item: long, offset: long>>, final boolean"

    def merge(last: bool, most_open: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sizes: list[int] = []
            contents: list[tuple[np.ndarray, np.ndarray]] = []
            for batch in batches:
                sizes += batch["used"].to_list()
                for items in batch["items"]:
                    pairs = [(x["item"], x["offset"]) for x in items]
                    contents.append(tuple(np.array(pairs, np.int64).T))
            if not sizes:
                return
            where, left = best_fit(np.array(sizes), capacity)
            final = (left <= slack) | last
            if np.count_nonzero(~final) > most_open:
                fullest = np.argsort(np.where(final, -1, left), kind="stable")
                final[fullest[: len(left) - most_open]] = True
            order = np.argsort(where, kind="stable")
            starts = np.searchsorted(where[order], np.arange(len(left) + 1))
            for first in range(0, len(left), 10_000):
                rows = []
                for b in range(first, min(first + 10_000, len(left))):
                    at, items = 0, []
                    for i in order[starts[b] : starts[b + 1]]:
                        ids, offsets = contents[i]
                        items += [{"item": x, "offset": at + y} for x, y in zip(ids.tolist(), offsets.tolist())]
                        at += sizes[i]
                    rows.append((at, items, bool(final[b])))
                yield pd.DataFrame(rows, columns=["used", "items", "final"])

        return run

    finished = []
    partitions = bins.rdd.getNumPartitions()
    while True:
        packed = bins.mapInPandas(merge(partitions <= 1, partitions), schema).checkpoint()
        finished.append(packed.where("final").select("items"))
        if partitions <= 1:
            break
        partitions = -(-partitions // FAN_IN)
        bins = packed.where("not final").select("used", "items").repartition(partitions)
    sequences = finished[0]
    for more in finished[1:]:
        sequences = sequences.unionByName(more)
    placed = (
        sequences.withColumn("sequence_id", F.monotonically_increasing_id())
        .select("sequence_id", F.explode("items").alias("at"))
        .select("sequence_id", F.col("at.item").alias("_item"), F.col("at.offset").alias("offset"))
    )
    return pieces.join(placed, "_item").drop("_item")
