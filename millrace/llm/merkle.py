"""Merkle manifest of a dataset: one digest that vouches for every row.

Rows are leaves of one tree per group, whose roots are the leaves of a last
tree.  A node is the digest of up to ``FAN_OUT`` consecutive ones.  Trees are
cut into aligned blocks of some levels; a task builds a block, and the
blocks' roots are the leaves of the next, far smaller table of blocks.

Trees are persistent: changing a leaf makes a new version, which copies only
the nodes above the leaf and shares all others.  Its root tells whether a row
is still the one that the manifest was made from.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.numbering import number_in_groups
from millrace.session import ensure_checkpoint_dir

FAN_OUT = 3
#: Siblings left and right of a branch, from the bottom up.
PATH = "array<struct<left: string, right: string>>"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def join_digests(digests: list[str]) -> str:
    """The digest of a node over the digests below it."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


class BlockTree:
    """The nodes of one block, level by level; versions share them and never change them."""

    def __init__(self, leaves: list[str], total: int, levels: int) -> None:
        """``total``: leaves of the whole tree.  A tree that fits in one block ends where one node is left."""
        whole = total <= FAN_OUT**levels
        self.levels = [leaves]
        while len(self.levels[-1]) > 1 if whole else len(self.levels) <= levels:
            below = self.levels[-1]
            self.levels.append([join_digests(below[i : i + FAN_OUT]) for i in range(0, len(below), FAN_OUT)])

    @property
    def root(self) -> str:
        return self.levels[-1][0]

    def siblings(self, leaf: int) -> list[tuple[str, str]]:
        """For each level, the digests left and right of the leaf's own branch."""
        found = []
        for nodes in self.levels[:-1]:
            first = leaf - leaf % FAN_OUT
            found.append(("".join(nodes[first:leaf]), "".join(nodes[leaf + 1 : first + FAN_OUT])))
            leaf //= FAN_OUT
        return found


def copy_path(digest: str, siblings: list[tuple[str, str]]) -> str:
    """The root of the version in which a leaf has this digest: only its ancestors are made anew."""
    for left, right in siblings:
        digest = join_digests([left, digest, right])
    return digest


def _store_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """Aligned blocks of (tree, position, total, digest and more): their nodes in order, and the root of each."""
    more = [c for c in nodes.columns if c not in ("tree", "position", "total")]
    blocks = (
        nodes.withColumn("block", F.floor(F.col("position") / FAN_OUT**levels))
        .groupBy("tree", "block", "total")
        .agg(F.array_sort(F.collect_list(F.struct("position", *more))).alias("nodes"))
    )

    @F.pandas_udf("string")
    def root(digests: pd.Series, total: pd.Series) -> pd.Series:
        return pd.Series([BlockTree(list(d), n, levels).root for d, n in zip(digests, total)], dtype=object)

    return blocks.withColumn("root", root.asNondeterministic()("nodes.digest", "total")).checkpoint()


def _above(blocks: DataFrame, levels: int) -> DataFrame:
    """For each block (``_tree``, ``_block``) the siblings above it, as ``path``, and its tree's root, as ``top``."""
    heads = blocks.select("tree", "block", "total", "root")
    if heads.where(F.col("total") > FAN_OUT**levels).isEmpty():
        path = F.array().cast(PATH).alias("path")
        return heads.select(F.col("tree").alias("_tree"), F.col("block").alias("_block"), path, F.col("root").alias("top"))
    total = F.ceil(F.col("total") / FAN_OUT**levels).alias("total")
    nodes = heads.select("tree", F.col("block").alias("position"), total, F.col("root").alias("digest"))
    return _paths(nodes, levels).withColumnsRenamed({"tree": "_tree", "position": "_block"})


def _paths(nodes: DataFrame, levels: int) -> DataFrame:
    """For each node (tree, position) the siblings up to its tree's root, as ``path``, and that root, as ``top``."""
    blocks = _store_blocks(nodes, levels)

    @F.pandas_udf(f"array<{PATH}>")
    def within(digests: pd.Series, total: pd.Series) -> pd.Series:
        found = []
        for nodes, n in zip(digests, total):
            tree = BlockTree(list(nodes), n, levels)
            found.append([[{"left": a, "right": b} for a, b in tree.siblings(i)] for i in range(len(nodes))])
        return pd.Series(found, dtype=object)

    joined = _with_path(blocks, _above(blocks, levels))
    each = joined.select(
        "tree", "path", "top", F.explode(F.arrays_zip("nodes.position", within("nodes.digest", "total").alias("within"))).alias("node")
    )
    return each.select("tree", F.col("node.position"), F.concat("node.within", "path").alias("path"), "top").checkpoint()


def _with_path(blocks: DataFrame, above: DataFrame) -> DataFrame:
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block"))
    return blocks.join(above, same).drop("_tree", "_block")


def verify(
    rows: DataFrame,
    id_col: str = "doc_id",
    group_col: str = "source",
    digest_col: str = "leaf",
    now_col: str = "leaf_now",
    levels: int = 7,
) -> DataFrame:
    """Check every row against the manifest of all rows.

    The manifest is built from ``digest_col``; ``now_col`` is the digest that
    the row has today.  Returns per row ``id_col``, ``leaf``, ``subroot`` (of
    its group), ``root`` (of the whole manifest), ``proof_sha256`` (digest of
    all siblings on the way to the root), ``folded_root`` (the root of the
    version with today's digest) and ``verified`` (whether the two roots agree).

    Leaves ascend by id within a group, and groups by name; nulls come first
    and form a group of their own.  Rows of equal ids are ordered by digest.  A
    row whose digest of today is null has no folded root and is not verified.
    ``levels`` is the height of a block: a task holds ``3**levels`` rows at once.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    leaves = rows.select(
        F.col(group_col).alias("tree"), F.col(id_col).alias("id"), F.col(digest_col).alias("digest"), F.col(now_col).alias("now")
    ).checkpoint()  # sorting reads its input twice, and texts are to be digested once
    blocks = _store_blocks(number_in_groups(leaves, "tree", ["id", "digest"]), levels)
    above = _above(blocks, levels).checkpoint()
    # One row per group: the trees of the groups become the leaves of the last tree.
    groups = above.where(F.col("_block") == 0).select(F.col("_tree").alias("group"), F.col("top").alias("digest"))
    last = number_in_groups(groups.withColumn("tree", F.lit(0)), "tree", ["group"])
    last = _paths(last.drop("group"), levels).join(last.select("group", F.col("position").alias("_at")), F.col("position") == F.col("_at"))
    last = last.select("group", F.col("path").alias("group_path"), F.col("top").alias("manifest")).checkpoint()
    above = above.join(last, F.col("_tree").eqNullSafe(F.col("group"))).select(
        "_tree", "_block", F.concat("path", "group_path").alias("path"), "top", "manifest"
    )

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                tree = BlockTree(list(row.leaf), row.total, levels)
                above = [(p["left"], p["right"]) for p in row.path]
                upper = "".join(a + b for a, b in above)
                proofs, folded = [], []
                for i, now in enumerate(row.now):
                    siblings = tree.siblings(i)
                    proofs.append(join_digests([*(a + b for a, b in siblings), upper]))
                    folded.append(None if now is None else copy_path(now, siblings + above))
                yield pd.DataFrame({
                    id_col: row.id, "leaf": row.leaf, "subroot": row.top, "root": row.manifest,
                    "proof_sha256": proofs, "folded_root": folded, "verified": [x == row.manifest for x in folded],
                })

    packed = _with_path(blocks, above).select(
        F.col("nodes.id").alias("id"), F.col("nodes.digest").alias("leaf"), F.col("nodes.now").alias("now"),
        "total", "path", "top", "manifest",
    )
    id_type = rows.schema[id_col].dataType.simpleString()
    return packed.mapInPandas(
        audit,
        f"`{id_col}` {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean",
    )
