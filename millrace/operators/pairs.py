"""Co-occurrence counts of item pairs within groups (sessions, baskets).

The count of a pair is the number of groups holding both items, so every
co-occurring pair has to be counted once per group; two measures keep that
affordable at scale:

* **Exact pruning.** A pair's count is at most the group count of each of
  its items, so items in fewer than ``min_count`` groups can never reach a
  pair count of ``min_count`` and are dropped before pairing.  For a top-k
  of pairs the bound is found first from the exact counts of pairs among
  the most frequent items.
* **Split hot groups.** A group holding a large share of all rows would put
  all of its pairs in one join task.  A group of more than ``block_items``
  items is cut into blocks of about half as many by a hash of the item and
  every two blocks are joined separately, so a task's work is bounded however
  large the group.  Smaller groups are not replicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.relational import ranked_top_k
from millrace.session import stored

#: Pairs that one task makes and counts, about; they take some 100 MB.
PAIRS_OF_TASK = 1_000_000

#: Up to so many groups that are cut into blocks are sent to every task; more of them are joined by a shuffle.
FEW_GROUPS = 10_000


def baskets(df: DataFrame, group: str, item: str) -> DataFrame:
    """Distinct (group, item) rows: each group's set of items."""
    return df.select(F.col(group).alias("g"), F.col(item).alias("i")).where(
        F.col("g").isNotNull() & F.col("i").isNotNull()
    ).distinct()


def item_support(b: DataFrame) -> DataFrame:
    """Number of groups holding each item: ``(i, n)``."""
    return b.groupBy("i").agg(F.count(F.lit(1)).alias("n"))


def _group_sizes(b: DataFrame, block_items: int) -> DataFrame:
    n = F.count(F.lit(1))
    nblk = F.when(n > block_items, F.ceil(2 * n / block_items)).otherwise(1)
    return stored(b.groupBy("g").agg(nblk.alias("nblk"), (n * (n - 1) / 2).alias("pairs")))


def pair_counts(b: DataFrame, min_count: int = 1, block_items: int = 5_000) -> DataFrame:
    """``(a, b, together)`` for every unordered pair ``a < b`` of items that
    share at least ``min_count`` groups."""
    # Rare items still count here, as leaving them out takes a shuffle that is then needed only once.
    sizes = _group_sizes(b, block_items)
    split = F.col("nblk") > 1
    total = sizes.agg(F.coalesce(F.sum("pairs"), F.lit(0)).alias("pairs"), F.count_if(split).alias("split")).first()
    # A task's memory depends on the pairs that it makes, of which its input's size says little.
    tasks = int(total.pairs // PAIRS_OF_TASK) + b.sparkSession.sparkContext.defaultParallelism
    if min_count > 1:
        keep = item_support(b).where(F.col("n") >= min_count).select("i")
        b = b.join(keep, "i", "left_semi")
    large = sizes.where(split).select("g", "nblk")
    nblk = F.coalesce("nblk", F.lit(1))
    blocks = b.join(F.broadcast(large) if total.split <= FEW_GROUPS else large, "g", "left").select(
        "g", "i", F.pmod(F.xxhash64("i"), nblk).alias("blk"), F.explode(F.sequence(F.lit(0), nblk - 1)).alias("other")
    )
    # Both sides of the join are the same rows, so that Spark shuffles them once.
    keys = ["g", "low", "high"]
    dealt = blocks.select(
        "g", "i", "blk", F.least("blk", "other").alias("low"), F.greatest("blk", "other").alias("high")
    ).repartition(tasks, *keys)
    left = dealt.select(*keys, F.col("i").alias("a"), F.col("blk").alias("bl"))
    right = dealt.select(*keys, F.col("i").alias("b"), F.col("blk").alias("br"))
    # Two items of one block meet wherever the block goes, and count where it meets itself.
    once = (F.col("bl") != F.col("br")) | (F.col("low") == F.col("high"))
    pairs = left.join(right, keys).where((F.col("a") < F.col("b")) & once)
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))
    return counts.where(F.col("together") >= min_count) if min_count > 1 else counts


def top_pairs(b: DataFrame, k: int, probe_items: int = 200, **kw) -> DataFrame:
    """The ``k`` pairs shared by most groups, ranked (count desc, a, b).

    The exact counts of pairs among the ``probe_items`` most frequent items
    give a lower bound on the k-th best count; only items reaching that
    bound are paired in full, which returns exactly the same top k.
    """
    support = item_support(b)
    probe = ranked_top_k(support, probe_items, [F.desc("n"), F.asc("i")]).select("i")
    probe_counts = pair_counts(b.join(F.broadcast(probe), "i", "left_semi"), **kw)
    kth = ranked_top_k(probe_counts, k, [F.desc("together"), F.asc("a"), F.asc("b")]).where(
        F.col("rank") == k
    )
    bound = F.coalesce(kth.select("together").scalar(), F.lit(1))
    keep = support.where(F.col("n") >= bound).select("i")
    counts = pair_counts(b.join(keep, "i", "left_semi"), **kw)
    return ranked_top_k(counts, k, [F.desc("together"), F.asc("a"), F.asc("b")])


def both_directions(pairs: DataFrame) -> DataFrame:
    """Each unordered pair as the two ordered pairs ``(a, b)`` and ``(b, a)``."""
    rest = [c for c in pairs.columns if c not in ("a", "b")]
    return pairs.select(F.stack(F.lit(2), "a", "b", "b", "a").alias("a", "b"), *rest)


def cosine(shared: Column, n_a: Column, n_b: Column) -> Column:
    """Cosine similarity of two sets from their overlap and sizes."""
    return shared / F.sqrt(n_a.cast("double") * n_b.cast("double"))
