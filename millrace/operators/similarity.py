"""Exact set-similarity join by prefix filtering.

Sets are compared under one global token order, rarest first.  Two sets that
differ in at most ``d`` tokens of ``A`` share a token among the first ``d + 1``
of ``A`` (Bayardo, Ma and Srikant, "Scaling up all pairs similarity search",
2007).  Sets that share such a token and are of like size meet in a join.

A few tokens shared by chance would make most meetings useless, and their number
grows with the square of the table.  Every set therefore carries a short sketch:
each token flips one of 256 bits, so two sketches differ in no more bits than the
sets differ in tokens.  The join compares sketches as sets meet, and only
pairs that may be similar leave it.  These are verified on all their tokens, so
the result equals the all-pairs answer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.relational import number_rows
from millrace.session import stored

#: Sketches have this many words of 64 bits.
SKETCH_WORDS = 4


def _sketch(ranks: str) -> list[Column]:
    """One column per word: the parity of the tokens that fall on each bit."""
    bit = "shiftleft(1L, cast(r div {n} % 64 as int))"
    fold = "aggregate({ranks}, 0L, (bits, r) -> if(r % {n} = {word}, bits ^ " + bit + ", bits))"
    return [
        F.expr(fold.format(ranks=ranks, n=SKETCH_WORDS, word=word)).alias(f"bits{word}")
        for word in range(SKETCH_WORDS)
    ]


def jaccard_pairs(sets: DataFrame, threshold_num: int = 4, threshold_den: int = 5) -> DataFrame:
    """Pairs ``(ida, idb, jaccard)`` with ``ida < idb`` and Jaccard at least
    ``threshold_num / threshold_den``.

    ``sets`` holds ``(id, toks)`` with ``toks`` a non-empty array of distinct
    strings and ``id`` any orderable column (a struct of key columns works).
    """
    t_num, t_den = threshold_num, threshold_den
    sets = stored(sets.select("id", "toks", F.monotonically_increasing_id().alias("n_id")))
    members = sets.select("n_id", F.explode("toks").alias("tok"))
    freq = members.groupBy("tok").agg(F.count(F.lit(1)).alias("f"))
    order = stored(number_rows(freq, [F.col("f"), F.col("tok")], "rank").select("tok", "rank"))
    ranked = members.join(order.hint("merge"), "tok").groupBy("n_id").agg(F.array_sort(F.collect_list("rank")).alias("ranks"))
    ranked = stored(ranked.withColumn("n", F.size("ranks")))

    def meetings(side: str, least_shared: Column, size_classes: Column) -> DataFrame:
        """A row for each of the first tokens, one of which any partner shares, and each size class of partners."""
        rows = ranked.select("n_id", "n", F.slice("ranks", 1, F.col("n") - least_shared + 1).alias("first"), *_sketch("ranks"))
        rows = rows.withColumn("size_class", F.explode(size_classes)).withColumn("rank", F.explode("first")).drop("first")
        return rows.select("rank", "size_class", *(F.col(c).alias(f"{c}_{side}") for c in rows.columns if c not in ("rank", "size_class")))

    def size_class(n: Column) -> Column:
        return F.floor(F.log(1.25, n))

    def up(num: Column, den: int) -> Column:
        return F.floor((num + (den - 1)) / den).cast("int")

    # The smaller set of a pair shares most of its tokens, the larger at least the threshold's part.
    n = F.col("n")
    small = meetings("a", up(n * (2 * t_num), t_num + t_den), F.array(size_class(n)))
    large = meetings("b", up(n * t_num, t_den), F.sequence(size_class(up(n * t_num, t_den)), size_class(n)))
    na, nb = F.col("n_a"), F.col("n_b")
    differ = reduce(Column.__add__, (F.bit_count(F.col(f"bits{w}_a").bitwiseXOR(F.col(f"bits{w}_b"))) for w in range(SKETCH_WORDS)))
    may_match = (
        ((na < nb) | ((na == nb) & (F.col("n_id_a") < F.col("n_id_b"))))
        & (na * t_den >= nb * t_num)
        & (differ * (t_den + t_num) <= (na + nb) * (t_den - t_num))
    )
    met = small.join(large, ["rank", "size_class"]).where(may_match).select("n_id_a", "n_id_b").distinct()
    a, b = (ranked.select(F.col("n_id").alias(f"n_id_{x}"), F.col("ranks").alias(f"ranks_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("ranks_a", "ranks_b"))
    scored = met.join(a, "n_id_a").join(b, "n_id_b").select(
        "n_id_a", "n_id_b", shared.alias("shared"), (F.size("ranks_a") + F.size("ranks_b") - shared).alias("all")
    )
    found = scored.where(F.col("shared") * t_den >= F.col("all") * t_num)
    ids_a, ids_b = (sets.select(F.col("n_id").alias(f"n_id_{x}"), F.col("id").alias(f"id_{x}")) for x in "ab")
    return found.join(ids_a, "n_id_a").join(ids_b, "n_id_b").select(
        F.least("id_a", "id_b").alias("ida"),
        F.greatest("id_a", "id_b").alias("idb"),
        (F.col("shared").cast("double") / F.col("all")).alias("jaccard"),
    )
