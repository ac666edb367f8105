"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import checkpoint_root


def _mark(links: DataFrame) -> tuple:
    """A count and combined hashes that tell two sets of distinct links apart, however many there are."""
    return tuple(links.agg(F.count("*"), *(F.bit_xor(F.xxhash64("u", "v", F.lit(seed))) for seed in (1, 2))).first())


def component_roots(links: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``node, root``: the smallest node connected to each node by a chain of links ``u, v``, for every node
    that has a link to another.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) turn every component into a star around
    its smallest node in O(log^2 n) rounds.  Each round is two grouped minima and two joins, and its links
    are checkpointed to the shared folder.  Raises when ``max_rounds`` rounds don't suffice.
    """
    checkpoint_root(links.sparkSession)
    links = (links.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
             .where(F.col("u") != F.col("v")).distinct().checkpoint())
    mark = _mark(links)
    for _ in range(max_rounds):
        if not mark[0]:
            break
        # Large star: every neighbour above u points to the smallest node around u.
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        large = (both.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("m").alias("u"), "v")
                 .where(F.col("u") != F.col("v")).distinct())
        # Small star: every node and its smaller neighbours point to the smallest of them.
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        links = (large.join(least, "v").select(F.col("m").alias("u"), F.col("u").alias("v"))
                 .unionByName(least.select(F.col("m").alias("u"), "v"))
                 .where(F.col("u") != F.col("v")).distinct().checkpoint())
        before, mark = mark, _mark(links)
        if mark == before:
            break
    else:
        raise RuntimeError(f"components didn't settle in {max_rounds} rounds")
    return links.select(F.col("v").alias("node"), F.col("u").alias("root")).unionByName(
        links.select(F.col("u").alias("node"), F.col("u").alias("root")).distinct())
