"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from klimspark.session import checkpointed


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its group, for all nodes but the roots.

    ``links`` has the columns ``a`` and ``b``, of any type that has an order;
    each link is needed in one direction only.  In every round, nodes hand
    their neighbours the smallest one they know (alternating large and small
    stars), so a chain's length at least halves and the links never grow in
    number.
    """
    pairs = checkpointed(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    before = None
    while (state := _state(pairs)) != before:
        before = state
        both = pairs.union(pairs.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("root"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), "root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        moved = large.join(least, "node").where("root <> least").select("root", "least")
        pairs = checkpointed(least.union(moved).toDF("node", "root").distinct())
    return pairs


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
