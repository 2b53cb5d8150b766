"""A Merkle manifest of a dataset: one root digest, and a short proof per row.

Rows are leaves.  The leaves of a group (say, a source) stand in key order
and form a tree in which every ``WIDTH`` consecutive nodes have one parent;
the groups' roots, in group order, form one more such tree with the
dataset's root.

Only every ``STRIDE``-th level of a tree is stored.  A node of a stored level
and the up to ``WIDTH ** STRIDE`` nodes of the stored level below it are an
aligned subtree, small enough for one row.  A proof regenerates the levels
inside each subtree on the way up, takes the siblings and forgets the rest.

Digests are SHA-256 as lower-case hex; a parent is the digest of its
children's hex texts, concatenated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from klimspark.session import checkpointed

WIDTH, STRIDE = 3, 4
_SPAN = WIDTH**STRIDE

_STEPS = "array<struct<left: string, right: string>>"
_STEP = pa.struct([("left", pa.string()), ("right", pa.string())])


def row_digest(columns: list[str | Column]) -> Column:
    """The digest of a row: each value as ``-`` if null, else its UTF-8 byte count, ``:`` and its text."""
    parts = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings of its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings of a proof, in its order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _parents(nodes: list[str]) -> list[str]:
    return [hashlib.sha256("".join(nodes[i : i + WIDTH]).encode()).hexdigest() for i in range(0, len(nodes), WIDTH)]


def _top(nodes: list[str], levels: int) -> str:
    for _ in range(levels):
        nodes = _parents(nodes)
    return nodes[0]


def _paths(nodes: list[str], levels: int) -> list[list[dict[str, str]]]:
    """For each node, its siblings on every level up to the subtree's top."""
    every = [nodes]
    while len(every) <= levels:
        every.append(_parents(every[-1]))
    found = []
    for place in range(len(nodes)):
        steps = []
        for level in every[:levels]:
            first = place - place % WIDTH
            steps.append({"left": "".join(level[first:place]), "right": "".join(level[place + 1 : first + WIDTH])})
            place //= WIDTH
        found.append(steps)
    return found


def _tops(nodes: pa.Array, levels: pa.Array) -> pa.Array:
    return pa.array(map(_top, nodes.to_pylist(), levels.to_pylist()), pa.string())


def _all_paths(nodes: pa.Array, levels: pa.Array) -> pa.Array:
    return pa.array(map(_paths, nodes.to_pylist(), levels.to_pylist()), pa.list_(pa.list_(_STEP)))


def _levels(count: Column) -> Column:
    """Levels from ``count`` nodes up to the next stored level, or to the tree's root."""
    return sum((F.when(count > WIDTH**i, 1).otherwise(0) for i in range(STRIDE)), F.lit(0))


def _placed(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Adds each row's ``place`` in its group and the group's ``count``.

    Rows are sorted over the whole cluster; then only one count per group
    and partition is summed up, so a group of any size is never in one task.
    """
    order = (group, *order)
    part = F.shiftright("place", 33)  # the id holds the partition and the place in it
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    ordered = checkpointed(ordered.withColumn("part", part))
    runs = ordered.groupBy(group, "part").agg(F.min("place").alias("first"), F.count("*").alias("run"))
    whole = Window.partitionBy(group)
    before = F.sum("run").over(whole.orderBy("part")) - F.col("run")
    runs = runs.select(group, "part", (before - F.col("first")).alias("shift"), F.sum("run").over(whole).alias("count"))
    return ordered.join(runs, [group, "part"]).withColumn("place", F.col("place") + F.col("shift")).drop("part", "shift")


def _subtrees(nodes: DataFrame) -> DataFrame:
    """One row per aligned subtree: its ``members`` in order and how many levels they rise."""
    others = [c for c in nodes.columns if c not in ("tree", "place", "count")]
    members = F.array_sort(F.collect_list(F.struct("place", *others)))
    grouped = nodes.groupBy("tree", F.floor(F.col("place") / _SPAN).alias("above")).agg(F.any_value("count").alias("count"), members.alias("members"))
    return grouped.withColumn("levels", _levels(F.col("count")))


def _write_levels(nodes: DataFrame, path: str) -> int:
    """Write each stored level above the given one; returns how many levels are stored."""
    spark, level = nodes.sparkSession, 0
    while nodes.where("count > 1").limit(1).count():
        level += 1
        above = _subtrees(nodes.where("count > 1")).select(
            "tree", F.col("above").alias("place"), F.ceil(F.col("count") / _SPAN).alias("count"), F.arrow_udf(_tops, "string")("members.node", "levels").alias("node")
        )
        above.write.parquet(f"{path}/level={level}")
        nodes = spark.read.parquet(f"{path}/level={level}")
    return level


def write_manifest(rows: DataFrame, path: str, key: str, group: str, digest: Column, kept: Sequence[Column] = ()) -> None:
    """Write a new manifest of the rows at ``path``.

    ``digest`` is a row's leaf (see ``row_digest``).  Leaves stand in order
    of ``key`` within ``group``, null first; rows that repeat a key are
    leaves each, in order of their digests.  ``kept`` are further columns to
    store beside the leaves.  A null group is a group of its own.  Without
    rows the manifest is empty and has no root.
    """
    spark = rows.sparkSession
    # A null group comes first and differs from one without a name.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(F.col(key).alias("key"), tree.alias("tree"), digest.alias("node"), F.struct(*kept).alias("kept"))
    _placed(leaves, "tree", "key", "node").write.parquet(f"{path}/leaves")
    leaves = spark.read.parquet(f"{path}/leaves")
    levels = _write_levels(leaves.select("tree", "place", "count", "node"), f"{path}/trees")
    roots = leaves.where("count = 1").select("tree", "node")
    for level in range(1, levels + 1):
        roots = roots.union(spark.read.parquet(f"{path}/trees/level={level}").where("count = 1").select("tree", "node"))
    tops = _placed(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), "tree", "name")
    tops.write.parquet(f"{path}/groups")
    upper = _write_levels(spark.read.parquet(f"{path}/groups").select("tree", "place", "count", "node"), f"{path}/root")
    spark.createDataFrame([(levels, upper)], "levels int, group_levels int").coalesce(1).write.parquet(f"{path}/height")


def _proved(nodes: DataFrame, path: str, levels: int, tails: DataFrame) -> DataFrame:
    """All columns of the nodes but ``count``, each node's ``proof``, and the columns of ``tails``.

    ``tails`` has one row per tree with the proof that goes on from the tree's
    root.  Stored levels are walked from the top down.
    """
    spark = nodes.sparkSession
    known = [F.col(c) for c in tails.columns if c not in ("tree", "proof")]
    above = None
    for level in [*(spark.read.parquet(f"{path}/level={i}") for i in range(levels, 0, -1)), nodes]:
        own = [F.col(c) for c in level.columns if c not in ("tree", "count")]
        found = level.where("count = 1").join(tails, "tree").select("tree", *own, "proof", *known)
        if above is not None:
            inner = _subtrees(level.where("count > 1")).withColumn("paths", F.arrow_udf(_all_paths, f"array<{_STEPS}>")("members.node", "levels"))
            inner = inner.join(above.select("tree", F.col("place").alias("above"), "proof", *known), ["tree", "above"])
            inner = inner.select("tree", "proof", *known, F.inline(F.arrays_zip("members", "paths")))
            inner = inner.select("tree", "members.*", F.concat("paths", "proof").alias("proof"), *known)
            found = found.unionByName(inner)
        above = found
    return above


def read_proofs(spark: SparkSession, path: str) -> DataFrame:
    """Every leaf of a manifest with its proof.

    Columns: ``key``, ``leaf``, ``subroot`` (its group's root), ``root``,
    ``proof`` (per level, the digests left and right of the node) and ``kept``
    (a struct of the kept columns).
    """
    height = spark.read.parquet(f"{path}/height").first()
    groups = spark.read.parquet(f"{path}/groups")
    top = spark.read.parquet(f"{path}/root/level={height.group_levels}") if height.group_levels else groups
    tails = top.where("count = 1").select("tree", F.col("node").alias("root"), F.array().cast(_STEPS).alias("proof"))
    proved = _proved(groups, f"{path}/root", height.group_levels, tails)
    tails = checkpointed(proved.select(F.col("name").alias("tree"), F.col("node").alias("subroot"), "root", "proof"))
    found = _proved(spark.read.parquet(f"{path}/leaves"), f"{path}/trees", height.levels, tails)
    return found.select("key", F.col("node").alias("leaf"), "subroot", "root", "proof", "kept")
