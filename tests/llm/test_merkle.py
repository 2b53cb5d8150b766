"""Manifests against a tree built in memory."""

import hashlib

import pytest
from pyspark.sql import functions as F

from klimspark.llm import merkle

SCHEMA = "id long, source string, text string, node int, place string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root and each leaf's siblings, level by level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(places):
            first = place - place % 3
            paths[i].append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 3])))
            places[i] = place // 3
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows):
    order = lambda r: (r[0] is not None, r[0] or 0, leaf(r[:3]))
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == source), key=order) for source in sources]
    trees = [tree([leaf(r[:3]) for r in group]) for group in groups]
    root, upper = tree([top for top, _ in trees])
    return sorted(
        (str(r[0]), leaf(r[:3]), subroot, root, path + above)
        for group, (subroot, paths), above in zip(groups, trees, upper, strict=True)
        for r, path in zip(group, paths, strict=True)
    )


def manifest(rows, scratch):
    merkle.write_manifest(rows, f"{scratch}/manifest", "id", "source", merkle.row_digest(["id", "source", "text"]), kept=[F.col("text")])
    return merkle.read_proofs(rows.sparkSession, f"{scratch}/manifest")


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 4, None: 1, "": 2}, {"é": 81, "b": 82, "c": 244, "": 3}, {str(i): 1 + i % 3 for i in range(90)}])
def test_proofs_equal_a_tree_in_memory(spark, scratch, sizes):
    rows = [(i, source, f"text {i}", 1, "clash") for source, n in sizes.items() for i in range(n)]
    found = manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), scratch).collect()
    assert sorted((str(r.key), r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found) == expected(rows)


def test_missing_values_repeats_and_long_texts(spark, scratch):
    rows = [(None, None, None, 1, ""), (None, None, "", 1, ""), (3, None, "x" * 200_000, 1, ""), (3, "a", "é\n", 1, ""), (3, "a", "é\n", 1, ""), (3, "a", "", 1, "")]
    found = manifest(spark.createDataFrame(rows, SCHEMA), scratch)
    assert sorted((str(r.key), r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found.collect()) == expected(rows)


def test_only_changed_rows_fail(spark, scratch):
    rows = spark.createDataFrame([(i, str(i % 2), f"text {i}", 1, "") for i in range(200)], SCHEMA)
    found = manifest(rows, scratch)
    changed = F.when(F.col("key") % 7 == 0, F.concat("kept.text", F.lit("!"))).otherwise(F.col("kept.text"))
    again = merkle.row_digest([F.col("key"), (F.col("key") % 2).cast("string"), changed])
    bad = found.where(merkle.fold(again, F.col("proof")) != F.col("root"))
    assert sorted(r.key for r in bad.collect()) == list(range(0, 200, 7))


def test_no_rows(spark, scratch):
    assert manifest(spark.createDataFrame([], SCHEMA), scratch).count() == 0
