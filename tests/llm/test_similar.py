"""Candidate pairs of near-identical documents."""

import numpy as np

from klimspark.llm import similar


def test_every_similar_pair_of_a_tile_is_likely(spark):
    random = np.random.default_rng(7)
    rows, pairs = [], set()
    for tile in range(40):
        shingles = random.integers(0, 2**63, 158, dtype=np.uint64)
        # 136 of 158 shingles are shared: 86 percent.
        for member, own in enumerate((shingles[:147], shingles[11:])):
            name = 2 * tile + member
            rows.append((tile, name, name, 2, len(own), similar._bitmap(own).tolist()))
        pairs.add((2 * tile, 2 * tile + 1))
    members = spark.createDataFrame(rows, "tile bigint, `set` bigint, root bigint, size bigint, n bigint, bits array<bigint>")
    assert set(map(tuple, similar._across(members, 85).collect())) == pairs


def test_few_links_are_followed_in_few_tasks(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    few = spark.conf.get("spark.sql.shuffle.partitions")
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = similar._connected(spark.createDataFrame(links, "a bigint, b bigint"))
        assert found.rdd.getNumPartitions() <= 8
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", few)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    assert dict(map(tuple, found.collect())) == {i: 0 for i in range(1, 41)} | {b: 100 for a, b in links if a == 100}


def test_few_pairs_are_tried_for_each_set_of_a_tile(spark):
    members = spark.createDataFrame([(1, i, i) for i in range(500)], "tile bigint, `set` bigint, root bigint")
    assert 499 <= sum(similar._stars(members, seeds).count() for seeds in similar._CENTRES) <= 3 * 500
