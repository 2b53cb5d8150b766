"""Nearest vectors against comparing all of them."""

import numpy as np

from klimspark.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score int, key string"


def exact(ids, vectors, asked, count):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    result = {}
    for i in asked:
        cosine = np.round(unit @ unit[i], 12)
        result[int(ids[i])] = [int(ids[j]) for j in np.lexsort((ids, -cosine)) if j != i][:count]
    return result


def found(rows, queries, **options):
    result = {}
    for r in sorted(neighbours.nearest(rows, queries, **options).collect(), key=lambda r: (r.query_id, r.rank)):
        result.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(result[r.query_id])
    return result


def test_recall_on_clustered_and_random_vectors(spark):
    random = np.random.default_rng(3)
    centres = random.standard_normal((40, 48))
    vectors = np.vstack([centres.repeat(40, 0) + 0.3 * random.standard_normal((1600, 48)), random.standard_normal((1400, 48))]).astype(np.float32)
    ids = np.arange(len(vectors))
    rows = spark.createDataFrame([(int(i), v.tolist(), 0, "") for i, v in zip(ids, vectors, strict=True)], SCHEMA).repartition(3)
    result = found(rows, rows.where("vec_id % 20 = 0"), sample_rows=500)
    truth = exact(ids, vectors.astype(float), range(0, len(ids), 20), 5)
    assert result.keys() == truth.keys()
    assert sum(len(set(result[i]) & set(truth[i])) for i in truth) >= 0.95 * 5 * len(truth)


def test_small_tables_ties_and_unusable_vectors(spark):
    nan, infinite = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [None, 1.0]), (8, [infinite, 1.0]), (9, []), (10, [1.0, 2.0, 3.0]), (None, [1.0, 0.0])]
    rows = spark.createDataFrame([(*r, 0, "") for r in rows], SCHEMA)
    result = found(rows, rows, neighbours=2)
    assert result == {0: [1, 2], 1: [0, 2], 2: [0, 1], 3: [0, 1]}
    assert neighbours.nearest(rows.limit(0), rows).count() == 0
    assert neighbours.nearest(rows.where("vec_id = 0"), rows.where("vec_id = 0")).count() == 0


def test_every_code_within_the_radius_is_found():
    random = np.random.default_rng(1)
    codes = random.integers(0, 2**16, (500, neighbours.TABLES), dtype=np.uint16)
    codes[250:] = codes[:250] ^ (1 << random.integers(0, 16, (250, neighbours.TABLES))).astype(np.uint16) * (random.random((250, neighbours.TABLES)) < 0.6)
    index = neighbours.SubstringIndex(codes)
    for i in range(0, 500, 25):
        differ = np.bitwise_count(codes ^ codes[i]).sum(1, dtype=int)
        for radius in (0, 3, 9, 16, 40, 130, 256):
            assert sorted(index.within(codes[i], radius)) == np.flatnonzero(differ <= radius).tolist()
