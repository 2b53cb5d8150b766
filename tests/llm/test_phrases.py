"""Collocations against counting every phrase in memory.  All texts are made up."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from klimspark.llm import phrases

SCHEMA = "text string, lang string, phrase string, n int"


def brute_force(rows, support, best, percent):
    counts, words = defaultdict(Counter), Counter()
    for text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = tuple(re.findall("[^ \t]+", piece))
            words[lang] += len(found)
            counts[lang].update(found[i : i + n] for n in range(1, 5) for i in range(len(found) - n + 1))
    result = []
    for lang, count in counts.items():
        common = {p: a for p, a in count.items() if len(p) > 1 and a >= support}
        inside = {p[i:j] for p, a in common.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if p[i:j] != p and 100 * a >= percent * count[p[i:j]]}
        ranked = []
        for p, a in common.items():
            if p not in inside:
                score, cut = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p), count[p[:cut]], count[p[cut:]]))
        ranked.sort(key=lambda r: (*r[:2], r[2].encode()))
        result += [(lang, i, p, -a, left, right, words[lang], -score) for i, (score, a, p, left, right) in enumerate(ranked[:best], 1)]
    return sorted(result)


def found(spark, rows, **limits):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    return sorted(map(tuple, phrases.collocations(docs, **limits).collect()))


def test_equal_to_counting_all_phrases(spark):
    pick = random.Random(5)
    alphabet = ["Red", "red", "é", "the", "of", "x", "big  dog", "a\tb", ".", ",\n", "!", " "]
    rows = [(" ".join(pick.choices(alphabet, k=pick.randint(0, 60))), pick.choice(["en", "fr", None, "und", ""]), "clash", 1) for _ in range(400)]
    rows += [(None, "en", "", 1), ("", "de", "", 1), ("one word", "xx", "", 1), ("so it goes " * 30_000, "en", "", 1)] + [("same text here again", "fr", "", 1)] * 50
    for limits in ({"support": 30, "best": 2000, "inside_percent": 80}, {"support": 7, "best": 5, "inside_percent": 50}):
        expected = brute_force(rows, limits["support"], limits["best"], limits["inside_percent"])
        assert expected and found(spark, rows, **limits) == expected


def test_support_reached_only_over_all_shards(spark):
    rows = [(f"rare pair {i}", "en", "", 1) for i in range(30)]
    assert [r[2:4] for r in found(spark, rows)] == [("rare pair", 30)]
    assert found(spark, rows[1:]) == []


def test_no_documents(spark):
    assert found(spark, []) == []


def test_counts_travel_in_few_bytes():
    keys = np.unique(np.random.default_rng(3).integers(0, 2**35, 1_000_000, dtype=np.uint64))
    steps = phrases._by_place(np.diff(keys, prepend=np.uint64(0)))
    assert (np.cumsum(phrases._numbers(steps, np.uint64), dtype=np.uint64) == keys).all()
    assert len(pa.compress(steps, codec="lz4", asbytes=True)) < 3.5 * len(keys)  # the keys themselves take 8 each


def test_smallest_source_of_equal_keys():
    keys, sources = np.array([7, 5, 7, 5, 9], np.uint64), np.array([4, 3, 1, 8, 2], np.uint32)
    found = phrases._tally(keys, np.ones(5, np.int64), sources)
    assert [c.tolist() for c in found] == [[5, 7, 9], [2, 2, 1], [3, 1, 2]]


def test_counting_many_phrases_takes_little_memory():
    random_keys = np.random.default_rng(4)
    parts = ((random_keys.integers(0, 2**35, 100_000, dtype=np.uint64), np.zeros(100_000, np.uint32)) for _ in range(60))
    tracemalloc.start()
    try:
        counted = sum(phrases._numbers(uses, np.uint32).sum() for batch in phrases._packed(parts, 27) for uses in batch["uses"].to_pylist())
        assert tracemalloc.get_traced_memory()[1] < 200e6
    finally:
        tracemalloc.stop()
    assert counted == 6_000_000
