"""Find benchmark passages in documents with a prefix-filtered set join.

A window is ``WINDOW`` consecutive words of a benchmark item, or the whole of
a shorter item.  A document contains a window only if it contains each of the
window's word shingles, so one of them is enough to find every candidate.
Shingles are ordered by how often the documents use them, and the rarest one
of each window is joined.  The position of the shingle in the window and the
document's length then fix where the window would lie, and the words there
are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from klimspark.llm.tasks import broadcast_value, groups_by_size, in_filter, membership_filter
from klimspark.session import checkpointed
from klimspark.llm.words import LETTERS_DIGITS, Words

WINDOW, SHINGLE = 10, 3


def _windows(benchmark: DataFrame, key: str, text: str) -> DataFrame:
    """Each window's item, words, size and shingles (hash and position)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, value in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                found = Words([value], LETTERS_DIGITS, lower=True)
                count = len(found.hashes)
                size, width = min(WINDOW, count), min(SHINGLE, count)
                words, hashes = [found.word(i) for i in range(count)], found.shingles(width or 1)[0].view(np.int64).tolist()
                for at in range(count - size + 1 if count else 0):
                    shingles = [{"shingle": h, "offset": i} for i, h in enumerate(hashes[at : at + size - width + 1])]
                    rows.append({"item": item, "words": " ".join(words[at : at + size]), "size": size, "width": width, "shingles": shingles})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    pair = pa.list_(pa.struct([("shingle", pa.int64()), ("offset", pa.int32())]))
    schema = pa.schema([("item", pa.string()), ("words", pa.string()), ("size", pa.int32()), ("width", pa.int32()), ("shingles", pair)])
    rows = benchmark.select(F.col(key).cast("string"), F.col(text).cast("string"))
    return rows.mapInArrow(run, "item string, words string, size int, width int, shingles array<struct<shingle: bigint, offset: int>>")


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Which words of each document lie in a benchmark passage.

    One row per input row: ``key``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window) and ``items`` (sorted ids, as text, of the items
    with an occurrence).  Null texts and texts without words have no hits.
    """
    spark = docs.sparkSession
    windows = checkpointed(_windows(benchmark, item_key, item_text).dropDuplicates(["item", "words"]))
    shingles = windows.select("item", "words", "size", "width", F.inline("shingles"))
    widths = sorted(r.width for r in windows.select("width").distinct().collect())  # at most SHINGLE values
    wanted = broadcast_value(spark, membership_filter(shingles, "shingle"))
    rows = docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), F.col(text).cast("string").alias("text"))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in groups_by_size(batch.column(0).to_pylist()):
                found = Words(texts, LETTERS_DIGITS, lower=True)
                every = np.concatenate([np.zeros(0, np.uint64), *(found.shingles(width)[0] for width in widths)])
                values, number = np.unique(every[in_filter(wanted.value, every)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(number)], ["shingle", "uses"])

    uses = rows.select("text").mapInArrow(counts, "shingle bigint, uses bigint").groupBy("shingle").agg(F.sum("uses").alias("uses"))
    rarest = F.min_by(F.struct("shingle", "offset"), F.struct("uses", "shingle", "offset")).alias("rarest")
    # A window with a shingle that no document uses can't occur: the inner join and the count drop it.
    prefixes = shingles.join(uses, "shingle").groupBy("item", "words", "size", "width").agg(F.count("*").alias("used"), rarest)
    prefixes = checkpointed(prefixes.where(F.col("used") == F.col("size") - F.col("width") + 1).select("item", "words", "size", "rarest.*"))
    chosen = broadcast_value(spark, membership_filter(prefixes, "shingle"))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in groups_by_size(batch.column(2).to_pylist()):
                found = Words(texts, LETTERS_DIGITS, lower=True)
                near: list[list[dict]] = [[] for _ in texts]
                for width in widths:
                    values, index = found.shingles(width)
                    hits = np.flatnonzero(in_filter(chosen.value, values))
                    owner = np.searchsorted(found.first, index[hits], "right") - 1
                    for value, i, text_at in zip(values[hits].view(np.int64).tolist(), index[hits].tolist(), owner.tolist(), strict=True):
                        low, high = int(found.first[text_at]), int(found.first[text_at + 1])
                        begin = max(low, i - WINDOW + 1)
                        around = [found.word(j) for j in range(begin, min(high, i + WINDOW))]
                        near[text_at].append({"shingle": value, "at": i - low, "from": begin - low, "around": around})
                columns = [batch.column(0).slice(at, len(texts)), batch.column(1).slice(at, len(texts))]
                columns += [pa.array(np.diff(found.first), pa.int64()), pa.array(near, near_type)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "row", "n_words", "near"])
                at += len(texts)

    near_type = pa.list_(pa.struct([("shingle", pa.int64()), ("at", pa.int32()), ("from", pa.int32()), ("around", pa.list_(pa.string()))]))
    near_sql = "array<struct<shingle: bigint, `at`: int, `from`: int, around: array<string>>>"
    schema = f"key {rows.schema['key'].dataType.simpleString()}, row bigint, n_words bigint, near {near_sql}"
    found = checkpointed(rows.mapInArrow(candidates, schema))  # without the texts

    start = F.col("at") - F.col("offset")
    inside = (start >= F.col("from")) & (start + F.col("size") <= F.col("n_words"))
    there = F.array_join(F.slice("around", start - F.col("from") + 1, F.col("size")), " ")
    hits = (
        found.select("row", "n_words", F.inline("near"))
        .join(prefixes, "shingle")
        .where(F.when(inside, there == F.col("words")).otherwise(False))
        .select("row", "item", start.alias("start"), "size")
    )
    hits = checkpointed(hits)
    words = hits.select("row", "start", "size").distinct().select("row", F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("word"))
    n_hit = words.distinct().groupBy("row").agg(F.count("*").alias("n_hit"))
    items = hits.select("row", "item").distinct().groupBy("row").agg(F.array_sort(F.collect_list("item")).alias("items"))
    return (
        found.select("row", "key", "n_words")
        .join(n_hit, "row", "left")
        .join(items, "row", "left")
        .select(
            F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )
