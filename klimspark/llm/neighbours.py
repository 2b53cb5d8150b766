"""Nearest vectors by multi-index hashing on learned binary codes.

A vector's code tells on which side of ``BITS`` learned directions it lies,
so codes of vectors at an angle differ in a known share of bits.  The
directions come from rotations that are fitted to a sample until the signs
keep as much of it as they can.

A query looks for all codes within a radius, which follows from the nearest
vectors that the sample already has: better ones can only be closer.  Codes are
cut into substrings with an index each.  Two codes that differ in at most
``radius`` bits differ in few bits of at least one substring, so probing each
index for near substrings finds every such code.  The vectors found are then
compared by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from klimspark.llm.tasks import broadcast_value
from klimspark.session import checkpointed

#: Bits of a code, and substrings with an index of their own.
BITS, TABLES = 256, 16
#: Vector components in one index, and in the queries that travel to the tasks at a time.
INDEXED, ASKED = 1 << 23, 1 << 21
_POPCOUNT = np.bitwise_count(np.arange(1 << (BITS // TABLES), dtype=np.uint32)).astype(np.uint8)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a list column, one per row."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosine of each vector and the query; the same whatever rows stand beside it."""
    lengths = np.sqrt((vectors * vectors).sum(1)) * np.sqrt((query * query).sum())
    return (vectors * query).sum(1) / lengths


class Codes:
    """Binary codes by rotations learned from a sample of vectors."""

    def __init__(self, sample: np.ndarray, neighbours: int, missed: float, rounds: int = 30) -> None:
        self.sample = _unit(sample)
        _, _, axes = np.linalg.svd(self.sample, full_matrices=False)
        axes = axes[:BITS].T  # the main directions of the sample
        random, parts, bits = np.random.Generator(np.random.PCG64(7)), [], 0
        while bits < BITS:
            rotation = np.linalg.qr(random.standard_normal((axes.shape[1], axes.shape[1])))[0]
            flat = self.sample @ axes
            for _ in range(rounds):
                left, _, right = np.linalg.svd(np.where(flat @ rotation >= 0, 1.0, -1.0).T @ flat)
                rotation = (left @ right).T
            parts.append(axes @ rotation)
            bits += rotation.shape[1]
        self.directions = np.hstack(parts)[:, :BITS]
        self.neighbours = min(neighbours, len(sample) - 1)
        self.slack = self._slack(missed)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """The codes as rows of 16-bit substrings."""
        return np.packbits(vectors @ self.directions >= 0, axis=1).view(np.uint16)

    def _slack(self, missed: float) -> float:
        """Bits beyond the expected ones in which all but a share ``missed`` of near pairs differ."""
        if self.neighbours < 1:
            return BITS
        some = slice(0, 1000)
        cosine = self.sample[some] @ self.sample.T
        np.fill_diagonal(cosine, -2)
        near = np.argpartition(-cosine, self.neighbours - 1, axis=1)[:, : self.neighbours]
        codes = self.encode(self.sample)
        differ = np.bitwise_count(codes[some, None] ^ codes[near]).sum(2, dtype=np.int64)
        return float(np.quantile(differ - self._bits(np.take_along_axis(cosine, near, 1)), 1 - missed))

    @staticmethod
    def _bits(cosine: np.ndarray) -> np.ndarray:
        """Bits in which codes of vectors with this cosine differ on average."""
        return BITS * np.arccos(np.clip(cosine, -1, 1)) / np.pi

    def radius(self, queries: np.ndarray) -> np.ndarray:
        """Bits in which the codes of a query's nearest vectors can differ from its own.

        One more neighbour than wanted is looked at, as the sample may hold
        the query itself.
        """
        if self.neighbours + 1 >= len(self.sample):
            return np.full(len(queries), BITS)
        found = [np.partition(q @ self.sample.T, -self.neighbours - 1, axis=1)[:, -self.neighbours - 1] for q in np.array_split(_unit(queries), 1 + len(queries) // 1000)]
        return np.clip(np.ceil(self._bits(np.concatenate(found)) + self.slack), 0, BITS).astype(np.int64)


class SubstringIndex:
    """Codes to be searched by Hamming distance, with an index per substring."""

    def __init__(self, codes: np.ndarray) -> None:
        self.whole = np.ascontiguousarray(codes).view(np.uint64)
        self.tables = []
        for column in codes.T:
            order = np.argsort(column, kind="stable")
            values, starts, sizes = np.unique(column[order], return_index=True, return_counts=True)
            self.tables.append((values, starts, sizes, order))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code differs from ``code`` in at most ``radius`` bits.

        If each of the first ``radius % TABLES + 1`` substrings differed in more
        than ``radius // TABLES`` bits and each other in at least as many,
        the codes would differ in more than ``radius`` bits.
        """
        least, rest = divmod(int(radius), TABLES)
        near, total = [], 0
        for i, (values, _, sizes, _) in enumerate(self.tables):
            near.append(np.flatnonzero(_POPCOUNT[values ^ code[i]] <= (least if i <= rest else least - 1)))
            total += int(sizes[near[-1]].sum())
            if total >= len(self.whole):  # looking at each code once is less work than the rows of all buckets
                rows = np.arange(len(self.whole))
                break
        else:
            found = []
            for (_, starts, sizes, order), buckets in zip(self.tables, near, strict=True):
                size = sizes[buckets]
                offset = np.repeat(starts[buckets] - np.cumsum(size) + size, size)
                found.append(order[offset + np.arange(len(offset))])
            rows = np.unique(np.concatenate(found))
        differ = np.bitwise_count(self.whole[rows] ^ np.ascontiguousarray(code).view(np.uint64)).sum(1, dtype=np.int64)
        return rows[differ <= radius]


def _usable(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """Vectors that have a direction: ``key`` and ``vector``."""
    values = F.col(vector)
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    return rows.select(F.col(key).cast("bigint").alias("key"), values.alias("vector")).where(F.coalesce(sound, F.lit(False)) & F.col("key").isNotNull())


def _best(found: DataFrame, neighbours: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)


def _search(rows: DataFrame, codes, asked: pa.Table, neighbours: int) -> DataFrame:
    """The nearest rows of the asked vectors, of which every task has a copy."""
    block = broadcast_value(rows.sparkSession, (asked["key"].to_numpy(), _matrix(asked["vector"]), asked["radius"].to_numpy()))

    def answer(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids, wanted, radius = block.value
        table = pa.Table.from_batches(batches)
        keys, vectors = table["key"].to_numpy(), _matrix(table["vector"])
        index, own = SubstringIndex(codes.value.encode(vectors)), codes.value.encode(wanted)
        parts = []
        for i in range(len(ids)):
            near = index.within(own[i], radius[i])
            near = near[keys[near] != ids[i]]
            score = cosines(vectors[near], wanted[i])
            best = np.lexsort((keys[near], -score))[:neighbours]
            parts.append((np.full(len(best), ids[i]), keys[near[best]], score[best]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)], ["query_id", "key", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, size = [], 0
        for batch in batches:
            components = len(batch.column(1).flatten())
            if size + components > INDEXED and group:
                yield answer(group)
                group, size = [], 0
            group, size = [*group, batch], size + components
        if size:
            yield answer(group)

    return _best(rows.mapInArrow(run, "query_id bigint, key bigint, score double"), neighbours)


def nearest(
    rows: DataFrame, queries: DataFrame, neighbours: int = 5, key: str = "vec_id", vector: str = "embedding",
    sample_rows: int = 10_000, missed: float = 0.02,
) -> DataFrame:
    """The nearest ``rows`` of every query by cosine: ``query_id``, ``rank``, ``key`` and ``score``.

    Both tables hold integer ids and vectors.  A row with the query's own id
    is no neighbour of it.  Equal scores rank by id.  Queries that repeat an id
    are answered once; rows that repeat one may each be found.  Vectors that
    are null or zero, or hold a null or non-finite component, take no part,
    nor do those without an id or of another length than most.

    The codes are fitted to ``sample_rows`` rows, chosen by a hash of their
    id; all rows are searched.  About a share ``missed`` of the true neighbours
    differ in more bits than that search allows.
    """
    spark = rows.sparkSession
    usable = _usable(rows, key, vector)
    common = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = common.length if common else 0
    usable = usable.where(F.size("vector") == length)
    result = spark.createDataFrame([], f"query_id bigint, rank int, {key} bigint, score double")
    sample = usable.orderBy(F.xxhash64("key"), "key").limit(sample_rows).toArrow()
    if not sample.num_rows:
        return result
    codes = broadcast_value(spark, Codes(_matrix(sample["vector"]), neighbours, missed))

    def with_radius(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield batch.append_column("radius", pa.array(codes.value.radius(_matrix(batch.column(1))), pa.int64()))

    asked = _usable(queries, key, vector).where(F.size("vector") == length).dropDuplicates(["key"])
    blocks = 1 + asked.count() * length // ASKED
    measured = asked.mapInArrow(with_radius, f"key bigint, vector {usable.schema['vector'].dataType.simpleString()}, radius bigint")
    measured = checkpointed(measured.repartition(blocks).withColumn("block", F.spark_partition_id()))
    for i in range(blocks):
        found = _search(usable, codes, measured.where(F.col("block") == i).toArrow(), neighbours)
        result = result.union(checkpointed(found.select("query_id", "rank", "key", "score")))
    return result
