"""Groups of near-identical documents by an exact set-similarity join.

Two documents link if the Jaccard similarity of their word-shingle sets is at
least a given percentage; a group is what links connect.

Sets are compared only within tiles.  Set sizes are cut into bands, and a
band's size bounds the number ``d`` of shingles in which two linked sets can
differ.  The hash space is cut into more than ``d`` parts, so linked sets have
the same shingles in at least one part: a tile is one band, one part and that
part's content.  A set with too few filled parts is cut anew with another
hash.  As only ``d`` parts can differ, linked sets share a known number of
tiles, and sets that share fewer with all others drop out.  Pairs that meet in a tile are first bounded by hashed bitmaps, whose
differing bits each prove a differing shingle, and then by intersecting the
sorted shingle arrays.

Inside a tile, sets are first paired with one centre, then those still in
different groups with a few more.  Once these links are followed, only sets of different groups are compared, in squares of bounded
size, and a square returns the likely pairs alone.  So a large group of copies
never yields all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from klimspark.llm.tasks import broadcast_value, groups_by_size, in_filter, list_array, membership_filter
from klimspark.session import checkpointed
from klimspark.llm.words import NOT_SPACE, Words, mix

_BAND = 1.2
_LEAST = 32
#: Seeds that each choose a set of a tile, with which all its others are paired; the second round pairs only
#: sets that the first has left in different groups.  Most of these pairs aren't similar, and links that they miss
#: are found when groups are compared, so more centres cost more than they save.
_CENTRES = ((0,), (1, 2))
#: Sets of a tile that are compared in one square.
_SQUARE = 2000
#: Links that a task takes when groups are followed, and the fewest tasks.
_TASK_LINKS, _LINK_TASKS = 250_000, 8


def _band(size: int) -> int:
    band = int(math.log(size) / math.log(_BAND))
    return band + 1 if _BAND ** (band + 1) <= size else band


def _most_different(band: int, percent: int) -> int:
    """Shingles in which two linked sets can differ if the smaller is in the band."""
    size = math.ceil(_BAND ** (band + 1))
    return int((100 - percent) / (100 + percent) * (size + size * 100 / percent) + 1e-9)


def _sets(texts: list[str | None], length: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles of ``length`` words."""
    words = Words(texts, NOT_SPACE, lower=True)
    hashes, first = words.shingles(length)
    at = np.searchsorted(first, words.first)
    found = [np.unique(hashes[a:b]) for a, b in zip(at, at[1:], strict=False)]
    for i, count in enumerate(np.diff(words.first).tolist()):
        if 0 < count < length:  # the whole sequence is the one shingle
            found[i] = mix(np.array([hash(tuple(words.hashes[words.first[i] : words.first[i + 1]].tolist())) & (2**63 - 1)], np.uint64))
    return found


def _identity(shingles: np.ndarray) -> int:
    """A hash of a whole set, never 0."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0]) or 1


def _tiles(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The tiles of a set, for its own size band and those of smaller partners.

    The second array names each tile's cut; its lowest ``_LEAST`` bits hold
    the number of tiles that a linked set shares in that cut.
    """
    size, values, found, cuts = len(shingles), mix(shingles), [], []
    for band in range(_band(max(1, -(-size * percent // 100))), _band(size) + 1):
        most = _most_different(band, percent)
        parts = most + 1 + most // 6
        for attempt in range(64):
            spread = mix(shingles + np.uint64(attempt)) >> np.uint64(32)
            part = (spread * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            content = np.zeros(parts, np.uint64)
            np.add.at(content, part, values)
            filled = np.flatnonzero(np.bincount(part, minlength=parts))
            cut = (band << 6 | attempt) << _LEAST
            found.append(mix(content[filled] + mix(filled.astype(np.uint64) + np.uint64(cut))))
            cuts.append(np.full(len(filled), cut | max(1, len(filled) - most)))
            if len(filled) > most:
                break
    return np.concatenate(found), np.concatenate(cuts)


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    """1,024 bits, each odd or even as the shingles that fall on it, as 16 integers.

    Shared shingles cancel out between two sets, so they hide no difference.
    """
    counts = np.bincount((mix(shingles) >> np.uint64(54)).astype(np.int64), minlength=1024)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _connected(links: DataFrame) -> DataFrame:
    """Smallest member of each node's group: ``node``, ``root``.

    Links are turned to the smallest neighbour, first of every node's larger
    and then of its smaller neighbours, until they form stars.  Links are small
    and never grow in number, so each task takes many of them: a shuffle writes
    files for every task that feeds it, and there are several in each round.
    """
    edges = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    digest = F.struct(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a", F.lit(1))))
    before = None
    while (now := edges.select(digest.alias("now")).first().now) != before:
        before, tasks = now, max(_LINK_TASKS, now.n // _TASK_LINKS)
        edges = edges.coalesce(tasks)
        larger = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        lowest = edges.unionByName(larger).coalesce(tasks).groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").coalesce(tasks).distinct().coalesce(tasks)
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = checkpointed(small.select("e.*").where("a > b").coalesce(tasks).distinct().coalesce(tasks))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _sharing(tiles: DataFrame) -> DataFrame:
    """Sets that share enough tiles with others: ``tile`` and ``set``."""
    tile = Window.partitionBy("tile")
    for _ in range(2):
        met = tiles.withColumns({"low": F.min("set").over(tile), "high": F.max("set").over(tile)}).where("low < high")
        met = met.select("tile", "set", "cut", "low").distinct()
        shared = F.count("*").over(Window.partitionBy("set", "cut"))
        tiles = met.withColumn("shared", shared).where(F.col("shared") >= F.col("cut") % 2**_LEAST).select("set", "tile", "cut")
        tiles = checkpointed(tiles)
    return checkpointed(tiles.withColumns({"low": F.min("set").over(tile), "high": F.max("set").over(tile)}).where("low < high").select("tile", "set"))


def _stars(grouped: DataFrame, seeds: tuple[int, ...]) -> DataFrame:
    """Pairs (a, b) of every set with its tile's centres of other groups, one centre for each seed."""
    centres = F.array_distinct(F.array(*(F.min_by(F.struct("set", "root"), F.xxhash64("set", F.lit(i))) for i in seeds)))
    mixed = grouped.groupBy("tile").agg(centres.alias("centres"), F.min("root").alias("x"), F.max("root").alias("y")).where("x < y")
    stars = grouped.join(mixed.select("tile", "centres"), "tile").select("set", "root", F.explode("centres").alias("centre")).where("root <> centre.root")
    return stars.select(F.least("set", "centre.set").alias("a"), F.greatest("set", "centre.set").alias("b")).distinct()


def _across(members: DataFrame, percent: int) -> DataFrame:
    """Likely pairs (a, b) of sets that share a tile but not a group.

    A tile of more than ``_SQUARE`` sets is cut into blocks, and every pair of
    blocks is a square of its own.
    """
    blocks = F.ceil(F.col("size") / _SQUARE)
    own = members.withColumn("own", F.pmod(F.xxhash64("set"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    square = F.xxhash64("tile", F.least("own", "other"), F.greatest("own", "other"))
    rows = own.select(square.alias("square"), (F.col("own") <= F.col("other")).alias("left"), (F.col("own") >= F.col("other")).alias("right"), "set", "root", "n", "bits")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []  # the last square may go on in the next batch
        seen: set[tuple[int, int]] = set()
        for batch in _with_end(batches):
            table = pa.Table.from_batches([*waiting, *([batch] if batch else [])]).combine_chunks() if waiting or batch else None
            if table is None or not table.num_rows:
                continue
            squares = table["square"].to_numpy()
            starts = np.flatnonzero(np.r_[True, squares[1:] != squares[:-1]])
            done = len(squares) if batch is None else int(starts[-1])
            waiting = table.slice(done).to_batches()
            left, right, sets, roots, sizes = (table[c].to_numpy() for c in ("left", "right", "set", "root", "n"))
            # Unsigned, as numpy counts the bits of a negative number's absolute value.
            bits = table["bits"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, 16)
            found: set[tuple[int, int]] = set()
            for begin, end in zip(starts, np.r_[starts[1:], len(squares)], strict=True):
                for i in range(begin, end) if end <= done else ():
                    if left[i]:
                        rest = begin + np.flatnonzero(right[begin:end] & (roots[begin:end] != roots[i]))
                        both = sizes[rest] + sizes[i]
                        differ = np.bitwise_count(bits[rest] ^ bits[i]).sum(1, dtype=np.int64)
                        near = sets[rest[(100 + percent) * (both - differ) >= 2 * percent * both]]
                        found.update((min(sets[i], x), max(sets[i], x)) for x in near)
            new = np.array(sorted(found - seen), np.int64).reshape(-1, 2)
            if len(seen) < 200_000:  # saves repeats; those left are removed below
                seen |= found
            yield pa.RecordBatch.from_arrays([pa.array(new[:, 0]), pa.array(new[:, 1])], ["a", "b"])

    return rows.repartition("square").sortWithinPartitions("square").mapInArrow(compare, "a bigint, b bigint").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 4, percent: int = 85) -> DataFrame:
    """The group of every document.

    Documents link if their sets of ``length``-word shingles have a Jaccard
    similarity of at least ``percent`` percent.

    One row per input row: ``key``, ``n_shingles`` and ``component_id``, the
    smallest ``key`` in the document's group.  Null texts and texts without
    words have no shingles and are groups of their own.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in groups_by_size(batch.column(1).to_pylist()):
                found = _sets(texts, length)
                identities = pa.array([_identity(s) if len(s) else None for s in found], pa.int64())
                columns = [batch.column(0).slice(at, len(texts)), pa.array(map(len, found), pa.int64()), identities]
                yield pa.RecordBatch.from_arrays([*columns, list_array(map(_bitmap, found), np.int64)], ["key", "n", "set", "bits"])
                at += len(texts)

    schema = f"key {rows.schema['key'].dataType.simpleString()}, n bigint, `set` bigint, bits array<bigint>"
    found = checkpointed(rows.mapInArrow(describe, schema))

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # a set's tiles are needed once per task, however many copies it has
        for batch in batches:
            for texts in groups_by_size(batch.column(0).to_pylist(), 1_000_000):
                new = {_identity(s): s for s in _sets(texts, length) if len(s)}
                new = {identity: s for identity, s in new.items() if identity not in seen}
                seen.update(new)
                parts: list[tuple] = []
                for identity, shingles in new.items():
                    tile, cut = _tiles(shingles, percent)
                    parts.append((np.full(len(tile), identity), tile.view(np.int64), cut))
                if parts:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)], ["set", "tile", "cut"])

    members = _sharing(rows.select("text").mapInArrow(tiles, "`set` bigint, tile bigint, cut bigint"))
    bits = found.where("`set` IS NOT NULL").groupBy("set").agg(F.any_value("n").alias("n"), F.any_value("bits").alias("bits"))
    bits = checkpointed(bits.join(members.select("set").distinct(), "set", "left_semi"))

    similar = F.arrow_udf(_similar(percent), "boolean").asNondeterministic()  # keeps the check above the joins

    def contents(pairs: DataFrame) -> DataFrame:
        """The sorted shingles of every set in the pairs."""
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("set"))
        needed = broadcast_value(docs.sparkSession, membership_filter(wanted, "set"))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: set[int] = set()
            for batch in batches:
                for texts in groups_by_size(batch.column(0).to_pylist()):
                    new = {_identity(s): s for s in _sets(texts, length) if len(s)}
                    maybe = in_filter(needed.value, np.array(list(new), np.int64).view(np.uint64))
                    new = {k: s for (k, s), m in zip(new.items(), maybe, strict=True) if m and k not in seen}
                    seen.update(new)
                    columns = [pa.array(list(new), pa.int64()), list_array([s.view(np.int64) for s in new.values()], np.int64)]
                    yield pa.RecordBatch.from_arrays(columns, ["set", "shingles"])

        found = rows.select("text").mapInArrow(run, "`set` bigint, shingles array<bigint>")
        return checkpointed(found.groupBy("set").agg(F.any_value("shingles").alias("shingles")))

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that are similar enough."""
        sets = contents(pairs)
        for side in "ab":
            pairs = pairs.join(sets.select(F.col("set").alias(side), F.col("shingles").alias(f"shingles_{side}")), side)
        return checkpointed(pairs.where(similar("shingles_a", "shingles_b")).select("a", "b"))

    differ = F.aggregate(F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    both = F.col("n_a") + F.col("n_b")
    links = None
    grouped = members.withColumn("root", F.col("set"))
    for seeds in _CENTRES:
        stars = _stars(grouped, seeds)
        for side in "ab":
            stars = stars.join(bits.select(F.col("set").alias(side), F.col("bits").alias(f"bits_{side}"), F.col("n").alias(f"n_{side}")), side)
        # shared <= (both - differ) / 2 and union = both - shared
        found_links = linked(checkpointed(stars.where((100 + percent) * (both - differ) >= 2 * percent * both).select("a", "b")))
        roots = _connected(found_links if links is None else links.unionByName(found_links))
        links = roots.toDF("a", "b")  # connects the same sets with fewer links
        roots = roots.withColumnRenamed("node", "set")
        grouped = checkpointed(members.join(roots, "set", "left").select("tile", "set", F.coalesce("root", "set").alias("root")))
    mixed = grouped.groupBy("tile").agg(F.min("root").alias("x"), F.max("root").alias("y"), F.count("*").alias("size")).where("x < y")
    across = linked(checkpointed(_across(grouped.join(mixed.select("tile", "size"), "tile").join(bits, "set"), percent)))
    roots = _connected(links.unionByName(across)).withColumnRenamed("node", "set")

    rooted = found.select("key", "n", "set").join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
    smallest = rooted.where("root IS NOT NULL").groupBy("root").agg(F.min("key").alias("component"))
    return rooted.join(smallest, "root", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "key").alias("component_id")
    )


def _similar(percent: int) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Whether two sorted sets are at least so similar, row by row."""

    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(left, right, strict=True):
            x, y = a.values.to_numpy(), b.values.to_numpy()
            shared = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * shared >= percent * (len(x) + len(y) - shared))
        return pa.array(found, pa.bool_())

    return run
