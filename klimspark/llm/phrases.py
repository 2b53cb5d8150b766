"""Collocations: phrases whose words belong together, by partitioned mining.

Phrases that occur often enough are found in three passes over the texts.

1. Documents are dealt into ``SHARDS`` shards by a hash of their text.  A
   phrase that reaches the support in the whole corpus reaches the
   proportionally lower one in at least one shard, so each shard is mined
   completely at that support.  First come words and pairs.
2. Longer phrases follow, if all pairs in them are candidates.
3. Phrases frequent in any shard are candidates, unless their counts there
   leave too few uses for the other shards to make up.  All candidates are
   counted exactly over the whole corpus.

Phrases are counted by a 61-bit hash, and a last pass spells out the frequent
ones.  Shards are mined by the lower 32 bits of it, and which hashes are
frequent travels as a bitmap of fixed size: equal bits or a full bitmap
let more phrases through to be counted, but never lose any.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from klimspark.llm.tasks import broadcast_value, groups_by_size, in_filter, membership_filter
from klimspark.session import checkpointed
from klimspark.llm.words import Words, mix, shingle_hashes

#: Words of the longest phrase, and shards that are mined on their own.
LONGEST, SHARDS = 4, 6
#: Salted parts in which a language's phrases are ranked before the best meet.
_RANKED_PARTS = 64
#: Characters whose phrases are hashed at once; a longer text is hashed alone.
_GROUP_CHARS = 500_000
#: Phrases that a task counts before it passes the counts on.  Counting takes some 80 bytes for each.
_PACKED = 1_500_000
#: Texts that a task holds as Python strings at once.
_GROUP_TEXTS = 500
#: Texts that a task remembers as already chosen.
_CHOSEN = 4_000_000
#: A phrase's hash leaves out so many bits of 64.  In a shard, they follow the lower 32 bits of it.
_SHARD_BITS = np.uint64(3)
_CODES = np.arange(256)
_ENDS = np.isin(_CODES, [*b".,;:!?", *range(0x0A, 0x0E)])
_WORD = ~(_ENDS | np.isin(_CODES, [0x20, 0x09]))


class _Phrases:
    """The phrases of a group of texts as 61-bit hashes, which tell languages apart."""

    def __init__(self, texts: list[str | None], langs: np.ndarray) -> None:
        self.words = Words(texts, _WORD, lower=True)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.words.first))
        self.piece = np.cumsum(_ENDS[self.words.data])[self.words.starts] + self.text if len(self.text) else self.text
        self.lang = langs.view(np.uint64)[self.text]

    def hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every run of ``length`` words within one piece.

        The phrase without words stands for its language and occurs at every word.
        """
        if not length:
            return mix(self.lang) >> _SHARD_BITS, np.arange(len(self.lang))
        found = shingle_hashes(self.words.hashes, length)
        at = np.flatnonzero(self.piece[: len(found)] == self.piece[length - 1 :]) if len(found) else np.zeros(0, np.int64)
        return mix(found[at] + self.lang[at]) >> _SHARD_BITS, at

    def as_text(self, at: int, length: int) -> str:
        return " ".join([self.words.word(i) for i in range(at, at + length)])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Phrases, np.ndarray]]:
    """Groups of texts, with each text's value in the third column."""
    for batch in (whole.slice(i, _GROUP_TEXTS) for whole in batches for i in range(0, len(whole), _GROUP_TEXTS)):
        at, langs, third = 0, batch.column(1).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
        for texts in groups_by_size(batch.column(0).to_pylist(), _GROUP_CHARS):
            here = slice(at, at + len(texts))
            yield _Phrases(texts, langs[here]), third[here]
            at += len(texts)


def _in_shard(keys: np.ndarray, shards: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(2**32 - 1)) << _SHARD_BITS | shards.astype(np.uint64)


def _by_place(values: np.ndarray) -> bytes:
    """The numbers' lowest bytes, then their second ones, and so on: the upper ones are mostly 0 and compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _numbers(data: bytes, dtype: type) -> np.ndarray:
    """The numbers of which ``_by_place`` made these bytes."""
    return np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T.copy().view(dtype)[:, 0]


def _tally(keys: np.ndarray, uses: np.ndarray, sources: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, each with the sum of its uses and its smallest source."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.r_[len(keys) > 0, keys[1:] != keys[:-1]])
    return keys[starts], np.add.reduceat(uses[order], starts), np.minimum.reduceat(sources[order], starts)


def _likely(keys: np.ndarray, uses: np.ndarray, support: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrases mined in any shard that can reach the support, and the most uses that they can have.

    Where a phrase isn't mined, it has fewer uses than the lowered support.
    """
    local = -(-support // SHARDS)
    mined = uses >= local
    keys, more, _ = _tally(keys[mined] >> _SHARD_BITS, uses[mined] - (local - 1), keys[mined])
    most = more + SHARDS * (local - 1)
    return keys[most >= support], most[most >= support]


def _packed(occurrences: Iterator[tuple[np.ndarray, np.ndarray]], shift: int) -> Iterator[pa.RecordBatch]:
    """Counts of the hashes, a row for each range of those that are equal above their lowest ``shift`` bits."""
    parts: list[tuple[np.ndarray, np.ndarray]] = []

    def packed() -> pa.RecordBatch:
        keys, sources = (np.concatenate(c) for c in zip(*parts, strict=True))
        parts.clear()
        keys, uses, sources = _tally(keys, np.ones(len(keys), np.uint32), sources)
        ranges, starts = np.unique(keys >> np.uint64(shift), return_index=True)
        steps = [np.diff(k, prepend=np.uint64(0)) for k in np.split(keys, starts[1:])]
        columns = [pa.array(map(_by_place, c), pa.binary()) for c in (steps, np.split(uses.astype(np.uint32), starts[1:]), np.split(sources, starts[1:]))]
        return pa.RecordBatch.from_arrays([pa.array(ranges.astype(np.int32)), *columns], ["part", "steps", "uses", "sources"])

    size = 0
    for found in occurrences:
        parts.append(found)
        size += len(found[0])
        if size > _PACKED:
            yield packed()
            size = 0
    if size:
        yield packed()


def _counted(rows: DataFrame, occurrences: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]], support: int, in_shards: bool = False) -> DataFrame:
    """Every hash with at least ``support`` occurrences: ``key``, ``uses`` and the smallest ``source`` that has it.

    ``occurrences`` gives arrays of hashes and of their texts' 32-bit numbers.
    With ``in_shards``, they are hashes in shards, and the result has the ``key``
    and the most ``uses`` of each phrase that may reach the support.

    Tasks send their counts in a row for each range of keys, as the steps from
    one key to the next, which are small.  There are more ranges than tasks, so
    the counts of a range are fewer than those of a task.
    """
    bits = max(8, (4 * rows.rdd.getNumPartitions()).bit_length())
    width = 32 + int(_SHARD_BITS) if in_shards else 64 - int(_SHARD_BITS)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _packed(occurrences(batches), width - bits)

    def total(table: pa.Table) -> pa.Table:
        steps, uses, sources = (table[c].to_pylist() for c in ("steps", "uses", "sources"))
        keys = np.concatenate([np.cumsum(_numbers(x, np.uint64), dtype=np.uint64) for x in steps])
        uses, sources = (np.concatenate([_numbers(x, np.uint32) for x in c]) for c in (uses, sources))
        keys, uses, sources = _tally(keys, uses.astype(np.int64), sources)
        if in_shards:
            keys, uses = _likely(keys, uses, support)
            return pa.table({"key": keys.view(np.int64), "uses": uses, "source": np.zeros(len(keys), np.int64)})
        kept = uses >= support
        return pa.table({"key": keys[kept].view(np.int64), "uses": uses[kept], "source": sources[kept].astype(np.int64)})

    found = rows.mapInArrow(pack, "part int, steps binary, uses binary, sources binary")
    return checkpointed(found.groupBy("part").applyInArrow(total, "key bigint, uses bigint, source bigint"))


def frequent_phrases(docs: DataFrame, support: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """Exact counts of all phrases of up to four words with ``support`` uses in a language.

    Columns: ``lang``, ``phrase`` (words joined by a space), ``size`` (its
    words) and ``uses``; one more row per language with an empty phrase and
    size 0 counts all its words.  Texts are split at punctuation and line ends,
    and A-Z is lower-cased.  A null text is empty, a null language ``und``.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    dealt = rows.select("text", F.xxhash64("lang"), F.pmod(F.xxhash64("text"), F.lit(SHARDS)).alias("shard"))
    sourced = rows.select("text", F.xxhash64("lang"), F.xxhash64("text", "lang").alias("source"), "lang")

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for found, shards in _groups(batches):
            for length in (1, 2):
                keys, first = found.hashes(length)
                yield _in_shard(keys, shards[found.text[first]]), np.zeros(len(keys), np.uint32)

    def long(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for found, shards in _groups(batches):
            keys, first = found.hashes(2)
            good = np.zeros(len(found.text) + LONGEST, bool)
            good[first[in_filter(pairs.value, keys)]] = True
            for length in range(3, LONGEST + 1):
                keys, first = found.hashes(length)
                kept = np.logical_and.reduce([good[first + i] for i in range(length - 1)])
                yield _in_shard(keys[kept], shards[found.text[first[kept]]]), np.zeros(kept.sum(), np.uint32)

    def every(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for found, sources in _groups(batches):
            for length in range(LONGEST + 1):
                keys, first = found.hashes(length)
                kept = in_filter(candidates.value, keys) if length else slice(None)
                yield keys[kept], sources.astype(np.uint32)[found.text[first[kept]]]

    mined = _counted(dealt, short, support, in_shards=True)
    pairs = broadcast_value(spark, membership_filter(mined, "key"))
    mined = mined.union(_counted(dealt, long, support, in_shards=True))
    candidates = broadcast_value(spark, membership_filter(mined, "key"))
    counts = _counted(sourced, every, support)
    chosen = broadcast_value(spark, membership_filter(counts, "source"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The texts from which phrases are spelled out, each once in a task."""
        seen: set[int] = set()
        for batch in batches:
            sources = batch.column(2).to_numpy()
            rows = [i for i in np.flatnonzero(in_filter(chosen.value, sources.view(np.uint64))).tolist() if sources[i] not in seen]
            rows = list({sources[i]: i for i in rows}.values())
            if len(seen) < _CHOSEN:
                seen.update(sources[rows].tolist())
            yield batch.take(pa.array(rows, pa.int64()))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                text, lang_hash, lang, wanted = (column[row : row + 1] for column in batch.columns)
                found, wanted = _Phrases(text.to_pylist(), lang_hash.to_numpy()), wanted.flatten().to_numpy().view(np.uint64)
                keys, phrases, sizes = [np.zeros(0, np.uint64)], [], []
                for length in range(LONGEST + 1):
                    every, first = found.hashes(length)
                    new, where = np.unique(every, return_index=True)
                    new, _, at = np.intersect1d(wanted, new, assume_unique=True, return_indices=True)
                    keys.append(new)
                    phrases += [found.as_text(i, length) for i in first[where[at]].tolist()]
                    sizes += [length] * len(new)
                columns = [pa.array(np.concatenate(keys).view(np.int64)), pa.array(lang.to_pylist() * len(sizes), pa.string())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(phrases, pa.string()), pa.array(sizes, pa.int32())], ["key", "lang", "phrase", "size"])

    texts = sourced.mapInArrow(choose, "text string, lang_hash bigint, source bigint, lang string")
    texts = texts.withColumn("source", F.pmod("source", F.lit(2**32)))  # texts that share a number are all searched
    wanted = counts.groupBy("source").agg(F.collect_list("key").alias("wanted"))  # at most a text's own phrases
    spelled = texts.join(wanted, "source").select("text", "lang_hash", "lang", "wanted")
    spelled = spelled.mapInArrow(spell, "key bigint, lang string, phrase string, size int").distinct()
    return checkpointed(spelled.join(counts, "key").select("lang", "phrase", "size", "uses"))


def collocations(docs: DataFrame, support: int = 30, best: int = 2000, inside_percent: int = 80, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``best`` phrases of two to four words of each language, by how much their parts keep together.

    A phrase with ``a`` uses, cut into parts with ``l`` and ``r`` uses, scores
    ``2,000,000 * a / (l + r)``, rounded down, at its worst cut (the earliest of
    equals).  Phrases inside a longer one with at least ``inside_percent``
    percent of their uses are left out.

    Columns: ``lang``, ``rank`` (from 1; ties by more uses, then by the phrase),
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and
    ``score``.  Texts without words give no rows.
    """
    counts = frequent_phrases(docs, support, text, lang)
    uses = counts.where("size > 0").select("lang", F.col("phrase").alias("part"), F.col("uses").alias("part_uses"))
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("uses").alias("a"), F.split("phrase", " ").alias("words"))

    def joined(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    for side, part in (("l", joined(F.lit(1), F.col("k"))), ("r", joined(F.col("k") + 1, F.col("size") - F.col("k")))):
        cuts = cuts.withColumn("part", part).join(uses, ["lang", "part"]).drop("part").withColumnRenamed("part_uses", side)
    cuts = cuts.withColumn("score", F.expr("CAST(2000000 AS DECIMAL(7)) * a DIV (l + r)"))
    scored = cuts.groupBy("lang", "phrase").agg(F.min_by(F.struct("a", "l", "r", "score"), F.struct("score", "k")).alias("cut")).select("lang", "phrase", "cut.*")

    inner = F.filter(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("size") - 1),
        lambda n: F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: joined(i, n)),
    )), lambda part: part != "")
    longer = phrases.where("size > 2").select("lang", F.col("a").alias("longer"), F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    inside = F.expr(f"CAST(100 AS DECIMAL(3)) * longer >= CAST({inside_percent} AS DECIMAL(3)) * a")
    left = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(~inside, F.lit(True)))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(_RANKED_PARTS))).orderBy(*order)
    first = left.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= best)
    first = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
    totals = counts.where("size = 0").select("lang", F.col("uses").alias("n"))
    return first.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
