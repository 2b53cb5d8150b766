"""Token ids of a corpus in compressed blocks with access to single documents.

A store is a folder of two Parquet tables:

``dictionary``
    One zstandard dictionary, trained on serialized id arrays, and its SHA-256.
``blocks``
    Documents in ascending id order.  A row holds some hundred documents:
    their ids, token counts and byte offsets, the payload in which each
    document is a zstandard frame of its own, and the dictionary's hash.

Short documents compress well because they share the dictionary, and reading
one takes its frame alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from klimspark.llm.bpe import encoder
from klimspark.llm.tasks import groups_by_size

BLOCK_BYTES = 1 << 20
_BLOCK = (
    "part int, block int, first_token bigint, doc_ids array<bigint>, tokens array<bigint>, "
    "offsets array<bigint>, payload binary, dictionary string"
)


def _train(samples: list[bytes], size: int) -> bytes:
    """A dictionary of at most ``size`` bytes; raw sample bytes if there are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def write_tokens(
    docs: DataFrame, path: str, vocabulary: str, end_id: int,
    key: str = "doc_id", text: str = "text", sample_docs: int = 500, dictionary_bytes: int = 65_536,
) -> None:
    """Encode every document, append ``end_id`` and write a new store at ``path``.

    The dictionary is trained on ``sample_docs`` documents; it affects size
    only.  Null texts are empty.  Rows that repeat an id are all stored, in
    the order of a hash of their text.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))

    def serialized(texts: list[str | None]) -> list[bytes]:
        encode, end = encoder(vocabulary).encode, np.array([end_id], "<u4").tobytes()
        return [encode(t).astype("<u4").tobytes() + end for t in texts]

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(serialized(batch.column(0).to_pylist()), pa.binary())], ["ids"])

    samples = [bytes(r.ids) for r in rows.select("text").limit(sample_docs).mapInArrow(sample, "ids binary").collect()]
    content = _train(samples, dictionary_bytes)
    digest = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(digest, bytearray(content))], "sha256 string, content binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(content)).compress
        part, block, first = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            at = 0
            for texts in groups_by_size(batch.column(1).to_pylist(), BLOCK_BYTES):
                ids = serialized(texts)
                frames, counts = [compress(x) for x in ids], [len(x) // 4 for x in ids]
                offsets = np.cumsum([0, *map(len, frames)]).tolist()
                row = {
                    "part": part, "block": block, "first_token": first, "doc_ids": batch.column(0).slice(at, len(texts)).to_pylist(),
                    "tokens": counts, "offsets": offsets, "payload": b"".join(frames), "dictionary": digest,
                }
                yield pa.RecordBatch.from_pylist([row], schema=_ARROW_BLOCK)
                at, block, first = at + len(texts), block + 1, first + sum(counts)

    order = ["id", F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(blocks, _BLOCK).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


_LONGS = pa.list_(pa.int64())
_ARROW_BLOCK = pa.schema(
    [("part", pa.int32()), ("block", pa.int32()), ("first_token", pa.int64()), ("doc_ids", _LONGS), ("tokens", _LONGS)]
    + [("offsets", _LONGS), ("payload", pa.binary()), ("dictionary", pa.string())]
)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the tokens of all documents before this one.  ``ids``
    holds the ids as little-endian unsigned 32-bit integers.
    """
    dictionaries = {r.sha256: bytes(r.content) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    blocks = spark.read.schema(_BLOCK).parquet(f"{path}/blocks")
    count = F.aggregate("tokens", F.lit(0).cast("bigint"), lambda total, n: total + n)
    parts = blocks.groupBy("part").agg(F.sum(count).alias("total"))  # one row per written file
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("part", F.coalesce(before, F.lit(0)).alias("part_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                content = dictionaries[row["dictionary"]]
                if hashlib.sha256(content).hexdigest() != row["dictionary"]:
                    raise ValueError("the store's dictionary does not match its hash")
                decompress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content)).decompress
                frames = [row["payload"][a:b] for a, b in zip(row["offsets"], row["offsets"][1:])]
                begin = row["part_start"] + row["first_token"] + np.cumsum([0, *row["tokens"]])[:-1]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(begin, pa.int64()), pa.array(row["tokens"], pa.int64())]
                columns.append(pa.array([decompress(f) for f in frames], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(starts, "part").mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
