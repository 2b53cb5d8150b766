"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Bits of a membership filter; it takes 8 MB however many values it holds.
FILTER_BITS = 1 << 26


def groups_by_size(texts: list[str | None], limit: int = 1_000_000) -> Iterator[list[str | None]]:
    """Cut a batch into runs of at most ``limit`` characters, or of one text."""
    group: list[str | None] = []
    size = 0
    for text in texts:
        if group and size + len(text or "") > limit:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text or "")
    if group:
        yield group


def list_array(parts: Iterable[np.ndarray], dtype: type) -> pa.Array:
    """An Arrow list column of one numpy array per row."""
    parts = list(parts)
    ends = np.cumsum([0, *(len(p) for p in parts)]).astype(np.int32)
    values = np.concatenate(parts).astype(dtype, copy=False) if parts else np.zeros(0, dtype)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def membership_filter(values: DataFrame, column: str) -> np.ndarray:
    """A fixed-size bitmap of the column's 64-bit hashes, built on the executors.

    A hash in the column always tests true; another rarely does.  Callers
    use it to thin out rows ahead of an exact join.
    """
    bit = F.pmod(F.col(column), F.lit(FILTER_BITS)) + 1  # Spark counts bitmap positions from 1
    blocks = (
        values.where(F.col(column).isNotNull())
        .groupBy(F.bitmap_bucket_number(bit).alias("block"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
        .collect()
    )
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in blocks:
        start = (row.block - 1) * len(row.bits)
        bits[start : start + len(row.bits)] = np.frombuffer(bytes(row.bits), np.uint8)
    return bits


def in_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned hashes the filter may hold."""
    bit = hashes & np.uint64(FILTER_BITS - 1)
    return (bits[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def broadcast_value(spark: SparkSession, value):
    """Ship a value of bounded size to the executors once."""
    return spark.sparkContext.broadcast(value)
