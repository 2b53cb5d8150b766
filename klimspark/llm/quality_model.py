"""Document quality as an ordinal regression on graded ratings.

One weight per hashed text feature gives a document a single score; ordered
thresholds on that score separate the grades (a cumulative-link model with
the logistic link).  The model yields the expected grade and the probability
of the best grade, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from klimspark.llm.tasks import broadcast_value, groups_by_size, list_array
from klimspark.llm.words import LETTERS_DIGITS, NOT_SPACE, Words, span_hashes

FEATURES = 1 << 18
_KINDS = np.arange(1, 6, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text: (text index, feature) in order.

    Lower-cased words and their first five bytes, the first and last two
    bytes of words as written, and how much the text repeats its words.
    """
    plain, written = Words(texts, LETTERS_DIGITS, lower=True), Words(texts, NOT_SPACE, lower=False)
    found = [
        (plain, plain.hashes),
        (plain, span_hashes(plain.data, plain.starts, np.minimum(plain.ends, plain.starts + 5))),
        (written, span_hashes(written.data, np.maximum(written.starts, written.ends - 2), written.ends)),
        (written, span_hashes(written.data, written.starts, np.minimum(written.ends, written.starts + 2))),
    ]
    keys = []
    for kind, (words, hashes) in zip(_KINDS, found, strict=False):
        text = np.repeat(np.arange(len(texts)), np.diff(words.first))
        keys.append(np.unique(text * FEATURES + ((hashes ^ kind) % np.uint64(FEATURES)).astype(np.int64)))
    distinct = np.bincount(keys[0] // FEATURES, minlength=len(texts))
    share = (20 * distinct / np.maximum(1, np.diff(plain.first))).astype(np.int64)
    length = np.log2(1 + np.diff(plain.first)).astype(np.int64)
    keys.append(np.arange(len(texts)) * FEATURES + 32 * np.minimum(share, 20) + np.minimum(length, 31))
    every = np.unique(np.concatenate(keys))
    return every // FEATURES, every % FEATURES


@dataclass
class OrdinalModel:
    """Feature weights and the ascending thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, score: np.ndarray) -> np.ndarray:
        """Probability, per score, of a grade above each threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -50, 50)))


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, top: int, epochs: int = 12, batch: int = 256, rate: float = 0.1, decay: float = 1e-4) -> OrdinalModel:
    """Maximum likelihood by adaptive gradient steps, with weight decay."""
    weights, squares = np.zeros(FEATURES), np.full(FEATURES, 1e-3)
    model = OrdinalModel(weights, np.arange(top, dtype=float) - top / 2)
    random = np.random.default_rng(7)
    for _ in range(epochs if len(rows) else 0):
        order = random.permutation(len(rows))
        for begin in range(0, len(order), batch):
            chosen = order[begin : begin + batch]
            text = np.repeat(np.arange(len(chosen)), [len(rows[i]) for i in chosen])
            features, grade = np.concatenate([rows[i] for i in chosen]), grades[chosen]
            score = np.bincount(text, weights[features], len(chosen))
            tails = np.hstack([np.ones((len(chosen), 1)), model.tails(score), np.zeros((len(chosen), 1))])
            upper, lower = tails[np.arange(len(chosen)), grade], tails[np.arange(len(chosen)), grade + 1]
            gradient = np.bincount(features, (1 - upper - lower)[text], FEATURES) - decay * len(chosen) * weights
            squares += gradient**2
            weights += rate * gradient / np.sqrt(squares)
            likely = np.maximum(upper - lower, 1e-9)
            for k in range(top):
                slope = np.where(grade == k, lower * (1 - lower), 0) - np.where(grade == k + 1, upper * (1 - upper), 0)
                model.thresholds[k] += 0.5 * np.mean(slope / likely)
            model.thresholds = np.maximum.accumulate(model.thresholds)
    return model


def fit_quality(docs: DataFrame, ratings: DataFrame, top: int, sample: int = 12_000, key: str = "doc_id", text: str = "text") -> OrdinalModel:
    """Fit on about ``sample`` rated documents, chosen by a hash of their id.

    ``ratings`` has ``key`` and ``grade`` (0 to ``top``); rows with a null are
    ignored.  Without ratings every weight is zero.
    """
    rated = ratings.select(F.col(key).alias("key"), F.col("grade").cast("int")).dropna()
    share = min(1.0, sample / max(1, rated.count()))
    chosen = rated.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(share * 1_000_000))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in groups_by_size(batch.column(1).to_pylist()):
                text, feature = _features(texts)
                parts = np.split(feature, np.searchsorted(text, np.arange(1, len(texts))))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), list_array(parts, np.int32)], ["grade", "features"])
                at += len(texts)

    # The sample bounds the broadcast side: some 12,000 pairs of numbers.
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).join(F.broadcast(chosen), "key")
    found = rows.select("grade", "text").mapInArrow(run, "grade int, features array<int>").toArrow()
    features = [x.values.to_numpy() for x in found["features"]] if found.num_rows else []
    return fit_ordinal(features, found["grade"].to_numpy(), top)


def quality(model: OrdinalModel, docs: DataFrame, text: str = "text") -> Column:
    """A struct column: ``expected_grade`` and ``best_probability`` of each text.

    Null texts and texts without a word get 0 for both.
    """
    shared = broadcast_value(docs.sparkSession, model)

    @F.arrow_udf("struct<expected_grade: double, best_probability: double>")
    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [np.zeros((0, 2))]
            for texts in groups_by_size(batch.to_pylist()):
                index, feature = _features(texts)
                tails = shared.value.tails(np.bincount(index, shared.value.weights[feature], len(texts)))
                empty = [not (t and t.strip()) for t in texts]
                tails[empty] = 0
                found.append(np.column_stack([tails.sum(1), tails[:, -1]]))
            both = np.concatenate(found)
            yield pa.StructArray.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["expected_grade", "best_probability"])

    return rate.asNondeterministic()(F.col(text).cast("string"))


def graded(labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """Grades from yes/no labels: 0 toxic, 1 poor, 2 good."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    return labels.select(key, grade.alias("grade"))
