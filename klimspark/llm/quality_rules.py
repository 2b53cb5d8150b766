"""Rejection rules whose cutoffs carry a guarantee.

Each rule rejects documents whose measure exceeds a cutoff.  On labelled good
documents of a stratum (a language), a cutoff is usable if an exact binomial
test rules out, at the corrected level, that it turns away more than the
allowed share of good documents.  The strictest usable cutoff is taken; a
stratum with too few labels gets none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from klimspark.llm.tasks import groups_by_size
from klimspark.llm.words import NOT_SPACE, Words, mix

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_WORD_CHAR = NOT_SPACE & ((np.arange(256) & 0xC0) != 0x80)
_SPACES = " \t\n\v\f\r"
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Measure of each rule and the cutoffs tried, from strict to lax.
RULES: dict[str, tuple[str, list[float]]] = {
    "symbols_per_word": ("n_symbols / n_words", [0.05, 0.1, 0.2, 0.4, 0.8, 1.6]),
    "duplicate_lines_per_word": ("n_dup_lines / n_words", [0.005, 0.01, 0.02, 0.05, 0.1, 0.2]),
    "repeated_word_share": ("n_repeat_words / n_words", [0.01, 0.02, 0.05, 0.1, 0.15]),
    "mean_word_length": ("word_chars / n_words", [8.0, 9.0, 10.0, 12.0, 15.0, 20.0]),
}


def _measure(texts: list[str | None]) -> list[np.ndarray]:
    words = Words(texts, NOT_SPACE, lower=False)
    per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[words.text_starts])
    hashes, first = words.shingles(5)
    text = np.searchsorted(words.first, first, "right").astype(np.uint64)
    keys = mix(hashes + text * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, first[again], 1)
    np.add.at(change, first[again] + 5, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change)[:-1] > 0)])
    duplicates = []
    for value in texts:
        lines = [line for line in (value or "").split("\n") if line.strip(_SPACES)]
        duplicates.append(len(lines) - len(set(lines)))
    return [np.diff(words.first), per_text(_WORD_CHAR[words.data]), per_text(_SYMBOL[words.data]), np.array(duplicates), np.diff(covered[words.first])]


def measure(text: Column) -> Column:
    """A struct column of counts for each text; a null text has zeros.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in five-word windows that occur more than once).
    """

    @F.arrow_udf("struct<" + ", ".join(f"{name}: bigint" for name in _MEASURES) + ">")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            groups = [_measure(texts) for texts in groups_by_size(batch.to_pylist())]
            columns = [np.concatenate([np.zeros(0, np.int64), *(g[i] for g in groups)]) for i in range(len(_MEASURES))]
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], _MEASURES)

    return run.asNondeterministic()(text.cast("string"))


def at_most(k: int, n: int, p: float) -> float:
    """Probability of at most ``k`` successes in ``n`` trials, exactly summed."""
    log = lambda i: math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
    return min(1.0, math.fsum(math.exp(log(i)) for i in range(k + 1)))


def choose_cutoffs(measured: DataFrame, good: DataFrame, risk: float, error: float, key: str = "doc_id", stratum: str = "lang") -> DataFrame:
    """One row per stratum with a cutoff (or null) for every rule.

    With probability 1 - ``error`` all rules together turn away at most the
    share ``risk`` of good documents in every stratum.  ``good`` lists ids of
    labelled good documents.
    """
    counts = [F.sum((F.expr(value) > cut).cast("int")).alias(f"{name}_{i}") for name, (value, cuts) in RULES.items() for i, cut in enumerate(cuts)]
    holdout = measured.where("n_words > 0").join(good.select(key).distinct(), key, "left_semi")
    rows = holdout.groupBy(stratum).agg(F.count("*").alias("n"), *counts).collect()  # one row per stratum
    level = error / max(1, len(rows) * len(counts))
    found = []
    for row in rows:
        cutoffs = {}
        for name, (_, cuts) in RULES.items():
            usable = [cut for i, cut in enumerate(cuts) if at_most(row[f"{name}_{i}"], row["n"], risk / len(RULES)) <= level]
            cutoffs[name] = min(usable, default=None)
        found.append((row[stratum], *cutoffs.values()))
    return measured.sparkSession.createDataFrame(found, f"{stratum} string, " + ", ".join(f"{name}_cutoff double" for name in RULES))


def apply_cutoffs(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``rules_failed``: whether any rule of the row's stratum rejects it."""
    limits = cutoffs.withColumnRenamed(stratum, "limit_stratum")
    joined = measured.join(limits, F.col(stratum).eqNullSafe(F.col("limit_stratum")), "left")
    failed = [F.coalesce(F.expr(value) > F.col(f"{name}_cutoff"), F.lit(False)) for name, (value, _) in RULES.items()]
    any_failed = failed[0] | failed[1] | failed[2] | failed[3]
    return joined.withColumn("rules_failed", F.when(F.col("n_words") > 0, any_failed).otherwise(False)).drop("limit_stratum", *(f"{name}_cutoff" for name in RULES))
