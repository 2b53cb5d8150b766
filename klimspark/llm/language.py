"""Language identification with character n-gram models.

Each language gets an interpolated Kneser-Ney model over four characters,
estimated from counts of the whole labelled corpus.  The models share sorted
arrays of packed n-grams with one log-probability per language.  A text gets
the language with the lowest cross-entropy per character; a confidence,
calibrated on labelled texts, allows doubtful texts to be rejected.

Models of more windows than a task should hold stay in tables, spread by
n-gram, and are joined to the windows of the texts.  Both ways give the same
probabilities, and neither leaves windows out.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from klimspark.llm.tasks import broadcast_value, groups_by_size, list_array
from klimspark.session import checkpointed

ORDER = 4
DISCOUNT = 0.75
#: Largest product of distinct windows and languages that a task holds in memory; 8 bytes each while learning.
MOST_CELLS = 8_000_000
#: One in so many texts tests the confidence, which is scaled by one of these factors.
TESTED = 20
SHARPNESS = [2.0**i for i in range(7)]
UNKNOWN = "und"
_WIDTH = np.uint64(16)
_SEPARATORS = np.array([c < 0x41 or 0x5B <= c <= 0x60 or 0x7B <= c < 0xAA for c in range(256)])


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Packed four-character windows of the lower-cased texts, and their text's index.

    Every text starts with three spaces; digits, punctuation and white space
    count as a space.
    """
    parts = [("   " + (t or "").lower()).encode("utf-32-le", "replace") for t in texts]
    codes = np.frombuffer(b"".join(parts), np.uint32)
    codes = np.where((codes < 256) & _SEPARATORS[np.minimum(codes, 255)], 32, codes & 0xFFFF).astype(np.uint64)
    packed = np.zeros(max(0, len(codes) - ORDER + 1), np.uint64)
    for i in range(ORDER):
        packed = (packed << _WIDTH) | codes[i : i + len(packed)]
    text = np.repeat(np.arange(len(texts)), [len(p) // 4 for p in parts])
    inside = text[: len(packed)] == text[ORDER - 1 :][: len(packed)]
    return packed[inside], text[: len(packed)][inside]


class _Lookup:
    """Positions of values in a sorted array, found from their hash's bucket."""

    def __init__(self, values: np.ndarray) -> None:
        self.bits = np.uint64(64 - max(1, min(22, int(len(values)).bit_length() + 1)))
        hashes = self._hash(values)
        self.order = np.argsort(hashes)
        self.hashes = np.append(hashes[self.order], np.uint64(2**64 - 1))
        buckets = np.arange(1 << (64 - int(self.bits)), dtype=np.uint64) << self.bits
        self.begin = np.searchsorted(self.hashes, buckets).astype(np.int32)
        self.order = np.append(self.order, -1)

    @staticmethod
    def _hash(values: np.ndarray) -> np.ndarray:
        values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)  # one to one
        return values ^ (values >> np.uint64(32))

    def find(self, values: np.ndarray) -> np.ndarray:
        """Each value's index, or -1."""
        hashes = self._hash(values)
        at = self.begin[(hashes >> self.bits).astype(np.int64)]
        behind = np.flatnonzero(self.hashes[at] < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[self.hashes[at[behind]] < hashes[behind]]
        return np.where(self.hashes[at] == hashes, self.order[at], -1)


@dataclass
class LanguageModels:
    """Per order: the known n-grams, their log-probabilities and back-off weights by language."""

    languages: list[str]
    grams: list[_Lookup]
    log_probability: list[np.ndarray]
    contexts: list[_Lookup]
    log_backoff: list[np.ndarray]
    floor: float
    sharpness: float = 1.0

    def score(self, packed: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log-probability of each window's last character, a column per language."""
        if order == 0:
            return np.full((len(packed), len(self.languages)), self.floor, np.float32)
        own = packed & np.uint64((1 << 16 * order) - 1)
        at = self.grams[order - 1].find(own)
        found = self.log_probability[order - 1][at]
        rest = np.flatnonzero(at < 0)
        if len(rest):
            context = self.contexts[order - 1].find(own[rest] >> _WIDTH)
            found[rest] = self.log_backoff[order - 1][context] + self.score(packed[rest], order - 1)
        return found

    def cross_entropy(self, texts: list[str | None]) -> np.ndarray:
        """Nats per character of each text under each language."""
        total = np.zeros((len(texts), len(self.languages)))
        packed, text = _grams(texts)
        for begin in range(0, len(packed), 1 << 19):
            piece, owner = packed[begin : begin + (1 << 19)], text[begin : begin + (1 << 19)]
            found = self.score(piece)
            for i in range(found.shape[1]):
                total[:, i] -= np.bincount(owner, found[:, i], len(texts))
        return total / np.maximum(1, np.bincount(text, minlength=len(texts)))[:, None]

    def confidence(self, entropy: np.ndarray) -> np.ndarray:
        """Probability of the best language."""
        return 1 / np.exp(-self.sharpness * (entropy - entropy.min(1, keepdims=True))).sum(1)


def estimate(languages: list[str], language: np.ndarray, packed: np.ndarray, uses: np.ndarray, discount: float = DISCOUNT) -> LanguageModels:
    """Interpolated Kneser-Ney models from the counts of four-character windows."""
    floor = -np.log(max(2, len(np.unique(packed & np.uint64(0xFFFF))) + 1))
    tables: list[tuple] = []
    lower = None
    counts = [(language, packed, uses.astype(float))]
    for order in range(ORDER - 1, 0, -1):  # below the highest order, count distinct preceding characters
        both = np.unique(np.rec.fromarrays([counts[-1][0], counts[-1][1] & np.uint64((1 << 16 * order) - 1)], names="l,g"), return_counts=True)
        counts.append((both[0].l, both[0].g, both[1].astype(float)))
    for lang, gram, count in reversed(counts):
        known, at = np.unique(gram, return_inverse=True)
        contexts, above = np.unique(known >> _WIDTH, return_inverse=True)
        table = np.zeros((len(known), len(languages)))
        table[at, lang] = count
        total, kinds = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, above, table)
        np.add.at(kinds, above, table > 0)
        backoff = np.where(total > 0, discount * kinds / np.maximum(total, 1e-9), 1.0)
        if lower is None:
            below = np.full(table.shape, np.exp(floor))
        else:
            size = len(tables)
            below = np.exp(LanguageModels(languages, *map(list, zip(*tables, strict=True)), floor).score(known, size))
        lower = np.maximum(table - discount, 0) / np.maximum(total[above], 1e-9) + backoff[above] * below
        # The last row answers lookups that found nothing.
        log_backoff = np.vstack([np.log(backoff), np.zeros(len(languages))]).astype(np.float32)
        tables.append((_Lookup(known), np.vstack([np.log(lower), np.zeros(len(languages))]).astype(np.float32), _Lookup(contexts), log_backoff))
    return LanguageModels(languages, *map(list, zip(*tables, strict=True)), floor)


def _last(gram: str, order: int) -> Column:
    """The last characters of packed n-grams."""
    return F.col(gram) if order == ORDER else F.col(gram).bitwiseAND(F.lit((1 << 16 * order) - 1))


class LanguageTables:
    """The same models as tables: per order, counts by language and n-gram, and totals by context."""

    def __init__(self, counted: DataFrame) -> None:
        counts = checkpointed(counted.select("lang", "gram", F.col("uses").cast("double").alias("n")))
        self.languages = checkpointed(counts.select("lang").distinct())
        self.orders: list[tuple[DataFrame, DataFrame]] = []
        for order in range(ORDER, 0, -1):
            if order < ORDER:  # below the highest order, count distinct preceding characters
                counts = checkpointed(counts.groupBy("lang", _last("gram", order).alias("gram")).agg(F.count("*").cast("double").alias("n")))
            context = F.shiftrightunsigned("gram", 16).alias("context")
            totals = counts.groupBy("lang", context).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
            self.orders.insert(0, (counts, checkpointed(totals)))
        self.floor = 1 / max(2, self.orders[0][0].select("gram").distinct().count() + 1)
        self.sharpness = 1.0

    def probabilities(self, grams: DataFrame) -> DataFrame:
        """``p`` of the last character of each distinct ``gram``, by language."""
        below = None
        for order, (counts, totals) in enumerate(self.orders, 1):
            rows = grams.select(_last("gram", order).alias("gram")).distinct().crossJoin(F.broadcast(self.languages))
            rows = rows.withColumns({"context": F.shiftrightunsigned("gram", 16), "suffix": _last("gram", order - 1)})
            rows = rows.join(counts, ["lang", "gram"], "left").join(totals, ["lang", "context"], "left")
            rows = rows.join(below, ["lang", "suffix"], "left") if below else rows.withColumn("below", F.lit(self.floor))
            own = F.coalesce(F.greatest(F.col("n") - DISCOUNT, F.lit(0.0)) / F.col("total"), F.lit(0.0))
            found = rows.select("lang", "gram", (own + F.coalesce(DISCOUNT * F.col("kinds") / F.col("total"), F.lit(1.0)) * F.col("below")).alias("p"))
            below = found.select("lang", F.col("gram").alias("suffix"), F.col("p").alias("below"))
        return found

    def cross_entropy(self, texts: DataFrame) -> DataFrame:
        """Nats per character by ``digest`` of the text: an array of ``entropy`` and ``lang``.

        Texts without a letter are left out.
        """

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for digest, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    if any(map(str.isalpha, text)):
                        grams, uses = np.unique(_grams([text])[0], return_counts=True)
                        yield pa.RecordBatch.from_arrays([pa.array([digest] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(uses)], ["digest", "gram", "uses"])

        rows = texts.select(F.md5("text").alias("digest"), "text").where("text IS NOT NULL").dropDuplicates(["digest"])
        windows = checkpointed(rows.mapInArrow(count, "digest string, gram bigint, uses bigint"))
        by_language = windows.join(self.probabilities(windows), "gram").groupBy("digest", "lang")
        entropy = by_language.agg((-F.sum(F.col("uses") * F.log("p")) / F.sum("uses")).alias("entropy"))
        return entropy.groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("entropy", "lang"))).alias("found"))

    def identify(self, docs: DataFrame, name: str, text: str) -> DataFrame:
        """The rows with the best language and its probability."""
        digest = name + "_digest"
        found = self.cross_entropy(docs.select(F.col(text).cast("string").alias("text")))
        likely = F.transform("found", lambda x: F.exp(-self.sharpness * (x["entropy"] - F.col("found")[0]["entropy"])))
        score = 1 / F.aggregate(likely, F.lit(0.0), lambda total, x: total + x)
        found = found.select(F.col("digest").alias(digest), F.struct(F.col("found")[0]["lang"].alias("lang_pred"), score.alias("score")).alias(name))
        none = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
        rows = docs.withColumn(digest, F.md5(F.col(text).cast("string"))).join(found, digest, "left")
        return rows.select(*(docs[c] for c in docs.columns), F.coalesce(name, none).alias(name))


def _log_loss(found: str, language: str, sharpness: float) -> Column:
    """Surprise at a text's true language; null if the models don't know it.

    ``found`` is an array of ``entropy`` and ``lang``.
    """
    least = F.array_min(F.transform(found, lambda x: x["entropy"]))
    gaps = F.transform(found, lambda x: sharpness * (x["entropy"] - least))
    true = F.filter(found, lambda x: x["lang"] == F.col(language))
    total = F.aggregate(gaps, F.lit(0.0), lambda sum_, gap: sum_ + F.exp(-gap))
    return sharpness * (F.get(true, F.lit(0))["entropy"] - least) + F.log(total)


def _models(counted: DataFrame, uses: str, most_cells: int) -> LanguageModels | LanguageTables | None:
    """Models from one column of counts; rows without a count there are left out."""
    counts = counted.where(F.col(uses) > 0).select("lang", "gram", F.col(uses).alias("uses"))
    size = counts.agg(F.approx_count_distinct("gram").alias("grams"), F.count_distinct("lang").alias("languages")).first()
    if not size.languages:
        return None
    if size.grams * size.languages > most_cells:
        return LanguageTables(counts)
    kept = counts.toArrow()
    languages, index = np.unique(np.array(kept["lang"].to_pylist()), return_inverse=True)
    return estimate(languages.tolist(), index, kept["gram"].to_numpy().view(np.uint64), kept["uses"].to_numpy())


def _sharpness(models: LanguageModels | LanguageTables, texts: DataFrame) -> float:
    """The factor on entropies that best predicts the languages of texts new to the models."""
    if isinstance(models, LanguageTables):
        found = texts.select("lang", F.md5("text").alias("digest")).join(models.cross_entropy(texts), "digest")
    else:
        shared = broadcast_value(texts.sparkSession, models)

        @F.arrow_udf("array<double>")
        def entropy(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield list_array((row for group in groups_by_size(batch.to_pylist()) for row in shared.value.cross_entropy(group)), np.float64)

        names = F.array(*map(F.lit, models.languages))
        found = texts.select("lang", F.arrays_zip(entropy("text").alias("entropy"), names.alias("lang")).alias("found"))
        found = found.select("lang", F.col("found").cast("array<struct<entropy: double, lang: string>>").alias("found"))
    loss = found.agg(*(F.avg(_log_loss("found", "lang", s)).alias(str(s)) for s in SHARPNESS)).first()
    return min(SHARPNESS, key=lambda s: loss[str(s)]) if loss[0] is not None else 1.0


def learn_languages(labelled: DataFrame, text: str = "text", language: str = "lang", most_cells: int = MOST_CELLS) -> LanguageModels | LanguageTables | None:
    """Models of every language in ``labelled``; None if it has none.

    All texts are counted.  Models are kept as tables if their distinct windows
    times their languages exceed ``most_cells``.  The confidence is scaled on
    one in ``TESTED`` texts, chosen by their content, with models that leave
    those texts out; the models returned know them too.
    """
    rows = labelled.select(F.col(language).alias("lang"), F.col(text).cast("string").alias("text")).dropna()
    tested = F.pmod(F.xxhash64("text"), F.lit(TESTED)) == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds: dict[tuple[str, bool], list[str]] = defaultdict(list)
            for name, value, apart in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                kinds[name, apart].append(value)
            for (name, apart), texts in sorted(kinds.items()):
                for group in groups_by_size(texts, 4_000_000):
                    grams, uses = np.unique(_grams(group)[0], return_counts=True)
                    columns = [pa.array([name] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(uses), pa.array(uses * (not apart))]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "uses", "learned"])

    counted = rows.select("lang", "text", tested.alias("tested")).mapInArrow(count, "lang string, gram bigint, uses bigint, learned bigint")
    counted = counted.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"), F.sum("learned").alias("learned")).persist()
    models = _models(counted, "uses", most_cells)
    partial = _models(counted, "learned", most_cells)
    counted.unpersist()
    if partial:
        models.sharpness = _sharpness(partial, rows.where(tested))
    return models


def identify(models: LanguageModels | None, docs: DataFrame, text: str = "text") -> Column:
    """A struct column: ``lang_pred`` and ``score`` (0 to 1) of each text.

    Null texts and texts without a letter are ``und`` with score 0.
    """
    shared = broadcast_value(docs.sparkSession, models)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names: list[str] = []
            scores = [np.zeros(0)]
            for texts in groups_by_size(batch.to_pylist(), 1_000_000):
                known = np.array([bool(t) and shared.value is not None and any(map(str.isalpha, t)) for t in texts])
                if known.any():
                    entropy = shared.value.cross_entropy(texts)
                    best = entropy.argmin(1)
                    names += [shared.value.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
                    scores.append(np.where(known, shared.value.confidence(entropy), 0.0))
                else:
                    names += [UNKNOWN] * len(texts)
                    scores.append(np.zeros(len(texts)))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores))], ["lang_pred", "score"])

    return run.asNondeterministic()(F.col(text).cast("string"))


def with_language(models: LanguageModels | LanguageTables | None, docs: DataFrame, name: str, text: str = "text") -> DataFrame:
    """The rows with a new column ``name``, as ``identify`` gives it, from models of any size."""
    if isinstance(models, LanguageTables):
        return models.identify(docs, name, text)
    return docs.withColumn(name, identify(models, docs, text))
