"""The stages that make a training corpus of raw documents.

Poor and toxic documents go first, then those whose language is unclear.  One
document of each group of near copies stays, documents with passages of the
benchmark are dropped, and the rest is encoded.  Each stage's rows are written
and read again before the next one starts, so a lost executor repeats one
stage at most.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from klimspark.llm import bpe, decontaminate, language, quality_model, similar
from klimspark.llm.queries import SELECTED, table, tokenizer_file
from klimspark.session import work_path

#: Documents whose language is less certain are dropped.
LEAST_CERTAIN = 0.5
#: Near copies share this percentage of their shingles of so many words.
SHINGLE_WORDS, NEAR_PERCENT = 5, 80


def _new_name(docs: DataFrame) -> str:
    """A name that no column has."""
    return "_found" + "_" * max(map(len, docs.columns))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose best grade is likely enough; empty texts go."""
    model = quality_model.fit_quality(docs, quality_model.graded(table(spark, sf_dir, "labels")), top=2)
    name = _new_name(docs)
    return docs.withColumn(name, quality_model.quality(model, docs)).where(F.col(name)["best_probability"] >= SELECTED).drop(name)


def documents_of_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language the models tell with confidence."""
    name = _new_name(docs)
    found = language.with_language(language.learn_languages(docs), docs, name)
    return found.where(F.col(name)["score"] >= LEAST_CERTAIN).drop(name)


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """The documents with a column ``name`` that tells their rows apart, whatever their ids.

    It is a row's place in its file, so it stays the same however often the
    files are read.  Rows that don't come straight from files are written to
    the shared folder first.
    """
    try:
        place = docs.metadataColumn("_metadata")
        return docs.withColumn(name, F.struct(F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("row")))
    except AnalysisException:
        path = work_path(docs.sparkSession, "documents")
        docs.write.parquet(path)
        return numbered(docs.sparkSession.read.parquet(path), name)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Different texts under one id all stay, and copies without an id go like
    others.
    """
    row = _new_name(docs)
    rows = numbered(docs, row)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col(row).alias("row"))
    groups = similar.near_duplicates(rows.select(key.alias("key"), "text"), "key", length=SHINGLE_WORDS, percent=NEAR_PERCENT)
    first = groups.where("key.row = component_id.row").select(F.col("key.row").alias(row))
    return rows.join(first, row, "left_semi").drop(row)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark, each judged by its own text."""
    row = _new_name(docs)
    rows = numbered(docs, row)
    found = decontaminate.benchmark_overlap(rows.select(row, "text"), table(spark, sf_dir, "benchmark"), key=row)
    return rows.join(found.where("n_hit > 0").select(row), row, "left_anti").drop(row)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that a model reads from them."""
    return bpe.encode_and_decode(docs, tokenizer_file("word_bpe_49k.json"))
