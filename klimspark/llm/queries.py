"""Text jobs over the tables of one folder, with production settings.

Each function takes (spark, data_dir), reads ``<data_dir>/<table>.parquet``
whole and returns a DataFrame.  Stores and archives are written to new folders
under the cluster's shared checkpoint folder and read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from klimspark.llm import (
    bpe, decontaminate, html_text, language, licenses, merkle, neighbours, phrases, quality_model, quality_rules, similar, token_store, web_archive,
)
from klimspark.session import checkpointed, work_path

#: Documents are selected if the best grade is at least this likely.
SELECTED = 0.5


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    rows = bpe.encode_and_decode(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return rows.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as a token store and check-sum every document read back from it."""
    path = work_path(spark, "tokens")
    token_store.write_tokens(table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark."""
    rows = decontaminate.benchmark_overlap(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return rows.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and list the records read back."""
    path = work_path(spark, "archive")
    web_archive.write_archive(table(spark, data_dir, "pages"), path, date="2024-01-01T00:00:00Z")
    return web_archive.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def rated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is selected."""
    docs = table(spark, data_dir, "documents")
    model = quality_model.fit_quality(docs, quality_model.graded(table(spark, data_dir, "labels")), top=2)
    rows = docs.select("doc_id", quality_model.quality(model, docs).alias("found")).select("doc_id", "found.*")
    return rows.withColumn("selected", F.col("best_probability") >= SELECTED)


def screened_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and the verdict of the fixed and the learned rules."""
    docs = table(spark, data_dir, "documents")
    measured = checkpointed(docs.select("doc_id", "lang", quality_rules.measure(F.col("text")).alias("m")).select("doc_id", "lang", "m.*"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    good = table(spark, data_dir, "labels").where("quality = 1")
    cutoffs = quality_rules.choose_cutoffs(measured.where("NOT base_failed"), good, risk=0.02, error=0.05)
    rows = quality_rules.apply_cutoffs(measured, cutoffs)
    return rows.withColumn("kept", ~F.col("base_failed") & ~F.col("rules_failed")).drop("lang", "rules_failed")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    rows = table(spark, data_dir, "pages").select("page_id", "url", html_text.extract(F.col("html")).alias("text"))
    return rows.withColumn("n_chars", F.length("text").cast("bigint"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, from models that never saw a fifth of them."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "UTF-8")) % 5 == 0
    models = language.learn_languages(docs.where(~held_out))
    rows = language.with_language(models, docs.select("doc_id", "text", held_out.alias("held_out")), "found")
    return rows.select("doc_id", "held_out", "found.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-identical documents to which every document belongs."""
    return similar.near_duplicates(table(spark, data_dir, "documents"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices and texts in every document."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"))


def proved_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof of every document in a manifest of the corpus, checked on a copy.

    In the copy, half of the documents have lost their line feeds; those that
    had any no longer lead to the manifest's root.
    """
    columns = ["doc_id", "source", "lang", "n_chars"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    copy = F.when(changed, merkle.row_digest([*columns, F.translate("text", "\n", "")]))
    path = work_path(spark, "manifest")
    digest = merkle.row_digest([*columns, "text"])
    merkle.write_manifest(table(spark, data_dir, "documents"), path, "doc_id", "source", digest, kept=[copy.alias("copy")])
    rows = merkle.read_proofs(spark, path)
    rows = rows.withColumn("folded_root", merkle.fold(F.coalesce("kept.copy", "leaf"), F.col("proof")))
    return rows.select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of every language whose words belong together."""
    return phrases.collocations(table(spark, data_dir, "documents")).withColumn("rank", F.col("rank").cast("bigint"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one, among all others."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
