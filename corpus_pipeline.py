"""A training corpus from raw documents, in five stages.

Each stage's rows are written and read again before the next one starts, so a
lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from klimspark.llm import stages
from klimspark.llm.queries import table
from klimspark.session import work_path

STAGES = [
    ("quality classifier", stages.good_documents),
    ("language identification", stages.documents_of_known_language),
    ("near duplicates", stages.distinct_documents),
    ("benchmark decontamination", stages.clean_documents),
    ("encoding", stages.encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
