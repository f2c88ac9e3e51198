"""From raw documents to piece ids for training, in five stages.

Poor texts go first, as that is cheap and spares the rest work. One text of each group of
near duplicates stays. Texts that repeat benchmark items go, secrets are blanked out, and
what is left is encoded. Every stage's result is written before the next one reads it, so a
lost executor never reaches back into an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercalake.llm.decontamination import drop_contaminated
from mercalake.llm.documents import read_documents, write_once
from mercalake.llm.near_duplicates import keep_one_of_each_class
from mercalake.llm.quality import keep_good_texts
from mercalake.llm.secret_scan import redact_secrets
from mercalake.llm.sentencepiece_text import encode_texts


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good_texts(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_of_each_class(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return encode_texts(docs)


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", keep_distinct),
    ("benchmark", keep_unseen),
    ("secrets", blank_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder; returns the encoded documents."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
