"""From raw documents to token ids: filter, clean, de-duplicate, decontaminate, encode.

``STAGES`` lists the steps. Each takes (spark, docs, folder), where ``folder``
holds the corpus tables, and returns the documents that go on; ``run`` applies
them in order and writes every result before the next step reads it. An empty
table stays empty, and further columns stay as they are, whatever their names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promiseflow.llm import byte_bpe, decontamination, line_dedup, quality_rules, simhash, words
from promiseflow.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules.

    Null and empty texts go. Rows that share a doc_id, or have none, are one document: all go if one of them fails.
    """
    name = words.unused("rejected", docs)
    rejected = quality_rules.quality_verdicts(docs).where(~F.col("kept")).select(F.col("doc_id").alias(name))
    return docs.join(rejected, docs["doc_id"].eqNullSafe(F.col(name)), "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones; n_chars follows the text.

    Every row stays, even if its text ends up empty; null texts stay null.
    """
    cleaned = line_dedup.remove_repeated_lines(docs).drop("n_removed")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of every group of near duplicates.

    Texts without words are one group. Rows without doc_id stay; rows that share one are one document.
    """
    name = words.unused("later", docs)
    later = simhash.near_duplicates(docs).where("doc_id <> component_id").select(F.col("doc_id").alias(name))
    return docs.join(later, docs["doc_id"] == F.col(name), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.remove_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every remaining document, with its language and source."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return (byte_bpe.encode_texts(docs, ranks).select("doc_id", "lang", "source", "token_ids")
            .withColumn("n_tokens", F.size("token_ids").cast("long")))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents of ``folder`` through all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
