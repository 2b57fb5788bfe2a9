"""Jobs over the corpus tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promiseflow.llm import (byte_bpe, chat, decontamination, html_extract, line_dedup, merge_automaton, pii, quality_rules,
                             repetition, simhash, spelling, substring_dedup, token_files)
from promiseflow.session import scratch_path


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return quality_rules.quality_verdicts(docs)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts per kind, all spans, and a digest of the base kinds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = pii.find_personal_data(docs).select("doc_id", "pii")
    base = F.filter("pii", lambda s: s["kind"].isin(*pii.BASE))

    def count(kind: str) -> Column:
        return F.size(F.filter("pii", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, pii.BASE),
        F.sha2(pii.span_text(base).cast("binary"), 256).alias("base_sha256"),
        pii.span_text(F.col("pii")).alias("spans"))


def byte_bpe_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document with the multilingual byte vocabulary, decode it again, and digest both."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    encoded = byte_bpe.encode_texts(docs, ranks).select("doc_id", "token_ids")
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def automaton_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document with the tokenization automaton of the byte vocabulary, decode it again, and digest both."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    encoded = merge_automaton.encode_texts(docs, vocabulary).select("doc_id", "token_ids")
    return merge_automaton.decode_ids(encoded, vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def token_file_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document's ids to sequence files and list the documents as read back from them."""
    words = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    target = scratch_path(spark, "token-files")
    target = target if ":" in target else f"file://{target}"
    return token_files.read_documents(token_files.write_token_files(docs, words, target, end_id=1))


def chat_report(conversations: DataFrame) -> DataFrame:
    """Format all conversations for training and list them as read back from the formatted texts."""
    return chat.conversation_digests(chat.chat_examples(conversations))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return html_extract.extract_main_text(pages)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in documents, whole or slightly changed."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return decontamination.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def line_dedup_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def recurring_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty words or more that documents share with earlier ones."""
    return substring_dedup.repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Runs of repeated words of every document: how many, the longest one, and digests of all and of what is left.

    Of runs of equal length the first counts, then the one with the smallest period;
    documents without runs have nulls there.
    """
    found = repetition.collapse_repetition(docs.select("doc_id", "text"))
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"], r["length"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
                    F.col("longest.length").alias("length"), F.col("longest.period").alias("period"),
                    F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
                    F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))).cast("binary"), 256)
                    .alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))


def spelling_report(docs: DataFrame) -> DataFrame:
    """Words of seven letters or more that occur twice or more, with their usual form where they look misspelt."""
    return spelling.spelling_variants(spelling.word_counts(docs))
