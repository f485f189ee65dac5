"""Runs of the corpus operators over a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.config import prepare_session
from clickweave.llm import (decontaminate, exact_dedup, html_text, language_id, near_dedup, piece_codec,
                            quality_model, repeated_passages, secret_scan, token_alignment, token_counts, url_filter,
                            whitening)
from clickweave.sources.tables import read_table

URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(prepare_session(spark), tables_dir, name)


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and which documents exceed a context of 2,048."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_path("word_bpe_49k.json")).drop("text")


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).drop("html").withColumn("n_chars", F.length("text").cast("long"))


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier ones, as a digest."""
    kept = repeated_passages.remove_repeated_passages(_table(spark, tables_dir, "documents"), length=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document; a document counts as a repository, its source as the owner."""
    return secret_scan.scan_secrets(_table(spark, tables_dir, "documents"), repository="doc_id", owner="source")


def held_out(parts: int = 4, part: int = 2, doc_id: str = "doc_id"):
    """Whether a document belongs to the share, by checksum of its id, that is kept from learning."""
    return F.crc32(F.col(doc_id).cast("string")) % parts == part


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document, learnt from the documents that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    profiles = language_id.learn_profiles(docs.where(~held_out()), "lang", "text", "doc_id")
    return language_id.identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), profiles).drop("text")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the group of identical texts it belongs to."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return exact_dedup.deduplicate(docs).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with its fingerprint and group of near-duplicates."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, radius=3)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents: one row per document and item."""
    return decontaminate.find_benchmark_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of each document, and whether they decode to the same text."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return piece_codec.encode_texts(docs, tokenizer_path("piece_bpe_32k.model")).drop("text")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page by URL rules and by what its aliases are."""
    pages = _table(spark, tables_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    judged = url_filter.filter_urls(pages.select("page_id", "url"), rules, url_filter.alias_links(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document, learnt from the labelled documents that are not held out."""
    apart = held_out(3, 1)
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", apart.alias("held_out"), "text", F.floor(F.log2(F.col("n_chars") + 1)).alias("size_class"))
    labels = _table(spark, tables_dir, "labels").where(~apart)
    model = quality_model.learn_quality(docs, labels, "doc_id", "quality", metadata=["size_class"])
    return quality_model.score_quality(docs, model, metadata=["size_class"]).drop("text", "size_class")


def token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how common their links are."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    aligned = token_alignment.align_tokens(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    counted = token_alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("text", "groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum",
                          "groups_sha256")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four whitened components of each embedding, with the figures of the fit.

    `deviation` is the squared distance from the mean, times the squared number of vectors;
    beyond the range of a long it is null.
    """
    vectors = _table(spark, tables_dir, "embeddings").select(
        "vec_id", whitening.whole_numbers(F.col("embedding")).alias("x")).where("x IS NOT NULL")
    fit = whitening.fit_whitening(vectors, "x", components=4)
    n = F.lit(fit.count).cast("long")
    apart = F.zip_with("x", F.array(*map(F.lit, fit.sums)).cast("array<long>"),
                       lambda x, total: F.try_subtract(F.try_multiply(n, x), total))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda all_, d: F.try_add(all_, F.try_multiply(d, d)))
    explained = F.array(*(F.lit(float(e / fit.total)) for e in fit.variances)).cast("array<double>")
    rows = vectors.select("vec_id", deviation.alias("deviation"), whitening.whitened(F.col("x"), fit).alias("components"))
    return rows.select("vec_id", "deviation", F.posexplode("components").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(fit.identity_error).alias("identity_error"))
