"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes what the one before it kept. Between stages the documents are written to
the shared folder, so that a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.config import prepare_session
from clickweave.llm import decontaminate, exact_dedup, language_id, near_dedup, piece_codec
from clickweave.llm.corpus_runs import held_out, tokenizer_path
from clickweave.llm.storage import stored, with_places
from clickweave.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be made out."""
    profiles = language_id.learn_profiles(docs.where(~held_out()), "lang", "text", "doc_id")
    guessed = language_id.identify_languages(docs, profiles)
    return guessed.where(F.col("lang_pred") != language_id.UNKNOWN).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of identical texts."""
    return exact_dedup.deduplicate(docs).where("kept").select(*docs.columns)


PLACE = "_row_place"  # a name that no column of the documents has


def _without(placed: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows of a table with places, less those at the given ones. Ids may be missing or repeated, places not."""
    gone = dropped.select("place.file", "place.at").distinct()
    same = (placed[f"{PLACE}.file"] == gone["file"]) & (placed[f"{PLACE}.at"] == gone["at"])
    return placed.join(gone, same, "left_anti").drop(PLACE)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; one without an id only if none has any."""
    placed = with_places(docs, PLACE)
    keys = placed.select("text", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(PLACE).alias("place")).alias("key"))
    groups = near_dedup.near_duplicates(keys, shingle=3, radius=3, id_col="key")
    return _without(placed, groups.where("key.place != component_id.place").select("key.place"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    placed = with_places(docs, PLACE)
    texts = placed.select("text", F.col(PLACE).alias("place"))
    return _without(placed, decontaminate.find_benchmark_items(texts, read_table(spark, sf_dir, "benchmark"), id_col="place"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each document."""
    return piece_codec.encode_texts(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(prepare_session(spark), sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
