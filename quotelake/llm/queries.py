"""Queries that run each corpus operator on a full table in a Parquet data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, xxhash64

from quotelake.llm.decontamination import find_contamination
from quotelake.llm.extraction import main_text
from quotelake.llm.jaccard_join import jaccard_join
from quotelake.llm.language import train_language_model
from quotelake.llm.licences import LicenceScanner
from quotelake.llm.packing import pack_documents
from quotelake.llm.quality import train_quality
from quotelake.llm.sharding import assign_shards
from quotelake.llm.tokens import Tokeniser
from quotelake.llm.top_k import exact_top_k, quantise
from quotelake.llm.toxicity import ToxicityModel, train_toxicity
from quotelake.sources.inputs import read_table, use_all_cores

SEQUENCE_TOKENS = 2048
SHARDS = 24
# Holdout folds as (modulus, remainder): a document is held out of training if crc32(doc_id) % modulus == remainder.
_TOXICITY_FOLD = (5, 0)
_LANGUAGE_FOLD = _QUALITY_FOLD = (3, 1)
_RECORD_HEADER_BYTES = 8
_MENTION_SCORE = 0.5


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of each page, along with its length in code points."""
    pages = _read_texts(spark, data_dir, "pages")
    extracted = pages.select("page_id", "url", main_text("html").alias("text"))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by inner product, with vectors quantised in steps of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding", 64).alias("vector")
    )
    return exact_top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic. One fifth of the labels are held out."""
    score = toxicity_model(spark, data_dir).score("text")
    return _classify_documents(
        _read_texts(spark, data_dir, "documents"), score, _TOXICITY_FOLD
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in a 10-gram shared with a benchmark item, and summarise those items."""
    matches = find_contamination(
        _read_texts(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches.selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (words, span) -> words + span.last - span.first + 1) as n_hit",
        "bigint(size(item_ids)) as n_items",
        "sha2(array_join(sort_array(cast(item_ids as array<string>)), ','), 256) as items_sha256",
        "size(spans) > 0 as contaminated",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and link count at 75% Jaccard similarity over five-word shingles."""
    components = jaccard_join(_read_texts(spark, data_dir, "documents"))
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability. One third of the documents are held out."""
    docs = _read_texts(spark, data_dir, "documents")
    held_out = _is_held_out(*_LANGUAGE_FOLD)
    prediction = train_language_model(docs.filter(~held_out)).predict("text")
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return scored.selectExpr(
        "doc_id", "held_out", "guess.language as lang_pred", "guess.score"
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that each document mentions or quotes.

    The base columns cover name mentions only. The score is the highest notice coverage, or 0.5 for a mention alone.
    """
    docs = _read_texts(spark, data_dir, "documents")
    findings = docs.select(
        "doc_id", LicenceScanner().scan("text").alias("found")
    ).select("doc_id", "found.*")
    return findings.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) as n_base",
        "array_min(mentions.first_word) as first_word",
        "array_max(mentions.first_word) as last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') as base_labels",
        "array_join(sort_array(array_union(mentions.label, spans.label)), ',') as labels",
        f"greatest(array_max(spans.coverage), if(size(mentions) > 0, {_MENTION_SCORE}D, 0D)) as score",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Assign each document's tokens to positions in the training sequences; see :func:`pack_for_training`."""
    return pack_for_training(_read_texts(spark, data_dir, "documents"), vocabulary)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high-quality prose. One third of the labels are held out."""
    docs = _read_texts(spark, data_dir, "documents")
    model = train_quality(
        docs, _read_training_labels(spark, data_dir, "quality", _QUALITY_FOLD)
    )
    return _classify_documents(docs, model.score("text"), _QUALITY_FOLD)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size. Identical texts are co-located; null is treated as empty."""
    text = coalesce("text", lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text).cast("bigint") + _RECORD_HEADER_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    return assign_shards(records, SHARDS, group="text_hash", size="size").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the labelled documents in ``data_dir``."""
    labels = _read_training_labels(spark, data_dir, "toxic", _TOXICITY_FOLD)
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def pack_for_training(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences, each with at most one piece per source and per distinct text."""
    token_count = Tokeniser(vocabulary).count("text")
    return pack_documents(
        docs,
        SEQUENCE_TOKENS,
        length=token_count,
        source="source",
        cluster=xxhash64("text"),
    )


def _read_texts(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return use_all_cores(read_table(spark, data_dir, table_name))


def _is_held_out(modulus: int, remainder: int) -> Column:
    """Return whether a row is in the holdout fold. Rows with a null id have no checksum and are always held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % modulus == remainder,
        lit(True),
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, fold: tuple[int, int]
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out(*fold))
        .select("doc_id", col(label_col).alias("label"))
    )


def _classify_documents(
    docs: DataFrame, score: Column, fold: tuple[int, int]
) -> DataFrame:
    scored = docs.select(
        "doc_id", _is_held_out(*fold).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
