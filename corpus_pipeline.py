"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes a SparkSession, the output of the previous stage and the input table directory. All stages except the
last preserve their input columns, regardless of column names. Every stage handles nulls in any column, duplicate rows,
texts of any length and empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotelake.llm.decontamination import drop_contaminated
from quotelake.llm.jaccard_join import drop_near_duplicates
from quotelake.llm.language import train_language_model
from quotelake.llm.queries import pack_for_training, toxicity_model
from quotelake.session import build_session
from quotelake.sources.files import TemporaryFolder
from quotelake.sources.inputs import read_table, use_all_cores
from quotelake.sources.scratch import get_shared_folder, short_lived_scratch

MAX_TOXICITY = 0.5
MIN_LANGUAGE_SCORE = 0.5


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at least ``MAX_TOXICITY``. Null and empty texts count as non-toxic."""
    return docs.filter(toxicity_model(spark, sf_dir).score("text") < MAX_TOXICITY)


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail language identification: null text, no letters, or a low confidence score.

    The model is trained on the input's ``lang`` column. If no document is labelled, any text with a letter is kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(model.predict("text")["score"] >= MIN_LANGUAGE_SCORE)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Texts without words are not deduplicated."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each token a position in a training sequence. A null or empty text yields a row with no position."""
    return pack_for_training(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language", remove_unidentified),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet to the shared scratch folder and deleted once the next stage completes.
    The final output is kept for the lifetime of the application.
    """
    docs = use_all_cores(read_table(spark, sf_dir, "documents"))
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = TemporaryFolder(spark, get_shared_folder(spark))
        with short_lived_scratch():
            stage(spark, docs, sf_dir).write.parquet(stage_dir / name)
        if previous_dir:
            previous_dir.discard()
        docs = spark.read.parquet(stage_dir / name)
        previous_dir = stage_dir
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output",
        help="new folder for the place of every piece in the sequences, as Parquet",
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
