"""Impute missing sectors with a classifier trained on company names and descriptions."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, lit

from quotelake.models.companies import get_latest_pulls, parse_overview_pulls

_WORD_BUCKETS = 1 << 15


def build_labelled_texts(bronze_overview: DataFrame) -> DataFrame:
    """Return each ticker's latest ``sector`` and ``words``, and its ``role``: train, test (fixed 20%) or unlabelled."""
    role = "case when sector is null then 'unlabelled' when crc32(binary(ticker)) % 5 = 0 then 'test' else 'train' end"
    words = r"regexp_extract_all(lower(concat_ws(' ', company_name, description)), r'[\p{L}\p{N}]+', 0)"
    latest_pulls = get_latest_pulls(
        parse_overview_pulls(bronze_overview, {"description": "Description"})
    )
    return latest_pulls.selectExpr(
        "ticker", f"{role} as role", "sector", f"{words} as words"
    )


def train_classifier(texts: DataFrame) -> PipelineModel | None:
    """Fit complement naive Bayes on hashed TF-IDF features. Return ``None`` if there are no training rows.

    Feature hashing keeps every word regardless of vocabulary size. Term frequencies are binary, so that a very long
    description does not dominate its sector, and IDF down-weights words that most companies use.
    """
    training = texts.filter("role = 'train'").withColumnRenamed(
        "sector", "known_sector"
    )
    if training.isEmpty():
        return None
    stages = [
        StringIndexer(
            inputCol="known_sector", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="words", outputCol="counts", numFeatures=_WORD_BUCKETS, binary=True
        ),
        IDF(inputCol="counts", outputCol="features"),
        NaiveBayes(modelType="complement"),
    ]
    return Pipeline(stages=stages).fit(training)


def predict_sectors(texts: DataFrame, classifier: PipelineModel | None) -> DataFrame:
    """Return each ticker's most probable sector and its probability. The true sector is not used for scoring."""
    if classifier is None:
        null_predictions = [
            "string(null) as predicted_sector",
            "double(null) as confidence",
        ]
        return texts.selectExpr("ticker", "role", "sector", *null_predictions)
    indexer, *scoring_stages = classifier.stages
    return (
        PipelineModel(scoring_stages)
        .transform(texts)
        .select(
            "ticker",
            "role",
            "sector",
            lit(indexer.labels)[col("prediction").cast("int")].alias(
                "predicted_sector"
            ),
            array_max(vector_to_array(col("probability"))).alias("confidence"),
        )
    )


def compute_test_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the number of test rows and the fraction classified correctly."""
    held_out = predictions.filter("role = 'test'")
    return held_out.selectExpr(
        "count(*) as test_rows", "avg(int(predicted_sector <=> sector)) as accuracy"
    )
