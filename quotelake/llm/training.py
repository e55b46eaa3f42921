"""Shared classifier training utilities: bounded sampling of labelled documents, corpus-wide counts and calibration."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, xxhash64

from quotelake.llm.arrays import from_list_array, matrix_to_list_array
from quotelake.llm.texts import limit_arrow_batch_size


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, returning ``draw``, ``label`` and the full ``text``.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1). Rows with a null id or any other label are ignored. Duplicate
    ids are resolved by taking the maximum label and the maximum text.
    """
    sampled_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return texts.groupBy("draw", "label").agg(F.max("text").alias("text"))


def aggregate_count_matrix(
    df: DataFrame,
    shape: tuple[int, int],
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Build an integer matrix of fixed ``shape`` by calling ``accumulate`` on every batch of ``df``.

    Each task computes a partial matrix and a shuffle sums them, so only one matrix is collected to the driver.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial = np.zeros(shape, np.int64)
        for batch in batches:
            accumulate(partial, batch)
        nonzero_rows = np.flatnonzero(partial.any(axis=1))
        yield pa.record_batch(
            {"line": nonzero_rows, "cells": matrix_to_list_array(partial[nonzero_rows])}
        )

    limit_arrow_batch_size(df.sparkSession)
    cells = array(*(F.sum(col("cells")[column]) for column in range(shape[1])))
    sums = (
        df.mapInArrow(aggregate_partition, "line bigint, cells array<bigint>")
        .groupBy("line")
        .agg(cells.alias("cells"))
    )
    collected = sums.toArrow()
    matrix = np.zeros(shape, np.int64)
    matrix[collected["line"].to_numpy()] = from_list_array(collected["cells"])[
        0
    ].reshape(-1, shape[1])
    return matrix


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -logits))


def prior_logit(labels: np.ndarray) -> float:
    """Return the smoothed prior log-odds of label 1, which is negative when there are no labels."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 2)))


def smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Return Platt scaling targets, which prevent overconfident calibration when the classes are separable."""
    n_positive = labels.sum()
    return np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )


def log_loss(logits: np.ndarray, targets: np.ndarray) -> float:
    return float(np.sum(np.logaddexp(0.0, logits) - targets * logits))
