"""Labelled documents that classifiers learn from, and a small logistic fit."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str = "doc_id", folds: int = 5) -> Column:
    """A document's fold, from the CRC-32 of its id written as text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds


def training_sample(
    documents: DataFrame, labels: DataFrame, label: str, rows: int, longest: int
) -> tuple[list[bytes], np.ndarray]:
    """Texts and 0/1 labels of at most ``rows`` labelled documents outside fold 0.

    The rows with the lowest id hashes are taken, so the sample does not
    depend on file order. Texts over ``longest`` bytes are left out of the
    sample, which bounds it at ``rows * longest`` bytes; documents whose labels
    are null or contradict each other are left out too. Rows that share an id
    give their first text in order. Null texts are empty ones.

    The sample is chosen by id alone; only the texts chosen leave their scan.
    """
    known = (
        labels.where(F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("low"), F.max(label).alias("high"))
        .where("low = high")
        .select("doc_id", F.col("low").alias("label"))
    )
    texts = documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")).where(
        (fold() != 0) & (F.octet_length("text") <= longest)
    )
    place = F.xxhash64("doc_id").alias("place")
    chosen = texts.select("doc_id").distinct().join(known, "doc_id").orderBy(place, "doc_id").limit(rows)
    sample = (
        texts.join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select(place, "doc_id", "text", "label")
        .toArrow()
        .sort_by([("place", "ascending"), ("doc_id", "ascending")])
    )
    return sample["text"].to_pylist(), np.array(sample["label"].to_pylist(), float)


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        p = probability(features @ weights)
        gradient = features.T @ (p - labels) + penalty * weights
        curvature = (features * (p * (1 - p))[:, None]).T @ features + penalty * np.eye(len(weights))
        weights -= np.linalg.solve(curvature, gradient)
    return weights


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))
