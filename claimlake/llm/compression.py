"""Classifying texts by how well zstandard dictionaries of two kinds of text compress them."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents of each class that a classifier learns from, and their longest text.
SAMPLE_DOCUMENTS = 2000
SAMPLE_CHARS = 20_000


def compressor(content: bytes, level: int, min_match: int = 0) -> zstandard.ZstdCompressor:
    """A compressor that knows ``content``, a trained dictionary or plain text, and writes no
    headers that every text would pay for."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        level,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        write_checksum=False,
        write_dict_id=False,
        min_match=min_match,
    )
    known = zstandard.ZstdCompressionDict(content)
    known.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(compression_params=parameters, dict_data=known)


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, per_class: int = SAMPLE_DOCUMENTS
) -> list[tuple[str, int, float]]:
    """Up to ``per_class`` texts of each label 0 and 1, always the same ones, with how many
    labelled documents each stands for.

    Ids are chosen by hash before any text is read.  Texts over ``SAMPLE_CHARS`` characters
    are not learned from.
    """
    order = F.xxhash64("doc_id")
    of = lambda value: (
        labels.where((F.col(label) == value) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("_label"))
        .orderBy(order, "doc_id")
        .limit(per_class)
    )
    chosen = F.broadcast(of(0).unionByName(of(1)))
    texts = documents.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARS)
    rows = texts.join(chosen, "doc_id").select("doc_id", "text", "_label").collect()
    counts = dict(labels.groupBy(F.col(label).cast("int")).count().where(F.col(label).isin(0, 1)).collect())
    taken = Counter(r["_label"] for r in rows)
    return [
        (r.text, r["_label"], counts[r["_label"]] / taken[r["_label"]])
        for r in sorted(rows, key=lambda r: (zlib.crc32(str(r.doc_id).encode()), r.doc_id, r.text))
    ]


@dataclass
class Calibration:
    """A logistic curve over features, which turns them into a probability of label 1."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, stands_for: np.ndarray, ridge: float = 1.0) -> Calibration:
        """The curve of greatest likelihood, drawn towards 0 by ``ridge``; Newton's method."""
        stands_for = stands_for / stands_for.mean()
        mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-9
        x = np.c_[(features - mean) / scale, np.ones(len(features))]
        keep = np.r_[np.full(features.shape[1], ridge), 1e-6]
        weights = np.zeros(x.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (stands_for * (p - labels)) + keep * weights
            weights -= np.linalg.solve((x * (stands_for * p * (1 - p))[:, None]).T @ x + np.diag(keep), slope)
        return cls(mean, scale, weights)

    def __call__(self, features: np.ndarray) -> np.ndarray:
        x = np.c_[(features - self.mean) / self.scale, np.ones(len(features))]
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def cross_fitted(
    texts: Sequence[str],
    labels: np.ndarray,
    stands_for: np.ndarray,
    learn: Callable[[list[str], np.ndarray], Callable[[str], Sequence[float]]],
    folds: int = 3,
) -> Calibration:
    """A calibration on features of texts that the dictionaries behind them haven't seen."""
    fold = np.arange(len(texts)) % folds
    features = [None] * len(texts)
    for held in range(folds):
        measure = learn([t for t, f in zip(texts, fold) if f != held], labels[fold != held])
        for i in np.flatnonzero(fold == held):
            features[i] = measure(texts[i])
    return Calibration.fit(np.array(features, float), labels, stands_for)


def score_documents(
    documents: DataFrame, measure: Callable[[str], Sequence[float]] | None, calibration: Calibration | None, otherwise: float
) -> DataFrame:
    """``documents`` with ``score``; ``otherwise`` is the score without a model."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(calibration(np.array([measure(t or "") for t in texts], float)) if len(texts) else [], dtype=float)

    score = F.lit(float(otherwise)) if calibration is None else F.pandas_udf(run, "double")(F.col("text"))
    return documents.withColumn("score", score)


def learned(sample: list[tuple[str, int, float]], learn, otherwise: float = 0.5):
    """The measure and calibration learned from a sample, or the score to give without one."""
    labels = np.array([y for _, y, _ in sample], float)
    if len(sample) < 6 or min(labels.sum(), len(labels) - labels.sum()) < 2:
        return None, None, float(labels.mean()) if len(labels) else otherwise
    texts = [t for t, _, _ in sample]
    return learn(texts, labels), cross_fitted(texts, labels, np.array([n for _, _, n in sample]), learn), otherwise
