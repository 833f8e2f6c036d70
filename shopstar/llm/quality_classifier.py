"""Quality classifier: regularised quadratic discriminant over text statistics.

Each class of labelled documents gets a mean and a covariance of transformed
statistics; the covariance is shrunk towards a diagonal one, so that it can
always be inverted.  A document's score is the logistic of the difference of
the two log densities, each a Mahalanobis distance through a Cholesky factor
that is computed once.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.session import materialize

#: At most so many labelled documents are read to fit the two classes.
MAX_LABELLED = 50_000
#: Weight of the diagonal covariance against the measured one.
SHRINKAGE = 0.1
#: Variance added to every statistic, so that one that hardly varies among the
#: labelled documents of a class doesn't decide alone.
FLOOR = 0.1
#: Below this score a document counts as poor.
CUTOFF = 0.3

_PUNCTUATION = re.compile(r"[^\w\s]")
_N_FEATURES = 9


def text_features(text: str) -> list[float]:
    """Transformed statistics of one text; an empty text has all of them at 0."""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * _N_FEATURES
    letters = sum(map(len, words))
    marks = _PUNCTUATION.findall(text)
    plain = marks.count(".") + marks.count(",")
    lines = [line for line in text.split("\n") if line.strip()]
    upper = sum(word.isupper() and len(word) > 1 for word in words)
    distinct = len(set(words))
    same_as_before = sum(map(str.__eq__, words, words[1:]))
    return [
        math.log1p(n),
        math.log(letters / n),
        # Distinct words fall with length; the power evens that out.
        math.log(distinct / n**0.93),
        math.log1p(10 * (len(marks) - plain) / n),
        math.sqrt(plain / n),
        math.log1p(10 * upper / n),
        math.log1p(10 * same_as_before / n),
        math.log1p(20 * (len(lines) - len(set(lines))) / len(lines)),
        math.log1p(n / len(lines)),
    ]


@dataclass(frozen=True)
class Discriminant:
    """Mean, inverse Cholesky factor and log normaliser of both classes."""

    means: np.ndarray
    whiteners: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, shrinkage: float = SHRINKAGE) -> Discriminant:
        """Fit on rows of ``features``.  A class with no rows takes the mean
        and spread of all rows, so that the other class alone decides nothing."""
        features = features if len(features) else np.zeros((1, _N_FEATURES))
        labels = labels if len(labels) else np.zeros(1, int)
        means, whiteners, offsets = [], [], []
        for label in (0, 1):
            own = features[labels == label]
            rows = own if len(own) else features
            spread = np.cov(rows.T) if len(rows) > 1 else np.zeros((features.shape[1],) * 2)
            diagonal = np.diag(np.diag(spread))
            factor = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * diagonal + FLOOR * np.eye(len(spread)))
            means.append(rows.mean(axis=0))
            whiteners.append(np.linalg.inv(factor))
            offsets.append(math.log((len(own) + 1) / (len(features) + 2)) - np.log(np.diag(factor)).sum())
        return cls(np.array(means), np.array(whiteners), np.array(offsets))

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        density = [
            offset - 0.5 * np.square((features - mean) @ whitener.T).sum(axis=1)
            for mean, whitener, offset in zip(self.means, self.whiteners, self.offsets)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score every row of ``docs`` for quality, learnt from ``labels``
    (``id_col``, ``quality``: 0 or 1), of which at most ``max_labelled`` rows,
    chosen by hash, are used.

    Returns the id, ``score`` (0 to 1) and ``predicted`` (1 from ``CUTOFF``
    on).  Only the text enters a score.  A null text counts as an empty one
    and gets a score too; repeated rows get equal scores.  An empty table gives
    no rows; without labels all scores are equal.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["id", "features"])

    measured = materialize(texts.mapInArrow(measure, f"id {id_type}, features array<double>"), "text-features")
    known = labels.select(F.col(id_col).alias("id"), "quality").filter("id is not null and quality in (0, 1)")
    sample = known.orderBy(F.xxhash64("id"), "id", "quality").limit(max_labelled)
    rows = measured.join(sample, "id").select("features", "quality").limit(2 * max_labelled).collect()
    model = Discriminant.fit(np.array([r.features for r in rows]), np.array([r.quality for r in rows]))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column(1).flatten().to_numpy().reshape(-1, _N_FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(features))], ["id", "score"])

    scored = measured.mapInArrow(score, f"id {id_type}, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= CUTOFF).cast("int").alias("predicted"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; every fifth one by hash is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out)
    scored = score_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
