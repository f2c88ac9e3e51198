"""Text quality as the log-density difference of two Gaussians over document statistics.

Each text becomes a short vector of transformed statistics: length, shares of character
kinds, word shape and repetition. Per label, Spark sums up the mean and covariance over the
labelled rows; each covariance is then drawn towards the pooled one and towards a scaled
identity, so that small classes stay well conditioned. The Cholesky factor of each is taken
once, and scoring a batch of texts is one triangular solve per class.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from mercalake.llm.documents import fold_of, read_documents

THRESHOLD = 0.3
POOLED_SHARE, IDENTITY_SHARE = 0.1, 0.02
#: Texts are described by these numbers, in this order.
STATISTICS = (
    "length", "upper", "digits", "blanks", "breaks", "stops", "marks", "other_marks", "beyond_ascii",
    "word_length", "distinct_words", "distinct_lines", "repeated_words", "marked_words", "spread",
)
_KINDS = np.full(256, 7)
for _kind, _characters in enumerate(
    (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".,;:'\"()-", b"!?|*#$%&~_=+<>@^\\/[]{}`")
):
    _KINDS[list(_characters)] = _kind
_KINDS[128:] = 8


def describe(text: str | None) -> list[float]:
    """The statistics of one whole text; null counts as empty."""
    data = (text or "").encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    kinds = np.bincount(_KINDS, weights=counts, minlength=9)
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    repeated = sum(a == b for a, b in zip(words, words[1:], strict=False))
    shares = (kinds + 0.2) / (len(data) + 2)
    marked = sum(not (w[-1:].isalnum() or w[-1] > 127 or w[-1:] in b".,;:") for w in words)
    letters = counts[counts > 0] / max(1, len(data))
    return [
        np.log1p(len(data)), *np.log(shares[1:9]),
        np.log((len(data) + 5) / (len(words) + 1)), np.log((len(set(words)) + 1) / (len(words) + 1)),
        np.log((len(set(lines)) + 1) / (len(lines) + 1)), np.log((repeated + 0.2) / (len(words) + 2)), np.log((marked + 0.2) / (len(words) + 2)),
        float(-(letters * np.log(letters)).sum()),
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def statistics_of(text: pd.Series) -> pd.Series:
    return pd.Series([describe(t) for t in text], dtype=object)


@dataclass(frozen=True)
class GaussianClasses:
    """Per label: mean, Cholesky factor of the covariance, and log share. Without both labels, a fixed score."""

    classes: tuple[tuple[np.ndarray, np.ndarray, float], ...]
    otherwise: float

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        if len(self.classes) < 2:
            return np.full(len(rows), self.otherwise)
        logs = [
            share - np.log(np.diag(factor)).sum() - 0.5 * (np.linalg.solve(factor, (rows - mean).T) ** 2).sum(axis=0)
            for mean, factor, share in self.classes
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))

    def score(self, text: Column) -> Column:
        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series(self.probabilities(np.array([describe(t) for t in texts]).reshape(-1, len(STATISTICS))))

        return scored(text)


def fit(labelled: DataFrame) -> GaussianClasses:
    """Fit on ``(statistics, label)`` rows with labels 0 and 1; rows with another or no label don't count.

    Only sums leave the executors. If fewer than two rows carry one of the labels, every
    text gets the same score, the share of label 1.
    """
    size = len(STATISTICS)
    moments = F.concat(
        F.array(F.lit(1.0)), "statistics",
        F.flatten(F.transform("statistics", lambda a: F.transform("statistics", lambda b: a * b))),
    )
    summed = (
        labelled.where(F.col("label").isin(0, 1)).select("label", F.posexplode(moments).alias("place", "value"))
        .groupBy("label", "place").agg(F.sum("value").alias("value")).collect()
    )
    sums = np.zeros((2, 1 + size + size * size))
    for row in summed:
        sums[row["label"], row["place"]] = row["value"]
    counts = sums[:, 0]
    if counts.min() < 2:
        return GaussianClasses((), float((counts[1] + 0.5) / (counts.sum() + 1)))
    means = sums[:, 1 : 1 + size] / counts[:, None]
    spreads = [
        sums[k, 1 + size :].reshape(size, size) / counts[k] - np.outer(means[k], means[k]) for k in (0, 1)
    ]
    pooled = sum(spreads) / 2
    classes = []
    for k in (0, 1):
        shrunk = (1 - POOLED_SHARE) * spreads[k] + POOLED_SHARE * pooled
        level = max(np.trace(shrunk) / size, 1e-6)
        shrunk = (1 - IDENTITY_SHARE) * shrunk + IDENTITY_SHARE * level * np.eye(size)
        classes.append((means[k], np.linalg.cholesky(shrunk), float(np.log(counts[k] / counts.sum()))))
    return GaussianClasses(tuple(classes), 0.5)


def fit_on_documents(docs: DataFrame, labels: DataFrame) -> GaussianClasses:
    """Fit on the labelled documents outside fold 0, which stays for evaluation."""
    described = docs.where(fold_of(F.col("doc_id")) != 0).select("doc_id", statistics_of("text").alias("statistics"))
    return fit(described.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id"))


def keep_good_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose quality score reaches the threshold, columns unchanged.

    Rows are judged by their text alone, so copies share a fate and null ids are fine; null
    and empty texts are scored like any other.
    """
    return docs.where(fit_on_documents(docs, labels).score(F.col("text")) >= THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score and verdict for every document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    model = fit_on_documents(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))
    scored = docs.select("doc_id", (fold_of(F.col("doc_id")) == 0).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
