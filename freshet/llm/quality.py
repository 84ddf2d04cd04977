"""A quality classifier using regularised quadratic discriminant analysis (Friedman, 1989) on document statistics.

High-quality text clusters tightly in feature space, while low-quality text deviates in many directions. One
Gaussian per class, each with its own covariance, can model this; a linear decision boundary cannot.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.llm.arrays import to_list_array, differs_from_previous, run_ids, run_sums
from freshet.llm.text import Words, byte_table, texts_to_bytes, batched_text_udf

STATISTICS = (
    "words",
    "word_length",
    "line_length",
    "capitals",
    "digits",
    "symbols",
    "sentence_marks",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_trigrams",
    "repeated_lines",
)
_VISIBLE_BYTES = byte_table(
    lambda byte: not byte.isspace() and not b"\x80" <= byte <= b"\xbf"
)
_SENTENCE_MARKS = byte_table(lambda byte: byte in b".,")
_SYMBOLS = byte_table(
    lambda byte: byte.isascii()
    and not (byte.isalnum() or byte.isspace() or byte in b".,'\"-()")
)
_CHARACTER_KINDS = (
    _VISIBLE_BYTES,
    byte_table(bytes.isupper),
    byte_table(bytes.isdigit),
    _SYMBOLS,
    _SENTENCE_MARKS,
)


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. ``whitener`` is the precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitener: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), math.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density plus the log prior, up to a constant shared by all classes."""
        return self.log_weight - 0.5 * np.square(
            (features - self.mean) @ self.whitener.T
        ).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Gaussians for labels 0 and 1. If training lacked a label, ``classes`` is empty and all texts score ``prior``."""

    prior: float
    classes: tuple[Gaussian, ...] = ()

    def probability(self, features: np.ndarray) -> np.ndarray:
        if not self.classes:
            return np.full(len(features), self.prior)
        log_negative, log_positive = (
            gaussian.log_density(features) for gaussian in self.classes
        )
        return np.exp(log_positive - np.logaddexp(log_negative, log_positive))


def with_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add or replace ``statistics``: the ``STATISTICS`` features of each full text. All values are finite.

    Counts are log-transformed and proportions are arcsine-transformed to make them closer to Gaussian.
    Null text is treated as empty.
    """
    return docs.withColumn(
        "statistics",
        batched_text_udf(_compute_statistics, "array<double>")(text_column),
    )


def train_quality_model(
    labelled: DataFrame,
    label_column: str = "quality",
    pooling: float = 0.02,
    ridge: float = 0.02,
) -> QualityModel:
    """Train on all rows with non-null ``statistics`` and a label of 0 or 1. Rows are not deduplicated.

    Each class covariance is shrunk towards the pooled covariance by ``pooling`` and towards the diagonal of overall
    variances by ``ridge``, so it stays positive definite even with few or identical rows. Only the moments are
    collected to the driver.
    """
    train_df = labelled.filter(
        F.col(label_column).isin(0, 1) & F.col("statistics").isNotNull()
    )
    train_df = train_df.select(
        F.col(label_column).cast("int").alias("label"), "statistics"
    )
    moments_df = (
        train_df.mapInArrow(_compute_moments, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
    )
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for flat_idx, value in moments_df.collect():
        moments.flat[flat_idx] = value

    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return QualityModel(priors[1])
    means, covariances = zip(*map(_mean_and_covariance, moments), strict=True)
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    variances = np.diag(
        np.maximum(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]), 1e-6)
    )
    shrunk_covs = [
        (1 - ridge) * ((1 - pooling) * cov + pooling * pooled_cov) + ridge * variances
        for cov in covariances
    ]
    return QualityModel(priors[1], tuple(map(Gaussian.of, means, shrunk_covs, priors)))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability of label 1, on the output of ``with_statistics``.

    Every row is scored independently from 0 to 1, including empty texts. Identical texts get the same score.
    Duplicate rows and other columns are preserved, and empty input gives empty output.
    """

    @F.arrow_udf("double")
    def predict_probability(statistics: pa.Array) -> pa.Array:
        return pa.array(model.probability(_to_feature_matrix(statistics)))

    return docs.withColumn("score", predict_probability("statistics"))


def _compute_statistics(texts: pa.Array) -> pa.Array:
    data, sizes = texts_to_bytes(texts)
    histogram = np.bincount(
        run_ids(sizes) << 8 | data, minlength=256 * len(texts)
    ).reshape(-1, 256)
    visible, uppercase, digits, symbols, punctuation = (
        histogram[:, mask].sum(axis=1) for mask in _CHARACTER_KINDS
    )

    words = Words.split(pc.ascii_lower(texts))
    word_counts = words.lengths
    distinct_words, max_word_freq = _distinct_and_max_counts(
        words.owners, words.codes, len(texts)
    )
    distinct_trigrams, _ = _distinct_and_max_counts(
        words.owners, (words.ngrams(3) >> 24).astype(np.int64), len(texts)
    )
    consecutive_repeats = run_sums(
        ~differs_from_previous(words.owners, words.codes), word_counts
    )

    lines = pc.split_pattern(texts, "\n")
    is_nonempty = pc.binary_length(lines.flatten()).to_numpy() > 0
    line_text_ids = run_ids(lines.value_lengths().to_numpy())[is_nonempty]
    line_counts = np.bincount(line_text_ids, minlength=len(texts))
    distinct_lines, _ = _distinct_and_max_counts(
        line_text_ids,
        lines.flatten().dictionary_encode().indices.to_numpy()[is_nonempty],
        len(texts),
    )

    def arcsine_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        # Smooth the denominator so that a single occurrence in a very short text does not inflate the ratio.
        return np.arcsin(np.sqrt(count / (total + 5)))

    columns = [
        np.log1p(word_counts),
        np.log1p(visible / np.maximum(word_counts, 1)),
        np.log1p(word_counts / np.maximum(line_counts, 1)),
        arcsine_ratio(uppercase, visible),
        arcsine_ratio(digits, visible),
        arcsine_ratio(symbols, visible),
        arcsine_ratio(punctuation, visible),
        np.log1p(distinct_words) / np.log1p(np.maximum(word_counts, 1)),
        arcsine_ratio(max_word_freq, word_counts),
        arcsine_ratio(consecutive_repeats, word_counts),
        arcsine_ratio(word_counts - distinct_trigrams, word_counts),
        arcsine_ratio(line_counts - distinct_lines, line_counts),
    ]
    return to_list_array(
        np.column_stack(columns).ravel(), np.full(len(texts), len(STATISTICS))
    )


def _distinct_and_max_counts(
    text_ids: np.ndarray, values: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct 40-bit values and the count of its most frequent value."""
    keys, counts = np.unique(text_ids << 40 | values, return_counts=True)
    max_counts = np.zeros(texts, np.int64)
    np.maximum.at(max_counts, keys >> 40, counts)
    return np.bincount(keys >> 40, minlength=texts), max_counts


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Accumulate a feature Gram matrix per class. A leading column of ones also captures the count and feature sums."""
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for batch in batches:
        features = np.insert(_to_feature_matrix(batch["statistics"]), 0, 1, axis=1)
        labels = batch["label"].to_numpy()
        for label in (0, 1):
            moments[label] += features[labels == label].T @ features[labels == label]
    yield pa.record_batch({"cell": np.arange(moments.size), "value": moments.ravel()})


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def _to_feature_matrix(statistics: pa.ListArray) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
