"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; escape method C).

Each language has a byte-level context tree with static counts. A text is assigned to the language whose tree encodes
it in the fewest bits. Texts are lower-cased first, and each run of digits, symbols and spaces collapses to one space.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.llm.arrays import factorize, search_sorted, run_offsets, run_sums
from freshet.llm.fitting import fit_per_group
from freshet.llm.staging import stage
from freshet.llm.text import (
    SPACE,
    byte_table,
    to_normalised_bytes,
    slice_by_bytes,
    batched_text_udf,
    to_valid_utf8,
)
from freshet.operators.joins import lookup_join
from freshet.storage.workspace import scratch_scope, make_unique_name

UNDETERMINED = "und"
MAX_ORDER = 6
# This byte never occurs in UTF-8, so it is safe to use as start-of-text padding.
_START_BYTE = 0xFF
_LETTER_BYTES = byte_table(lambda byte: byte.isalpha() or not byte.isascii())
# Each distinct n-gram is scored once per batch, so larger batches are more efficient.
_BATCH_BYTES = 2 << 20
_PREDICTION_FIELDS = {
    "lang_pred": "string",
    "score": "double",
    "bits_per_byte": "double",
}


@dataclass(frozen=True)
class _ContextLevel:
    """Statistics for contexts of one length. An n-gram is a context plus the next byte, packed into an integer."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """PPM statistics for one language, with one level per context length, starting from the empty context."""

    levels: tuple[_ContextLevel, ...]

    @classmethod
    def grow(
        cls, longest_ngrams: np.ndarray, occurrences: np.ndarray, order: int
    ) -> "ContextTree":
        """Build a tree from n-gram counts. A context's escape count is the number of distinct bytes seen after it.

        After an escape, those bytes are excluded from the shorter context. With static counts, the bits saved
        depend only on the longer context, so they are subtracted from its escape cost.
        """
        levels, prev_counts, prev_totals = [], None, None
        for length in range(order + 1):
            ngrams, ngram_idx = np.unique(
                _gram_suffix(longest_ngrams, length + 1), return_inverse=True
            )
            counts = np.bincount(ngram_idx, occurrences)
            contexts, context_idx, escape_counts = np.unique(
                ngrams >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, counts) + escape_counts
            if levels:
                excluded_counts = prev_counts[
                    np.searchsorted(levels[-1].grams, _gram_suffix(ngrams, length))
                ]
                backoff_totals = prev_totals[
                    np.searchsorted(
                        levels[-1].contexts, _gram_suffix(contexts, length - 1)
                    )
                ]
                exclusion_factor = (
                    1 - np.bincount(context_idx, excluded_counts) / backoff_totals
                )
            else:
                exclusion_factor = 256 - escape_counts
            ngram_bits = np.log2(totals[context_idx] / counts)
            escape_bits = np.log2(totals / escape_counts * exclusion_factor)
            levels.append(_ContextLevel(ngrams, ngram_bits, contexts, escape_bits))
            prev_counts, prev_totals = counts, totals
        return cls(tuple(levels))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self.levels))):
            suffixes = _gram_suffix(ngrams[pending], length + 1)
            ngram_found, positions = search_sorted(level.grams, suffixes)
            bits[pending[ngram_found]] += level.gram_bits[positions]
            pending = pending[~ngram_found]
            context_found, positions = search_sorted(
                level.contexts, suffixes[~ngram_found] >> 8
            )
            bits[pending[context_found]] += level.escape_bits[positions]
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """Sorted ``languages`` with their context trees and priors in bits (-log2 of their fraction of the documents)."""

    order: int
    languages: tuple[str, ...]
    trees: tuple[ContextTree, ...]
    prior_bits: np.ndarray

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the code length in bits per text (rows) and language (columns), and the bytes encoded per text."""
        ngrams, lengths = _extract_grams(texts, self.order)
        unique_ngrams, inverse = factorize(ngrams)
        # Sort for cache locality: consecutive lookups then hit the same part of a tree.
        sort_order = np.argsort(unique_ngrams)
        unique_ngrams, inverse = unique_ngrams[sort_order], np.argsort(sort_order).take(
            inverse
        )
        bits = [
            run_sums(tree.code_lengths(unique_ngrams).take(inverse), lengths)
            for tree in self.trees
        ]
        return np.column_stack(bits), lengths


def train_language_model(
    docs: DataFrame,
    order: int = 4,
    sample_bytes: int = 16 << 20,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train a model with contexts of up to ``order`` bytes on the labelled rows whose text contains a letter.

    ``sample_bytes`` is split evenly across languages. For each, distinct whole texts are sampled in hash order
    until its budget is reached. This bounds the size of the model, which is collected and broadcast.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    labelled = docs.select(
        F.col(language_column).cast("string").alias("lang"),
        to_valid_utf8(text_column).alias("text"),
    )
    labelled = labelled.filter(F.col("lang").isNotNull() & _has_letter(F.col("text")))
    labelled = labelled.withColumn("lot", F.xxhash64("text") / 2.0**64 + 0.5)
    agg_exprs = (
        F.count("*").alias("rows"),
        F.sum(F.octet_length("text")).alias("bytes"),
        F.min("lot").alias("first_lot"),
    )
    with scratch_scope():
        language_stats = stage(labelled.groupBy("lang").agg(*agg_exprs))
        row_counts = dict(language_stats.select("lang", "rows").collect())
        sample = _sample_per_language(
            labelled, language_stats, sample_bytes / max(len(row_counts), 1)
        )
        partial_counts = sample.mapInArrow(
            partial(_count_grams, order), "lang string, gram bigint, count bigint"
        )
        ngram_counts = partial_counts.groupBy("lang", "gram").agg(
            F.sum("count").alias("count")
        )
        trees = fit_per_group(ngram_counts, "lang", partial(_build_context_tree, order))

    languages = tuple(sorted(trees))
    doc_counts = np.array([row_counts[language] for language in languages])
    return LanguageModel(
        order,
        languages,
        tuple(map(trees.get, languages)),
        np.log2(doc_counts.sum() / doc_counts),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace the columns ``lang_pred``, ``score`` (its posterior probability) and ``bits_per_byte``.

    Each row is classified independently on its full text. Null texts and texts without letters get ``und``, score 0
    and null ``bits_per_byte``, as does every text if the model has no languages. Ties are broken by language name.
    """
    prediction_column = make_unique_name("guess")
    predictions = docs.withColumn(
        prediction_column, _build_prediction_column(docs, model, text_column)
    )
    return predictions.withColumns(
        {name: F.col(prediction_column)[name] for name in _PREDICTION_FIELDS}
    ).drop(prediction_column)


def keep_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, that ``identify_language`` assigns to one of the model's languages.

    Null texts and texts without letters are dropped, as are ambiguous texts and those that even the best tree
    cannot compress. If the model has no languages, every text containing a letter is retained.
    """
    if not model.languages:
        return docs.filter(_has_letter(to_valid_utf8(text_column)))
    prediction = _build_prediction_column(docs, model, text_column)
    return docs.filter(
        (prediction["score"] >= min_score)
        & (prediction["bits_per_byte"] <= max_bits_per_byte)
    )


def _sample_per_language(
    labelled: DataFrame, language_stats: DataFrame, byte_budget: float
) -> DataFrame:
    """Sample ``byte_budget`` bytes per language in hash order. A prefilter limits the shuffle to about twice that."""
    with_stats = lookup_join(labelled, language_stats, ["lang"], "lot", "inner")
    candidates = with_stats.filter(
        F.col("lot") <= F.col("first_lot") + 2 * byte_budget / F.col("bytes")
    )
    unique_texts = candidates.select("lang", "lot", "text").distinct()
    preceding_window = (
        Window.partitionBy("lang")
        .orderBy("lot", "text")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_bytes = F.coalesce(
        F.sum(F.octet_length("text")).over(preceding_window), F.lit(0)
    )
    return (
        unique_texts.withColumn("taken", preceding_bytes)
        .filter(F.col("taken") < byte_budget)
        .select("lang", "text")
    )


def _count_grams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in slice_by_bytes(texts):
                ngrams, counts = np.unique(
                    _extract_grams(texts[row_slice], order)[0], return_counts=True
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )


def _build_context_tree(order: int, counts: pa.Table) -> ContextTree:
    return ContextTree.grow(
        counts["gram"].to_numpy(), counts["count"].to_numpy(), order
    )


def _build_prediction_column(
    docs: DataFrame, model: LanguageModel, text_column: str
) -> Column:
    result_type = f"struct<{', '.join(f'{name}: {sql_type}' for name, sql_type in _PREDICTION_FIELDS.items())}>"
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None)).cast(result_type)
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return batched_text_udf(
        lambda texts: _predict_languages(model_bc.value, texts),
        result_type,
        _BATCH_BYTES,
    )(text_column)


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.Array:
    bits, lengths = model.code_lengths(texts)
    total_bits = bits + model.prior_bits
    best_idx = total_bits.argmin(axis=1)
    row_idx = np.arange(len(texts))
    posterior = 1 / np.exp2(total_bits[row_idx, best_idx, None] - total_bits).sum(
        axis=1
    )
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    labels = pa.array([*model.languages, UNDETERMINED]).take(
        np.where(has_letter, best_idx, len(model.languages))
    )
    bits_per_byte = pa.array(
        bits[row_idx, best_idx] / np.maximum(lengths, 1), mask=~has_letter
    )
    return pa.StructArray.from_arrays(
        [labels, posterior * has_letter, bits_per_byte], list(_PREDICTION_FIELDS)
    )


def _extract_grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return an n-gram for each normalised byte, with ``order`` bytes of context, and the n-gram count per text."""
    data, lengths = to_normalised_bytes(texts, _LETTER_BYTES)
    padded = np.insert(data, np.repeat(run_offsets(lengths)[:-1], 8), _START_BYTE)
    is_space = padded == SPACE
    keep_mask = ~(is_space & np.roll(is_space, 1))
    padded = padded[keep_mask]
    lengths = run_sums(keep_mask, lengths + 8, np.int64) - 8
    windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=1)
    return _gram_suffix(windows, order + 1)[padded[7:] != _START_BYTE], lengths


def _gram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & ((1 << 8 * length) - 1)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")
