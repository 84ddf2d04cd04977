"""Detect exact and edited copies of benchmark items in a corpus using rare n-gram seeds and Smith-Waterman alignment.

The corpus is scanned twice and never shuffled. The first scan computes the document frequency of each benchmark
n-gram. The second matches passages to items on those seeds, and aligns a passage if its seeds are collectively
too rare to match by chance. Case and punctuation are ignored throughout.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.llm.alignment import MATCH, Stretches, smith_waterman
from freshet.llm.arrays import (
    to_list_array,
    differs_from_previous,
    search_sorted,
    run_offsets,
    run_ids,
    positions_in_run,
)
from freshet.llm.staging import stage
from freshet.llm.text import (
    Words,
    byte_table,
    to_normalised_bytes,
    slice_by_bytes,
    batched_text_udf,
    bytes_to_texts,
    to_valid_utf8,
)
from freshet.operators.ordered import running_sum, scan_in_order
from freshet.storage.workspace import make_unique_name

LEAKS_SCHEMA = "array<struct<score: double, item_id: bigint, first_word: bigint, last_word: bigint>>"
# Maximum number of words inserted or deleted between two seeds of a passage, and beyond its outermost seeds.
MAX_DIAGONAL_DRIFT = 16
# This many seeds always trigger an alignment, so an item that has leaked into much of the corpus is still detected.
SEED_THRESHOLD = 3
_PREFILTER_BITS = 22
_MAX_MATCHES_PER_BATCH = 1 << 18
_WORD_BYTES = byte_table(lambda byte: byte.isalnum() or not byte.isascii())


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a passage as a copy of a benchmark item.

    An alignment gains 2 points per matching word and loses 1 per substitution, insertion or deletion. Its score
    is its points divided by those of an exact copy. A passage is flagged if it reaches ``min_score`` or the points
    of ``verbatim_words`` matching words. Items shorter than ``min_item_words`` are inconclusive and are ignored.
    Seeds are n-grams of ``seed_words`` words. A single seed triggers an alignment if it occurs in at most
    ``rare_share`` of the other documents.

    Items are evaluated independently. A passage shared by many, such as a context or an instruction, matches them all.
    """

    min_score: float = 0.45
    verbatim_words: int = 13
    min_item_words: int = 6
    seed_words: int = 3
    rare_share: float = 1e-3

    def points_needed(self, item_lengths: np.ndarray) -> np.ndarray:
        return MATCH * np.maximum(
            np.minimum(self.min_score * item_lengths, self.verbatim_words),
            self.min_item_words,
        )


class _SeedIndex:
    """Benchmark items with an inverted index from each seed to the items containing it and its end positions."""

    def __init__(self, items: pa.Table, rule: LeakRule):
        words = _split_words(items["text"].combine_chunks())
        self.rule = rule
        self.item_ids = items["item_id"].combine_chunks()
        self.items = Stretches(
            words.hashes, run_offsets(words.lengths)[:-1], words.lengths
        )

        is_seed = (words.places >= rule.seed_words - 1) & (
            words.lengths[words.owners] >= rule.min_item_words
        )
        ngrams = words.ngrams(rule.seed_words)
        ngram_order = np.flatnonzero(is_seed)[
            np.argsort(ngrams[is_seed], kind="stable")
        ]
        self.seeds, entry_counts = np.unique(ngrams[ngram_order], return_counts=True)
        self.entry_key = run_ids(entry_counts) << 32 | words.owners[ngram_order]
        self.entry_place = words.places[ngram_order]
        self.sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self.sieve[self.seeds >> (64 - _PREFILTER_BITS)] = True

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the words at which a seed ends, and the ids of those seeds."""
        ngrams = words.ngrams(self.rule.seed_words)
        candidates = np.flatnonzero(
            self.sieve.take((ngrams >> (64 - _PREFILTER_BITS)).view(np.int64))
        )
        found, seed_ids = search_sorted(self.seeds, ngrams[candidates])
        return candidates[found], seed_ids

    def matches(
        self, seed_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the seeds' occurrences in items as batches of (index into ``seed_ids``, item index, position in item).

        Common seeds have many occurrences, so the item range is bisected until its matches fit in one batch or it
        contains a single item. All matches for an item are in the same batch.
        """
        unique_seeds, inverse = np.unique(seed_ids, return_inverse=True)
        ranges = [(0, len(self.item_ids))]
        while ranges:
            low, high = ranges.pop()
            start, stop = (
                np.searchsorted(self.entry_key, unique_seeds << 32 | bound)[inverse]
                for bound in (low, high)
            )
            match_counts = stop - start
            if match_counts.sum() > _MAX_MATCHES_PER_BATCH and high - low > 1:
                middle = (low + high) // 2
                ranges += [(middle, high), (low, middle)]
            else:
                hit_idx = run_ids(match_counts)
                entry_idx = start[hit_idx] + positions_in_run(match_counts)
                yield hit_idx, self.entry_key[entry_idx] & 0xFFFFFFFF, self.entry_place[
                    entry_idx
                ]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = 8 << 20,
    text_column: str = "text",
    output_column: str = "leaks",
) -> DataFrame:
    """Add or replace ``output_column`` with the best-matching passage for each benchmark item found in the text.

    ``benchmark`` has an integer ``item_id`` and a ``text``. Each leak contains the ``score``, the ``item_id``, and
    the passage's zero-based ``first_word`` and ``last_word``. Leaks are sorted by descending score, then by id.
    Ties between passages go to the earliest. Texts are searched in full and rows are evaluated independently. Null
    and empty texts, on either side, never match. Items are deduplicated by text, keeping the smallest id.
    Duplicate rows and other columns are preserved. Empty input gives empty output; an empty benchmark gives no leaks.

    At most ``index_bytes`` of benchmark text, plus one item, are collected and broadcast at a time. A larger
    benchmark requires additional passes over the corpus.
    """
    texts = docs.select(to_valid_utf8(text_column).alias("text"))
    annotated = docs.withColumn(output_column, F.array().cast(LEAKS_SCHEMA))
    for chunk_idx, items in enumerate(_split_benchmark(benchmark, index_bytes)):
        if chunk_idx:
            annotated = stage(annotated)
        annotated = annotated.withColumn(
            output_column,
            F.concat(
                output_column, _build_leaks_column(texts, items, rule, text_column)
            ),
        )

    def build_sort_key(leak: Column) -> Column:
        return F.struct(-leak["score"], leak["item_id"], leak.alias("leak"))

    return annotated.withColumn(
        output_column, F.sort_array(F.transform(output_column, build_sort_key))["leak"]
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, in which ``find_leaks`` detects no leaks. Null and empty texts are retained."""
    leaks_column = make_unique_name("leaks")
    annotated = find_leaks(
        docs, benchmark, rule, text_column=text_column, output_column=leaks_column
    )
    return annotated.filter(F.size(leaks_column) == 0).drop(leaks_column)


def _split_benchmark(benchmark: DataFrame, index_bytes: int) -> Iterator[pa.Table]:
    items = benchmark.select(
        F.col("item_id").cast("bigint"), to_valid_utf8("text").alias("text")
    )
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    items = items.groupBy("text").agg(F.min("item_id").alias("item_id"))
    if total_bytes > index_bytes:
        sort_keys = ["item_id", F.xxhash64("text")]
        items = scan_in_order(
            stage(items), [], sort_keys, end=running_sum(F.octet_length("text"))
        )
        items = stage(
            items.withColumn("part", F.floor((F.col("end") - 1) / index_bytes))
        )
        chunks = (
            items.filter(F.col("part") == i).toArrow()
            for i in range(math.ceil(total_bytes / index_bytes))
        )
        yield from (chunk for chunk in chunks if len(chunk))
    elif total_bytes:
        yield items.toArrow()


def _build_leaks_column(
    texts: DataFrame, items: pa.Table, rule: LeakRule, text_column: str
) -> Column:
    sc = texts.sparkSession.sparkContext
    index = _SeedIndex(items, rule)
    index_bc = sc.broadcast(index)
    partial_counts = texts.mapInArrow(
        partial(_count_seed_doc_frequencies, index_bc), "seed bigint, holders bigint"
    )
    doc_counts = (
        partial_counts.groupBy("seed").agg(F.sum("holders").alias("holders")).toArrow()
    )
    doc_fraction = np.zeros(len(index.seeds))
    doc_fraction[doc_counts["seed"].to_numpy()] = (
        doc_counts["holders"].to_numpy() - 1
    ) / max(texts.count(), 1)
    rarity = np.log(np.maximum(doc_fraction, rule.rare_share)) / np.log(rule.rare_share)
    weights_bc = sc.broadcast(np.maximum(rarity * SEED_THRESHOLD, 1))
    return batched_text_udf(
        lambda batch: _align_passages(index_bc.value, weights_bc.value, batch),
        LEAKS_SCHEMA,
    )(text_column)


def _count_seed_doc_frequencies(
    index: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    doc_counts = np.zeros(len(index.value.seeds), np.int64)
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            words = _split_words(batch["text"][row_slice])
            seed_ends, seed_ids = index.value.hits(words)
            np.add.at(
                doc_counts,
                np.unique(words.owners[seed_ends] << 32 | seed_ids) & 0xFFFFFFFF,
                1,
            )
    yield pa.record_batch(
        {"seed": np.flatnonzero(doc_counts), "holders": doc_counts[doc_counts > 0]}
    )


def _align_passages(
    index: _SeedIndex, weights: np.ndarray, texts: pa.Array
) -> pa.Array:
    words = _split_words(texts)
    matches = [
        _select_best_matches(index, words, *passages)
        for passages in _find_candidate_passages(index, weights, words)
    ]
    doc_idx_batches, leak_batches = zip(*matches, strict=True)
    doc_idx = np.concatenate(doc_idx_batches)
    leaks_by_doc = pa.concat_arrays(leak_batches).take(
        np.argsort(doc_idx, kind="stable")
    )
    return to_list_array(leaks_by_doc, np.bincount(doc_idx, minlength=len(texts)))


def _select_best_matches(
    index: _SeedIndex,
    words: Words,
    doc_idx: np.ndarray,
    item_idx: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
) -> tuple[np.ndarray, pa.Array]:
    """Return the document index and leak for the best passage per (document, item) pair, if it meets the leak rule."""
    passages = Stretches(
        words.hashes, run_offsets(words.lengths)[doc_idx] + start, stop - start
    )
    points, first, last = smith_waterman(index.items.take(item_idx), passages)
    item_lengths = index.items.lengths[item_idx]

    best = np.lexsort((start + first, -points, item_idx, doc_idx))
    best = best[differs_from_previous(doc_idx[best], item_idx[best])]
    best = best[points[best] >= index.rule.points_needed(item_lengths[best])]
    fields = [
        points / (MATCH * item_lengths),
        index.item_ids.take(item_idx),
        start + first,
        start + last,
    ]
    leaks = pa.StructArray.from_arrays(
        fields, ["score", "item_id", "first_word", "last_word"]
    )
    return doc_idx[best], leaks.take(best)


def _find_candidate_passages(
    index: _SeedIndex, weights: np.ndarray, words: Words
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (document index, item index, start, stop) arrays of candidate passages, one batch of items at a time.

    Each seed match defines a diagonal: the offset at which its item would start in the text. Matches on nearby
    diagonals are grouped into one passage.
    """
    seed_ends, seed_ids = index.hits(words)
    for hit_idx, item_idx, item_pos in index.matches(seed_ids):
        doc_idx = words.owners[seed_ends[hit_idx]]
        diagonal = words.places[seed_ends[hit_idx]] - item_pos

        order = np.lexsort((diagonal, item_idx, doc_idx))
        doc_idx = doc_idx[order]
        item_idx = item_idx[order]
        diagonal = diagonal[order]
        weight = weights[seed_ids[hit_idx[order]]]
        starts_passage = differs_from_previous(doc_idx, item_idx) | (
            diagonal - np.roll(diagonal, 1) > MAX_DIAGONAL_DRIFT
        )
        first = np.flatnonzero(starts_passage)
        last = np.flatnonzero(np.roll(starts_passage, -1))
        is_candidate = np.add.reduceat(weight, first) >= SEED_THRESHOLD
        first = first[is_candidate]
        last = last[is_candidate]
        stop = np.minimum(
            diagonal[last] + index.items.lengths[item_idx[first]] + MAX_DIAGONAL_DRIFT,
            words.lengths[doc_idx[first]],
        )
        yield doc_idx[first], item_idx[first], np.maximum(
            diagonal[first] - MAX_DIAGONAL_DRIFT, 0
        ), stop


def _split_words(texts: pa.Array) -> Words:
    return Words.split(bytes_to_texts(*to_normalised_bytes(texts, _WORD_BYTES)))
