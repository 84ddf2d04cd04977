"""Stupid Backoff language model scoring (Brants, Popat, Xu, Och and Dean, 2007) as a partitioned join.

The full model is never loaded on a single node. For each order, the n-grams are exploded, partitioned by their
64-bit hash and joined to that partition's count table. The counts are then joined back to their documents, and
the scores are summed per document.

Documents are batched into blocks. Each block emits each distinct n-gram once, so frequent n-grams do not become hot
keys. A block's output for a partition is packed into one row of arrays, half the size of one row per n-gram.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.llm.arrays import to_list_array, run_sums
from freshet.llm.staging import keeps_only_its_result, stage
from freshet.llm.text import Words, rebatch_by_bytes, to_valid_utf8
from freshet.llm.varints import encode_varints, decode_varints
from freshet.session import get_shuffle_partitions

BLOCK_BYTES = 3 << 20
PARTITION_NGRAMS = 500_000
_RUNS_SCHEMA = "partition int, block bigint, ngrams array<bigint>, counts binary"


@keeps_only_its_result
def count_ngrams(
    docs: DataFrame, order: int = 3, text_column: str = "text"
) -> DataFrame:
    """Build count tables for all 1- to ``order``-grams, to be stored and passed to ``backoff_scores``.

    Each row holds the ``ngrams`` hashes and ``counts`` of one hash partition for one order ``n``. Nothing is pruned.
    """
    blocks = _build_tokenized_blocks(docs, F.lit(0), text_column)
    partitions = _choose_partition_count(docs, _sum_array_column(blocks, "lengths"))
    count_tables = [
        _explode_ngrams(blocks, n, partitions)
        .groupBy("partition")
        .applyInArrow(_build_count_table, "ngrams array<bigint>, counts array<bigint>")
        .select(F.lit(n).alias("n"), "*")
        for n in range(1, order + 1)
    ]
    return reduce(DataFrame.union, count_tables)


@keeps_only_its_result
def backoff_scores(
    docs: DataFrame,
    counts: DataFrame | None = None,
    order: int = 3,
    discount: float = 0.4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each row, returning its id, ``n_words``, ``n_unknown``, total ``log10_score`` and per-word ``perplexity``.

    Text is split on whitespace and ASCII letters are lowercased. A word's score is the relative frequency of the
    longest known n-gram ending at that word, multiplied by ``discount`` for each backoff step. An out-of-vocabulary
    word is given a count of 1 and one extra discount.

    If no reference ``counts`` are given, each row is scored against all other rows of ``docs`` (leave-one-out). A row's
    own n-grams are excluded, but those of its copies and duplicate rows still count. Texts are never truncated. A text
    that is null or has no words scores 0 with null perplexity. Ids are passed through, and other columns are ignored.
    """
    if order < 1 or not 0 < discount <= 1:
        raise ValueError(
            "the order must be at least 1, and the discount above 0 and at most 1"
        )
    blocks = _build_tokenized_blocks(docs, F.col(id_column), text_column)
    input_word_count = _sum_array_column(blocks, "lengths")
    corpus_word_count = (
        input_word_count
        if counts is None
        else _sum_array_column(counts.filter("n = 1"), "counts")
    )
    partitions = _choose_partition_count(docs, max(input_word_count, corpus_word_count))

    def lookup_counts(n: int) -> DataFrame:
        runs = _explode_ngrams(blocks, n, partitions)
        if counts is not None:
            table = counts.filter(F.col("n") == n).mapInArrow(
                partial(_partition_count_table, partitions), _RUNS_SCHEMA
            )
            runs = runs.withColumn(
                "counts", F.repeat(F.lit("\0"), F.size("ngrams")).cast("binary")
            ).union(table)
        joined = runs.groupBy("partition").applyInArrow(
            _lookup_ngram_counts, "partition int, block bigint, counts binary"
        )
        # Materialize one order at a time so that only one n-gram shuffle is on disk.
        return stage(joined).withColumn("n", F.lit(n))

    counts_by_block = reduce(DataFrame.union, map(lookup_counts, range(1, order + 1)))
    leave_one_out = counts is None

    def score(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        return _score_block(
            block, block_counts, order, discount, corpus_word_count, leave_one_out
        )

    id_type = docs.schema[id_column].dataType.simpleString()
    scored = blocks.groupBy("block").cogroup(counts_by_block.groupBy("block"))
    scored = scored.applyInArrow(
        score, f"id {id_type}, n_words bigint, n_unknown bigint, log10_score double"
    )
    perplexity = F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    return scored.withColumn("perplexity", perplexity).withColumnRenamed(
        "id", id_column
    )


def _build_tokenized_blocks(
    docs: DataFrame, doc_id: Column, text_column: str
) -> DataFrame:
    """Tokenize ``docs`` into one row per block. Staging keeps block ids and contents stable across task retries."""
    texts = docs.select(doc_id.alias("id"), to_valid_utf8(text_column).alias("text"))
    ids_field = f"ids array<{texts.schema['id'].dataType.simpleString()}>"
    blocks = texts.mapInArrow(
        _tokenize,
        f"{ids_field}, lengths array<bigint>, vocabulary binary, codes binary",
    )
    return stage(blocks.withColumn("block", F.monotonically_increasing_id()))


def _sum_array_column(df: DataFrame, array_column: str) -> int:
    return (
        df.select(F.explode(array_column).alias("value")).agg(F.sum("value")).first()[0]
        or 0
    )


def _choose_partition_count(docs: DataFrame, word_count: int) -> int:
    return max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(word_count / PARTITION_NGRAMS),
    )


def _explode_ngrams(blocks: DataFrame, n: int, partitions: int) -> DataFrame:
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                words = _read_block_words(batch, row)
                ngrams, counts = np.unique(
                    words.ngrams(n)[words.places >= n - 1], return_counts=True
                )
                yield _partition_ngrams(ngrams, counts, batch["block"][row], partitions)

    return blocks.drop("ids").mapInArrow(explode, _RUNS_SCHEMA)


def _tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_bytes(batches, BLOCK_BYTES):
        words = Words.split(pc.ascii_lower(block["text"]))
        ids, lengths = (
            to_list_array(values, [len(words.lengths)])
            for values in (block["id"], words.lengths)
        )
        binary_columns = {
            "vocabulary": [words.vocabulary.tobytes()],
            "codes": [words.codes.tobytes()],
        }
        yield pa.record_batch({"ids": ids, "lengths": lengths, **binary_columns})


def _read_block_words(blocks: pa.RecordBatch | pa.Table, row: int) -> Words:
    vocabulary = np.frombuffer(blocks["vocabulary"][row].as_buffer(), np.uint64)
    codes = np.frombuffer(blocks["codes"][row].as_buffer(), np.int32)
    return Words(vocabulary, codes, blocks["lengths"][row].values.to_numpy())


def _partition_ngrams(
    ngrams: np.ndarray, counts: np.ndarray, block_id: pa.Scalar, partitions: int
) -> pa.RecordBatch:
    """Split sorted n-grams into one row per partition. Partitioning by hash range preserves the sort order."""
    partition_ids, sizes = np.unique(
        ((ngrams >> 32) * partitions >> 32).astype(np.int32), return_counts=True
    )
    columns = {
        "ngrams": to_list_array(ngrams.view(np.int64), sizes),
        "counts": encode_varints(counts, sizes),
    }
    return pa.record_batch(
        {
            "partition": partition_ids,
            "block": pa.repeat(block_id, len(partition_ids)),
            **columns,
        }
    )


def _partition_count_table(
    partitions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ngrams, counts in zip(batch["ngrams"], batch["counts"], strict=True):
            hashes = ngrams.values.to_numpy().view(np.uint64)
            yield _partition_ngrams(
                hashes,
                counts.values.to_numpy(),
                pa.scalar(None, pa.int64()),
                partitions,
            )


def _sum_ngram_counts(runs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a partition's distinct n-grams, their total counts, and the inverse index of each n-gram in ``runs``."""
    ngrams, inverse = np.unique(
        pc.list_flatten(runs["ngrams"]).to_numpy().view(np.uint64), return_inverse=True
    )
    counts = np.zeros(len(ngrams), np.int64)
    np.add.at(counts, inverse, decode_varints(runs["counts"]))
    return ngrams.view(np.int64), counts, inverse


def _build_count_table(runs: pa.Table) -> pa.Table:
    ngrams, counts, _ = _sum_ngram_counts(runs)
    return pa.table(
        {
            "ngrams": to_list_array(ngrams, [len(ngrams)]),
            "counts": to_list_array(counts, [len(counts)]),
        }
    )


def _lookup_ngram_counts(runs: pa.Table) -> pa.Table:
    """Look up the total counts of each block's n-grams within one partition."""
    _, counts, inverse = _sum_ngram_counts(runs)
    encoded = encode_varints(
        counts[inverse], pc.list_value_length(runs["ngrams"]).to_numpy()
    )
    return (
        runs.select(["partition", "block"])
        .append_column("counts", encoded)
        .filter(pc.is_valid(runs["block"]))
    )


def _score_block(
    block: pa.Table,
    block_counts: pa.Table,
    order: int,
    discount: float,
    corpus_word_count: int,
    leave_one_out: bool,
) -> pa.Table:
    words = _read_block_words(block, 0)
    for n in range(1, order + 1):
        order_counts = block_counts.filter(pc.equal(block_counts["n"], n)).sort_by(
            "partition"
        )
        counts = _counts_by_word(
            words, n, decode_varints(order_counts["counts"]), leave_one_out
        )
        if n == 1:
            is_unknown = counts == 0
            corpus_sizes = np.maximum(
                corpus_word_count - words.lengths * leave_one_out, 1
            )
            scores = np.where(is_unknown, discount, counts) / corpus_sizes[words.owners]
        else:
            scores[words.places >= n - 1] *= discount
            np.divide(counts, context_counts, out=scores, where=counts > 0)
        context_counts = np.roll(counts, 1)
    return pa.table(
        {
            "id": block["ids"][0].values,
            "n_words": words.lengths,
            "n_unknown": run_sums(is_unknown, words.lengths, np.int64),
            "log10_score": run_sums(np.log10(scores), words.lengths),
        }
    )


def _counts_by_word(
    words: Words, n: int, totals: np.ndarray, leave_one_out: bool
) -> np.ndarray:
    """Return the count of the n-gram ending at each word, given ``totals`` for the block's sorted, distinct n-grams."""
    ends = np.flatnonzero(words.places >= n - 1)
    _, inverse = np.unique(words.ngrams(n)[ends], return_inverse=True)
    counts = np.zeros(len(words.codes), np.int64)
    counts[ends] = totals[inverse]
    if leave_one_out:
        _, pair_ids, pair_counts = np.unique(
            words.owners[ends] << 32 | inverse, return_inverse=True, return_counts=True
        )
        counts[ends] -= pair_counts[pair_ids]
    return counts
