import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from freshet.llm import queries, queries_sql
from freshet.llm.backoff import backoff_scores, count_ngrams
from freshet.llm.varints import encode_varints, decode_varints
from tests.llm.texts import lower_words, generate_text
from tests.support import (
    assert_matches_sql,
    create_df,
    collect_sorted_rows,
    get_test_data_dir,
)

DOCS_SCHEMA = "doc_id bigint, text string"


def count_text_ngrams(text: str | None) -> Counter:
    """Count n-grams up to trigrams. The empty n-gram holds the total word count."""
    words = lower_words(text)
    return Counter(
        tuple(words[i : i + n])
        for n in range(4)
        for i in range(len(words) - max(n, 1) + 1)
    )


def reference_score(text: str | None, counts: Counter) -> float:
    def score_ngram(ngram: tuple) -> float:
        if counts[ngram]:
            return counts[ngram] / counts[ngram[:-1]]
        return 0.4 * (
            score_ngram(ngram[1:]) if len(ngram) > 1 else 1 / max(counts[()], 1)
        )

    words = lower_words(text)
    return sum(
        math.log10(score_ngram(tuple(words[max(i - 2, 0) : i + 1])))
        for i in range(len(words))
    )


def test_document_perplexities_matches_sql(spark):
    data_dir = get_test_data_dir("sf0.001")
    assert_matches_sql(
        queries.document_perplexities(spark, data_dir),
        data_dir,
        queries_sql.DOCUMENT_PERPLEXITIES,
    )


def test_leave_one_out_scoring_handles_edge_case_rows(spark):
    rows = [
        (None, "a b c a b"),
        (1, None),
        (2, ""),
        (3, "A b\tc"),
        (3, "A b\tc"),
        (4, generate_text(0, 60_000) + " a b d"),
    ]
    counts = sum((count_text_ngrams(text) for _, text in rows), Counter())
    scored = collect_sorted_rows(
        backoff_scores(
            create_df(
                spark,
                f"{DOCS_SCHEMA}, id int, block int",
                [(*row, 0, None) for row in rows],
            )
        )
    )
    assert [row[:2] for row in scored] == [
        (doc_id, len(lower_words(text))) for doc_id, text in rows
    ]
    expected = [
        reference_score(text, counts - count_text_ngrams(text)) for _, text in rows
    ]
    assert [row[3] for row in scored] == pytest.approx(expected)
    assert scored[1:3] == [(1, 0, 0, 0, None), (2, 0, 0, 0, None)]


def test_scores_new_corpus_with_precomputed_counts(spark):
    training_text = "a b c a b d b c"
    texts = ["a b c", "d b a", "new a b"]
    counts = count_ngrams(create_df(spark, DOCS_SCHEMA, [(0, training_text)]))
    scored = collect_sorted_rows(
        backoff_scores(create_df(spark, DOCS_SCHEMA, list(enumerate(texts))), counts)
    )
    assert [row[2] for row in scored] == [0, 0, 1]
    assert [row[3] for row in scored] == pytest.approx(
        [reference_score(text, count_text_ngrams(training_text)) for text in texts]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_words(spark, rows):
    assert collect_sorted_rows(backoff_scores(create_df(spark, DOCS_SCHEMA, rows))) == [
        (1, 0, 0, 0, None)
    ] * len(rows)


def test_varints_round_trip_counts_of_any_size():
    counts = np.array([0, 1, 127, 128, 16_383, 16_384, 2**40, 2**63 - 1])
    encoded = encode_varints(counts, np.array([3, 0, 5]))
    assert [len(buffer) for buffer in encoded.to_pylist()] == [3, 0, 22]
    assert np.array_equal(
        decode_varints(pa.chunked_array([encoded[2:], encoded[:2]])),
        np.roll(counts, -3),
    )
