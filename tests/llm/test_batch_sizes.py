"""Check that results do not depend on how Spark splits a partition into Arrow batches."""

import pyarrow as pa
import pytest

from freshet.llm import queries
from freshet.llm.text import rebatch_by_bytes
from tests.support import collect_sorted_rows, settings, get_test_data_dir


@pytest.mark.parametrize("batch_rows", [1, 2, 3, 100])
def test_rebatch_merges_input_batches_and_isolates_oversized_text(batch_rows):
    batches = pa.table(
        {"text": ["aa", "bb", "", "c", "a long text", "dd", "ee", "ff"]}
    ).to_batches(batch_rows)
    actual = [batch["text"].to_pylist() for batch in rebatch_by_bytes(iter(batches), 5)]
    assert actual == [["aa", "bb", "", "c"], ["a long text"], ["dd", "ee"], ["ff"]]


def test_rebatch_yields_nothing_for_empty_input():
    assert not list(rebatch_by_bytes(iter([]), 5))


@pytest.mark.parametrize(
    "job",
    [
        queries.document_perplexities,
        queries.document_duplicates,
        queries.document_languages,
    ],
)
def test_result_is_independent_of_arrow_batch_size(spark, job):
    expected = collect_sorted_rows(job(spark, get_test_data_dir("sf0.001")))
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "2k"}):
        assert collect_sorted_rows(job(spark, get_test_data_dir("sf0.001"))) == [
            pytest.approx(row) for row in expected
        ]
