import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from freshet.llm import queries
from freshet.llm.language import (
    identify_language,
    keep_known_languages,
    train_language_model,
)
from tests.llm.texts import SYLLABLES, generate_text, read_test_rows
from tests.support import create_df, collect_sorted_rows, get_test_data_dir

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 300, language), language)
        for seed in range(10)
        for language in SYLLABLES
    ]
    return train_language_model(
        create_df(
            spark,
            LABELLED_SCHEMA,
            [*rows, (None, "north"), ("123", "digits"), ("word", None)],
        )
    )


def reference_code_length(training_text: str, text: str, order: int) -> float:
    """Compute the code length in bits, byte by byte, using PPM method C with exclusions."""
    training_bytes, text_bytes = (
        b"\xff" * order + value.encode() for value in (training_text, text)
    )
    bits = 0.0
    for i in range(order, len(text_bytes)):
        excluded = set()
        for length in range(order, -1, -1):
            positions = [
                end
                for end in range(order, len(training_bytes))
                if training_bytes[end - length : end] == text_bytes[i - length : i]
            ]
            counts = Counter(training_bytes[end] for end in positions)
            total_count = sum(
                count for byte, count in counts.items() if byte not in excluded
            ) + len(counts)
            if counts:
                bits += math.log2(total_count / (counts[text_bytes[i]] or len(counts)))
            if text_bytes[i] in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3])
def test_code_lengths_match_reference(spark, order):
    training_text = generate_text(0, 80)
    texts = [generate_text(1, 12), generate_text(2, 12, "south"), "", "k"]
    trained_model = train_language_model(
        create_df(spark, LABELLED_SCHEMA, [(training_text, "north")]), order
    )
    bits, _ = trained_model.code_lengths(pa.array(texts))
    assert bits[:, 0] == pytest.approx(
        [reference_code_length(training_text, text, order) for text in texts]
    )


def test_identifies_language_of_held_out_documents(spark):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_test_rows("sf0.01", "documents")
    }
    rows = queries.document_languages(spark, get_test_data_dir("sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in true_labels
    }
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert all(0 <= row.score <= 1 for row in rows)


def test_handles_edge_cases_untruncated_long_texts_and_column_name_collisions(
    spark, model
):
    mixed_language_text = (
        generate_text(0, 100_000) + " " + generate_text(0, 300_000, "south")
    )
    texts = [
        None,
        "",
        "12 + 3 €",
        generate_text(50, 9).upper(),
        generate_text(50, 9).upper(),
        mixed_language_text,
    ]
    docs = create_df(
        spark,
        "id int, text string, score string, lang_pred int",
        [(*row, "", 0) for row in enumerate(texts)],
    )
    predictions = collect_sorted_rows(
        identify_language(docs, model).select("id", "lang_pred", "score")
    )
    assert [row[1:] for row in predictions] == [("und", 0)] * 3 + [("north", 1)] * 2 + [
        ("south", 1)
    ]


def test_keeps_only_texts_in_known_languages(spark, model):
    known_texts = [generate_text(60, 20), generate_text(61, 3, "south")]
    docs = create_df(
        spark,
        "text string",
        [
            [text]
            for text in [*known_texts, None, "", "404", "совсем другой язык", "xjx cxj"]
        ],
    )
    assert collect_sorted_rows(keep_known_languages(docs, model)) == sorted(
        (text,) for text in known_texts
    )


def test_ties_resolve_to_first_language(spark):
    docs = create_df(spark, LABELLED_SCHEMA, [("same words", "b"), ("same words", "a")])
    assert (
        collect_sorted_rows(
            identify_language(docs, train_language_model(docs)).select(
                "lang_pred", "score"
            )
        )
        == [("a", 0.5)] * 2
    )


def test_small_training_sample_includes_every_language(spark):
    rows = [
        *[(generate_text(seed, 50), "north") for seed in range(200)],
        (generate_text(0, 900, "south"), "south"),
    ]
    assert train_language_model(
        create_df(spark, LABELLED_SCHEMA, rows), sample_bytes=1000
    ).languages == ("north", "south")


def test_empty_model_predicts_undetermined_and_keeps_texts_with_words(spark):
    empty_df = create_df(spark, LABELLED_SCHEMA, [])
    docs = create_df(spark, LABELLED_SCHEMA, [("word", None), ("1", None)])
    empty_model = train_language_model(empty_df)
    assert identify_language(empty_df, empty_model).count() == 0
    assert (
        collect_sorted_rows(identify_language(docs, empty_model).select("lang_pred"))
        == [("und",)] * 2
    )
    assert collect_sorted_rows(keep_known_languages(docs, empty_model)) == [
        ("word", None)
    ]
