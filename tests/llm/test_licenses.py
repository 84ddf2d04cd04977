import random
from itertools import pairwise

import pytest

from freshet.llm import queries
from freshet.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from freshet.llm.licenses import compute_block_stride, find_notices, scan_licenses
from tests.llm.texts import replace_words, lower_words, generate_text, read_test_rows
from tests.support import create_df, collect_sorted_rows, get_test_data_dir

DOCS_SCHEMA = "doc_id bigint, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def test_document_licenses_counts_and_labels_every_phrase(spark, without_python):
    texts = {
        row["doc_id"]: row["text"] for row in read_test_rows("sf0.01", "documents")
    }
    rows = without_python(
        queries.document_licenses(spark, get_test_data_dir("sf0.01"))
    ).collect()
    assert len(rows) == len(texts) and any(
        row.labels != row.base_labels for row in rows
    )
    for row in rows:
        words = lower_words(texts[row.doc_id], WORD_PATTERN)
        tokenized_phrases = [
            (phrase.split(), label) for phrase, label in PHRASES.items()
        ]
        hits = {
            i: label
            for tokens, label in tokenized_phrases
            for i in range(len(words))
            if words[i : i + len(tokens)] == tokens
        }
        labels = sorted(set(hits.values()))
        assert row[1:6] == (
            len(words),
            len(hits),
            min(hits, default=None),
            max(hits, default=None),
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1


@pytest.mark.parametrize("threshold", [0.5, 0.75, 1.0])
def test_filters_keep_every_block_that_meets_threshold(spark, threshold):
    rng = random.Random(0)
    templates = [
        LicenseTemplate(str(size), "any", " ".join(rng.choices("abcdef", k=size)))
        for size in (3, 5, 9, 14)
    ]
    tokenized_docs = [rng.choices("abcdefg", k=rng.randrange(90)) for _ in range(40)]
    stride = compute_block_stride(templates)
    containment_scores = [
        (
            doc_id,
            start,
            template_id,
            template.label,
            len(template_bigrams & set(pairwise(words[start:][: 2 * stride + 1])))
            / len(template_bigrams),
        )
        for doc_id, words in enumerate(tokenized_docs)
        for start in range(0, len(words), stride)
        for template_id, template in enumerate(templates)
        for template_bigrams in [set(pairwise(template.text.split()))]
    ]
    notices = find_notices(
        create_df(spark, DOCS_SCHEMA, list(enumerate(map(" ".join, tokenized_docs)))),
        templates,
        threshold,
    )
    assert (
        collect_sorted_rows(notices)
        == [match for match in containment_scores if match[-1] >= threshold]
        != []
    )


def test_handles_edited_notices_edge_cases_duplicates_and_column_name_collisions(spark):
    notice = next(template.text for template in TEMPLATES if template.label == "bsd")
    rows = [
        (None, "CC-BY cc_by"),
        (1, None),
        (2, ""),
        (3, "mit"),
        (4, "ÉMIT license"),
        (4, "ÉMIT license"),
    ]
    rows.append((5, f"{generate_text(0, 100_000)}\n{replace_words(notice, [9])}"))
    docs = create_df(
        spark,
        f"{DOCS_SCHEMA}, words int, row int, score int",
        [(*row, 0, 0, None) for row in rows],
    )
    unlabelled = [
        (doc_id, num_words, 0, None, None, [], [], 0)
        for doc_id, num_words in ((1, 0), (2, 0), (3, 1), (4, 2), (4, 2))
    ]
    assert collect_sorted_rows(scan_licenses(docs)) == [
        (None, 4, 2, 0, 2, ["cc-by"], ["cc-by"], 1),
        *unlabelled,
        (5, 100_021, 0, None, None, [], ["bsd"], 0.9),
    ]


def test_ties_within_license_family_resolve_to_first_label(spark):
    templates = [LicenseTemplate(label, "same", "free for all") for label in ("b", "a")]
    assert scan_licenses(
        create_df(spark, DOCS_SCHEMA, [(1, "Free for all!")]), templates, {}
    ).first().labels == ["a"]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_df(spark, DOCS_SCHEMA, [])).count() == 0
