"""All names, addresses, numbers and keys in these tests are synthetic."""

import hashlib
import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from freshet.llm import queries
from freshet.llm.crf import LinearChainCRF, forward_backward, viterbi
from freshet.llm.pii import detect_pii, mask_pii, train_tagger
from freshet.llm.pii_examples import generate_synthetic_examples
from freshet.llm.pii_patterns import find_pattern_spans
from tests.llm.texts import generate_text, read_test_rows
from tests.support import create_df, collect_sorted_rows, get_test_data_dir


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_synthetic_examples(spark))


def reference_pii_matches(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return list(map(int, re.findall("[0-9]", value)))

    def luhn_checksum(value: str) -> int:
        return sum(
            sum(extract_digits(str(digit << i % 2)))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda s: 16 <= len(extract_digits(s)) <= 19 and luhn_checksum(s) % 10 == 0,
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda s: 8 <= len(extract_digits(s)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def test_pattern_spans_match_reference_implementation():
    rng = random.Random(0)
    fragments = [
        *"a@.",
        "b.c",
        *"+1",
        "25",
        "256",
        "0.",
        "7.7",
        *"- (é_",
        "4111 1111",
        "11111111",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(3000)]
    expected = [
        (row_idx, *span)
        for row_idx, text in enumerate(texts)
        for span in reference_pii_matches(text)
    ]
    assert {span[1] for span in expected} == {"email", "ip", "card", "phone"}
    assert sorted(find_pattern_spans(pa.array(texts))) == sorted(expected)


def test_job_reports_all_pattern_matches_and_tagger_spans(spark):
    texts = {
        row["doc_id"]: row["text"] for row in read_test_rows("sf0.01", "documents")
    }
    rows = queries.personal_data(spark, get_test_data_dir("sf0.01")).collect()
    assert len(rows) == len(texts) and any("secret:" in row.spans for row in rows)
    for row in rows:
        pattern_spans = [
            ":".join(map(str, span))
            for span in reference_pii_matches(texts[row.doc_id])
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            "".join(pattern_spans).count(kind)
            for kind in ("email", "ip", "card", "phone")
        )
        assert set(pattern_spans) <= set(row.spans.split(","))


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([4, 0, 1, 5])
    emissions = rng.normal(size=(10, 3))
    transitions = rng.normal(size=(3, 3))
    best_labels, marginals = [], []
    for seq in np.split(emissions, lengths.cumsum()[:-1]):
        paths = np.array(list(product(range(3), repeat=len(seq))), int)
        scores = [
            seq[range(len(seq)), path].sum()
            + sum(map(transitions.item, pairwise([0, *path, 0])))
            for path in paths
        ]
        best_labels += paths[np.argmax(scores)].tolist()
        marginals += [
            np.bincount(labels, np.exp(scores)) / np.exp(scores).sum()
            for labels in paths.T
        ]
    assert viterbi(emissions, transitions, lengths).tolist() == best_labels
    assert np.allclose(forward_backward(emissions, transitions, lengths)[0], marginals)


def test_skipping_unambiguous_tokens_preserves_viterbi_path():
    rng = np.random.default_rng(0)
    lengths = np.array([700, 0, 300])
    model = LinearChainCRF(
        rng.normal(0, 3, (50, 4)) + [4, 0, 0, 0], rng.normal(size=(4, 4))
    )
    features = np.arange(50)[:, None]
    row_indices = rng.integers(50, size=1000)
    expected = viterbi(model.weights[row_indices], model.transitions, lengths)
    assert np.array_equal(model.best_labels(features, row_indices, lengths), expected)


def test_tagger_precision_and_recall_on_held_out_examples(spark, tagger):
    examples = generate_synthetic_examples(spark, 1000, seed=1).toArrow()
    labelled = enumerate(examples["spans"].to_pylist())
    expected = {
        (row_idx, span["kind"], span["start"], span["end"])
        for row_idx, spans in labelled
        for span in spans
    }
    predicted = set(tagger.spans(examples["text"].combine_chunks()))
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_masking_replaces_only_pii(spark, tagger):
    long_text = generate_text(0, 150_000)
    clean_text = "Version 2.0 came on 2024-03-04 at 10:30 and costs $19.99."
    cases = [
        (None, None),
        ("", ""),
        (clean_text, clean_text),
        (clean_text, clean_text),
        (
            "😀 Écris à kati@mail.example.org ou (555) 010-9999.",
            "😀 Écris à [EMAIL] ou [PHONE].",
        ),
        (
            "ask Dr. Selanor about 192.0.2.1@host.example",
            "ask Dr. [NAME] about [EMAIL]",
        ),
        (f"{long_text} 4111 1111 1111 1111", f"{long_text} [CARD]"),
    ]
    docs_df = create_df(
        spark,
        "id int, text string, spans int",
        [(i, raw, None) for i, (raw, _) in enumerate(cases)],
    )
    assert collect_sorted_rows(mask_pii(docs_df, tagger)) == [
        (i, masked, None) for i, (_, masked) in enumerate(cases)
    ]
    spans_df = detect_pii(docs_df.filter("id < 5"), tagger).selectExpr("inline(spans)")
    assert collect_sorted_rows(spans_df) == [
        ("email", 10, 31, True),
        ("phone", 35, 49, False),
    ]


def test_empty_training_set_falls_back_to_patterns(spark):
    untrained_tagger = train_tagger(generate_synthetic_examples(spark, 10).limit(0))
    docs_df = create_df(spark, "text string", [["Dr. Selanor, 192.0.2.1"]])
    assert collect_sorted_rows(mask_pii(docs_df, untrained_tagger)) == [
        ("Dr. Selanor, [IP]",)
    ]
    assert collect_sorted_rows(detect_pii(docs_df.limit(0), untrained_tagger)) == []
