import numpy as np
import pytest

from freshet.llm import queries
from freshet.llm.alignment import GAP, MATCH, MISMATCH, Stretches, smith_waterman
from freshet.llm.decontamination import decontaminate, find_leaks
from tests.llm.texts import replace_words, generate_text, read_test_rows
from tests.support import create_df, collect_sorted_rows, get_test_data_dir

DOCS = "doc_id bigint, text string"
BENCHMARK = "item_id bigint, text string"
BENCHMARK_ITEMS = [generate_text(100 + i, 30) for i in range(3)]


def reference_alignment_score(item: np.ndarray, passage: np.ndarray) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal = scores[i, j] + (MATCH if item[i] == passage[j] else MISMATCH)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    return scores.max()


def test_batched_smith_waterman_matches_reference():
    rng = np.random.default_rng(0)
    words = rng.integers(5, size=1000)
    items, passages = (
        Stretches(words, rng.integers(900, size=80), rng.integers(1, 30, 80))
        for _ in range(2)
    )
    for i, (score, first, last) in enumerate(smith_waterman(items, passages).T):
        item, passage = (
            words[spans.starts[i] :][: spans.lengths[i]] for spans in (items, passages)
        )
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[first : last + 1])
        )


def test_benchmark_leaks_flags_exact_matches_with_few_false_positives(spark):
    items = [
        " ".join(row["text"].split()) for row in read_test_rows("sf0.01", "benchmark")
    ]
    docs = {
        row["doc_id"]: " ".join(row["text"].split())
        for row in read_test_rows("sf0.01", "documents")
    }
    exact_match_ids = {
        doc_id for doc_id, text in docs.items() if any(item in text for item in items)
    }
    rows = queries.benchmark_leaks(spark, get_test_data_dir("sf0.01")).collect()
    flagged_ids = {row.doc_id for row in rows if row.contaminated}
    assert len(rows) == len(docs)
    assert exact_match_ids <= flagged_ids and 0 < len(flagged_ids) <= 1.3 * len(
        exact_match_ids
    )


@pytest.mark.parametrize("index_bytes", [1 << 20, 400])
def test_locates_fuzzy_matches_regardless_of_index_size(spark, index_bytes):
    words = BENCHMARK_ITEMS[2].split()
    texts = [
        f"{generate_text(1, 200_000)} {BENCHMARK_ITEMS[0]}",
        f"{generate_text(2, 10)} {replace_words(BENCHMARK_ITEMS[1], range(3, 28, 4))} {generate_text(3, 10)}",
        ", ".join([*words[:10], "put", "in", *words[10:20], *words[22:]]).upper(),
        " ".join(words[:4]) + " " + generate_text(4, 50),
        " ".join(reversed(words)),
    ]
    docs = create_df(spark, DOCS, list(enumerate(texts)))
    benchmark = create_df(spark, BENCHMARK, list(enumerate(BENCHMARK_ITEMS)))
    leaks = find_leaks(docs, benchmark, index_bytes=index_bytes).selectExpr(
        "doc_id", "inline(leaks)"
    )
    assert collect_sorted_rows(leaks) == [
        (0, 1, 0, 200_000, 200_029),
        (1, 39 / 60, 1, 10, 39),
        (2, 52 / 60, 2, 0, 29),
    ]


def test_decontaminate_drops_frequent_leak_and_keeps_edge_case_rows(spark):
    clean_rows = [
        (None, generate_text(1, 40)),
        (1, None),
        (2, ""),
        (3, "yes"),
        (3, "yes"),
    ]
    contaminated_rows = [
        (doc_id, f"{generate_text(doc_id, 20)} {BENCHMARK_ITEMS[0]}")
        for doc_id in range(10, 60)
    ]
    docs = create_df(
        spark,
        f"{DOCS}, leaks int, item_id int",
        [(*row, 7, None) for row in clean_rows + contaminated_rows],
    )
    items = [
        (None, BENCHMARK_ITEMS[0]),
        (1, None),
        (2, ""),
        (3, "yes"),
        (4, BENCHMARK_ITEMS[1]),
        (4, BENCHMARK_ITEMS[1]),
    ]
    assert collect_sorted_rows(
        decontaminate(docs, create_df(spark, BENCHMARK, items))
    ) == [(*row, 7, None) for row in clean_rows]


@pytest.mark.parametrize("index_bytes", [1 << 20, 2000])
def test_shared_passage_matches_every_item_regardless_of_index_size(spark, index_bytes):
    shared_passage = generate_text(7, 13)
    items = [
        (item_id, f"{shared_passage} {generate_text(200 + item_id, 40)}")
        for item_id in range(12)
    ]
    docs = create_df(
        spark,
        DOCS,
        [
            (1, f"{generate_text(1, 10)} {shared_passage}"),
            (2, " ".join(shared_passage.split()[:12])),
        ],
    )
    leaks = find_leaks(
        docs, create_df(spark, BENCHMARK, items), index_bytes=index_bytes
    )
    assert collect_sorted_rows(leaks.selectExpr("doc_id", "size(leaks)")) == [
        (1, 12),
        (2, 0),
    ]
    assert collect_sorted_rows(leaks.selectExpr("inline(leaks)")) == [
        (13 / 53, item_id, 10, 22) for item_id in range(12)
    ]


def test_shared_passage_reports_all_many_to_many_matches(spark):
    shared_passage = generate_text(7, 13)
    items = [
        (item_id, f"{shared_passage} {generate_text(1000 + item_id, 17)}")
        for item_id in range(300)
    ]
    docs = create_df(
        spark,
        DOCS,
        [(doc_id, shared_passage if doc_id % 2 else "yes") for doc_id in range(200)],
    ).coalesce(1)
    leaks = (
        find_leaks(docs, create_df(spark, BENCHMARK, items))
        .select("doc_id", "leaks.item_id")
        .collect()
    )
    assert dict(leaks) == {
        doc_id: list(range(300)) if doc_id % 2 else [] for doc_id in range(200)
    }


def test_ties_resolve_to_lowest_item_id_and_first_passage(spark):
    docs = create_df(
        spark,
        DOCS,
        [(1, f"{BENCHMARK_ITEMS[0]} {generate_text(0, 99)} {BENCHMARK_ITEMS[0]}")],
    )
    leaks = find_leaks(
        docs,
        create_df(spark, BENCHMARK, [(9, BENCHMARK_ITEMS[0]), (8, BENCHMARK_ITEMS[0])]),
    )
    assert collect_sorted_rows(leaks.selectExpr("inline(leaks)")) == [(1, 8, 0, 29)]


@pytest.mark.parametrize("items", [[], [(1, None)], [(1, "?!")]])
def test_handles_empty_corpus_or_benchmark(spark, items):
    assert (
        decontaminate(
            create_df(spark, DOCS, [(1, BENCHMARK_ITEMS[0])]),
            create_df(spark, BENCHMARK, items),
        ).count()
        == 1
    )
    assert decontaminate(
        create_df(spark, DOCS, items),
        create_df(spark, BENCHMARK, [(1, BENCHMARK_ITEMS[0])]),
    ).count() == len(items)
