import random
from itertools import combinations

import numpy as np
import pytest

from freshet.llm import queries, queries_sql, sieve
from freshet.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from freshet.llm.superminhash import SimilarityConfig, compute_signatures
from freshet.llm.union_find import find_components
from tests.llm.texts import (
    replace_words,
    lower_words,
    generate_text,
    find_connected_components,
)
from tests.support import (
    assert_matches_sql,
    create_df,
    collect_sorted_rows,
    get_test_data_dir,
)

DOCS_SCHEMA = "doc_id bigint, text string"


def brute_force_deduplicate(texts: list[str | None]) -> list[tuple]:
    tokenized_docs = map(lower_words, texts)
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for words in tokenized_docs
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
        and 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    components = find_connected_components(range(len(shingles)), edges)
    return [
        (doc_id, len(shingles[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in components.items()
    ]


def test_document_duplicates_matches_all_pairs_sql(spark):
    data_dir = get_test_data_dir("sf0.01")
    assert_matches_sql(
        queries.document_duplicates(spark, data_dir),
        data_dir,
        queries_sql.DOCUMENT_DUPLICATES,
    )


def test_matches_brute_force_on_skewed_buckets_chains_and_edge_cases(
    spark, large_table_plans
):
    rng = random.Random(0)
    base_text = generate_text(1, 150)
    long_text = generate_text(2, 120_000)
    near_threshold = [
        replace_words(base_text, rng.sample(range(0, 150, 15), rng.randint(2, 6)))
        for _ in range(40)
    ]
    chain = [
        replace_words(generate_text(3, 100), range(5, 10 * step, 10))
        for step in range(10)
    ]
    at_threshold_and_below = [
        generate_text(4, 14),
        generate_text(4, 12),
        generate_text(5, 13),
        generate_text(5, 11),
    ]
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "É",
        "é",
        "a b",
        "a\x0bb",
        "a  b",
        long_text,
        replace_words(long_text, [119_999]),
    ]
    texts = [
        *near_threshold,
        *chain,
        *at_threshold_and_below,
        *edge_cases,
        *[generate_text(6, 30)] * 30,
    ]
    rng.shuffle(texts)
    groups = near_duplicate_groups(
        create_df(spark, DOCS_SCHEMA, list(enumerate(texts))), chunk_rows=4
    )
    assert collect_sorted_rows(groups) == brute_force_deduplicate(texts)


def test_drop_near_duplicates_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(1, 100)
    rows = [
        (3, text),
        (2, replace_words(text, [0])),
        (2, replace_words(text, [0])),
        (None, text),
        (4, None),
        (5, None),
        (6, ""),
    ]
    colliding_schema = f"{DOCS_SCHEMA}, id int, kept int, word int, component_id int"
    deduplicated = drop_near_duplicates(
        create_df(spark, colliding_schema, [(*row, 1, 2, 3, None) for row in rows])
    )
    assert collect_sorted_rows(deduplicated) == [
        (*rows[i], 1, 2, 3, None) for i in (3, 1, 4, 5, 6)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_df(spark, DOCS_SCHEMA, [])).count() == 0


def test_signatures_estimate_jaccard_with_lower_variance_than_minhash():
    num_pairs, num_slots = 2000, 64
    elements = np.random.default_rng(0).integers(0, 2**64, (num_pairs, 40), np.uint64)
    left, right = (
        compute_signatures(subsets.ravel(), np.full(num_pairs, 30), num_slots)
        for subsets in (elements[:, :30], elements[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / num_slots


def test_signature_is_independent_of_other_sets_in_batch():
    sizes = np.array([1, 5000, 0, 40])
    elements = np.random.default_rng(0).integers(0, 2**64, sizes.sum(), np.uint64)
    unbatched = [
        compute_signatures(subset, np.array([len(subset)]), 180)[0]
        for subset in np.split(elements, sizes.cumsum()[:-1])
    ]
    assert np.array_equal(compute_signatures(elements, sizes, 180), unbatched)


def test_config_rejects_too_few_slots_for_threshold():
    with pytest.raises(ValueError, match="too few"):
        SimilarityConfig(threshold=0.1, slots=8)


def test_find_components_merges_forests_across_tasks(spark):
    rng = random.Random(0)
    edges = [(rng.randrange(-60, 60), rng.randrange(-60, 60)) for _ in range(70)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert (
        dict(
            collect_sorted_rows(
                find_components(
                    create_df(spark, "a bigint, b bigint", edges), links_per_task=20
                )
            )
        )
        == expected
    )


@pytest.mark.parametrize(("words", "most_passing"), [(sieve.WORDS, 1010), (2, 5000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, large_table_plans, monkeypatch, words, most_passing
):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = spark.range(5000)
    keys = spark.range(0, 5000, 5)
    candidates = collect_sorted_rows(sieve.bloom_prefilter(df, keys, "id"))
    assert (
        set(collect_sorted_rows(keys)) <= set(candidates)
        and len(candidates) <= most_passing
    )
    assert collect_sorted_rows(sieve.bloom_anti_join(df, keys, "id")) == [
        (key,) for key in range(5000) if key % 5
    ]
