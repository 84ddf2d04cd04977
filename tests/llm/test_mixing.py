from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F

from freshet.llm import queries
from freshet.llm.mixing import MixPlan, MixConfig, permute_index
from tests.llm.texts import lower_words, read_test_rows
from tests.support import create_df, collect_sorted_rows, get_test_data_dir

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def make_numbered_document(doc_id: int, num_words: int, source: str | None) -> tuple:
    """Build a document row in which each word has the form ``<doc_id>:<position>``."""
    return (
        doc_id,
        " \n".join(f"{doc_id}:{position}" for position in range(num_words)),
        source,
    )


def reference_capped_targets(sizes: dict[str, int]) -> dict[str, float]:
    weights = dict(zip(sorted(sizes), cycle([3, 1, 2])))
    capped_targets = {}
    while True:
        rate = (1.5 * sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        if not (
            sources_over_cap := [
                source
                for source, weight in weights.items()
                if rate * weight > 2 * sizes[source]
            ]
        ):
            return capped_targets | {
                source: rate * weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def test_source_mix_meets_targets_and_samples_each_document_at_most_twice(spark):
    docs = {row["doc_id"]: row for row in read_test_rows("sf0.01", "documents")}
    sizes = Counter()
    sampled_words = Counter()
    for doc in docs.values():
        sizes[doc["source"]] += len(lower_words(doc["text"]))
    targets = reference_capped_targets(sizes)
    rows = queries.source_mix(spark, get_test_data_dir("sf0.01")).collect()
    assert len(rows) == len(docs)
    for row in rows:
        source = docs[row.doc_id]["source"]
        assert (row.size, row.source_size) == (
            len(lower_words(docs[row.doc_id]["text"])),
            sizes[source],
        )
        assert (
            row.target == pytest.approx(targets[source]) and row.taken <= 2 * row.size
        )
        sampled_words[source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_blocks_match_planned_spans_regardless_of_partitioning(
    spark, large_table_plans, without_python
):
    rows = [
        make_numbered_document(i, 1 + i % 23, "hot" if i % 3 else None)
        for i in range(200)
    ]
    rows.append(make_numbered_document(200, 999, "long"))
    config = MixConfig(
        {"hot": 1, None: 1, "long": 1}, volume=1.2, block_words=16, shard_blocks=32
    )
    docs = create_df(spark, DOCS_SCHEMA, rows)
    blocks = collect_sorted_rows(without_python(MixPlan(docs, config).blocks()))
    expected = {}
    for shard, slot, _, doc_id, start, num_words in collect_sorted_rows(
        MixPlan(docs.repartition(5), config).spans()
    ):
        expected.setdefault((shard, slot), []).extend(
            f"{doc_id}:{start + offset}" for offset in range(num_words)
        )

    assert {block[:2]: block[-1].split() for block in blocks} == expected
    assert list(expected) == [
        divmod(block_index, 32) for block_index in range(len(blocks))
    ]
    assert sum(len(words) != 16 for words in expected.values()) <= 6
    assert (
        max(Counter(word for words in expected.values() for word in words).values())
        == 2
    )
    assert all(
        len({block[2] for block in blocks if block[0] == shard}) == 3
        for shard in range(len(blocks) // 32)
    )


def test_source_counts_per_shard_have_multinomial_variance(spark):
    docs = create_df(
        spark,
        DOCS_SCHEMA,
        [
            make_numbered_document(1, 30_000, "a"),
            make_numbered_document(2, 30_000, "b"),
        ],
    )
    shard_counts = MixPlan(
        docs, MixConfig({"a": 3, "b": 1}, block_words=1, shard_blocks=60)
    ).shard_counts()
    counts = [
        count for _, source, count in collect_sorted_rows(shard_counts) if source == "a"
    ]
    assert (len(counts), np.mean(counts)) == (1000, 45)
    assert np.var(counts) == pytest.approx(60 * 0.75 * 0.25, rel=0.15)


def test_permute_index_gives_distinct_permutation_per_key_for_any_size(spark):
    positions = spark.range(1, 40).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS place"
    )
    permuted = collect_sorted_rows(
        positions.select(
            "*",
            *[
                permute_index(positions.place, positions.size, F.lit(key))
                for key in (1, 2)
            ],
        )
    )
    assert sorted((size, first) for size, _, first, _ in permuted) == [
        row[:2] for row in permuted
    ]
    assert sum(first == second for *_, first, second in permuted) < 0.1 * len(permuted)


def test_handles_edge_case_texts_duplicates_and_column_name_collisions(spark):
    rows = [
        (None, "a b", "one"),
        (1, None, "one"),
        (2, " ", "blank"),
        (3, "c d", None),
        (3, "c d", None),
    ]
    docs = create_df(
        spark,
        f"{DOCS_SCHEMA}, size int, doc int",
        [(*row, 9, None) for row in [*rows, make_numbered_document(4, 100_000, "out")]],
    )
    assert collect_sorted_rows(
        MixPlan(docs, MixConfig({"one": 1, "blank": 1, None: 1})).usage()
    ) == [
        (None, 2, 2, 4, 4),
        (1, 0, 2, 4, 0),
        (2, 0, 0, 0, 0),
        (3, 2, 2, 4, 4),
        (4, 100_000, 100_000, 0, 0),
    ]


def test_empty_input_returns_no_blocks(spark):
    assert (
        MixPlan(create_df(spark, DOCS_SCHEMA, []), queries.TRAINING_MIX)
        .blocks()
        .count()
        == 0
    )
