import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from freshet.llm import queries
from freshet.llm.embedding_duplicates import CellIndexConfig, embedding_duplicate_groups
from tests.llm.texts import read_test_rows, find_connected_components
from tests.support import create_df, collect_sorted_rows, get_test_data_dir

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_deduplicate(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    components = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return sorted(
        (vec_id, degree, components[vec_id], vec_id == components[vec_id])
        for vec_id, degree in zip(ids.tolist(), adjacency.sum(axis=1))
    )


def make_clustered_vectors(
    num_vectors: int, clusters: int, noise: float
) -> list[tuple]:
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(clusters, 64))[rng.integers(clusters, size=num_vectors)]
    vectors += rng.normal(0, noise, vectors.shape)
    return [
        (vec_id, vector, vec_id % 2) for vec_id, vector in enumerate(vectors.tolist())
    ]


def test_embedding_duplicates_matches_brute_force(spark):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_test_rows("sf0.01", "embeddings")
    ]
    assert collect_sorted_rows(
        queries.embedding_duplicates(spark, get_test_data_dir("sf0.01"))
    ) == brute_force_deduplicate(rows)


def test_cell_index_has_high_recall_and_no_false_positives_near_threshold(spark):
    rows = make_clustered_vectors(4000, clusters=700, noise=0.27)
    groups = embedding_duplicate_groups(
        create_df(spark, VECTORS_SCHEMA, rows),
        0.93,
        "label",
        CellIndexConfig(cell_rows=64),
    )
    actual, expected = (
        np.array([row[1] for row in result])
        for result in (collect_sorted_rows(groups), brute_force_deduplicate(rows))
    )
    assert (actual <= expected).all()
    assert actual.sum() >= 0.98 * expected.sum() > 1000


def test_large_near_duplicate_group_keeps_all_edges(spark, data):
    rng = np.random.default_rng(0)
    ids = np.arange(90_000)
    group_size = 30_000
    vectors = rng.normal(size=(len(ids), 64))
    vectors[:group_size] = 1 + 0.1 * vectors[:group_size]
    table = pa.table(
        {
            "vec_id": ids,
            "embedding": list(vectors),
            "label": np.where(ids < group_size, 0, ids % 10),
        }
    )
    pq.write_table(table, data / "embeddings.parquet")
    result = queries.embedding_duplicates(spark, str(data)).toArrow().sort_by("vec_id")
    degrees = result["n_links"].to_numpy()
    assert degrees.sum() // 2 == math.comb(group_size, 2)
    assert (degrees == np.where(ids < group_size, group_size - 1, 0)).all()
    assert (
        result["component_id"].to_numpy() == np.where(ids < group_size, 0, ids)
    ).all()


@pytest.mark.parametrize("length", [2, 3, 4, 8])
def test_cross_cell_edges_are_counted_exactly_once(spark, length):
    vectors = np.random.default_rng(0).normal(size=(1500, length))
    rows = [
        (vec_id, vector, vec_id % 2) for vec_id, vector in enumerate(vectors.tolist())
    ]
    index = CellIndexConfig(cell_rows=8, product_rows=16)
    assert collect_sorted_rows(
        embedding_duplicate_groups(
            create_df(spark, VECTORS_SCHEMA, rows), 0.93, "label", index
        )
    ) == brute_force_deduplicate(rows)


@pytest.mark.parametrize(
    "index",
    [
        CellIndexConfig(product_rows=16),
        CellIndexConfig(product_rows=3),
        CellIndexConfig(chunk_values=16 * 64),
    ],
)
def test_skewed_cell_with_many_duplicates_matches_brute_force(
    spark, large_table_plans, index
):
    rows = make_clustered_vectors(200, clusters=1, noise=0.33)
    rows += [(200 + i, *rows[0][1:]) for i in range(100)]
    groups = embedding_duplicate_groups(
        create_df(spark, VECTORS_SCHEMA, rows), 0.93, "label", index
    )
    assert collect_sorted_rows(groups) == brute_force_deduplicate(rows)


def test_transitive_matches_across_matrix_blocks_form_one_component(spark):
    angles = 0.3 * np.random.default_rng(0).permutation(18)
    rows = [
        (vec_id, [math.cos(angle), math.sin(angle)], 0)
        for vec_id, angle in enumerate(angles)
    ]
    groups = collect_sorted_rows(
        embedding_duplicate_groups(
            create_df(spark, VECTORS_SCHEMA, rows),
            0.93,
            "label",
            CellIndexConfig(product_rows=2),
        )
    )
    assert groups == brute_force_deduplicate(rows)
    assert {component for _, _, component, _ in groups} == {0}


def test_chunk_size_grows_with_cell_size_up_to_task_limit(spark):
    cells = create_df(
        spark, "rows bigint, length int", [(1000, 64), (100_000, 64), (100_000, 1024)]
    )
    chunked = cells.withColumn(
        "chunks", CellIndexConfig().chunks(F.col("rows"), F.col("length"))
    )
    assert set(collect_sorted_rows(chunked)) == {
        (1000, 64, 1),
        (100_000, 64, 10),
        (100_000, 1024, 49),
    }


def test_invalid_vectors_are_unmatched_and_extra_columns_are_ignored(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(10 + i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (1, [1e300, 1e300], 0),
        (2, [1e-300, 1e-300], 0),
        (3, [2.0, 2.0], 0),
        (3, [2.0, 2.0], 0),
    ]
    rows += [
        (4, [2.0, 2.0], None),
        (5, [2.0, 2.0], None),
        (6, [2.0, 2.0, 0.0], 0),
        (None, [2.0, 2.0], 0),
    ]
    vectors = create_df(
        spark,
        f"{VECTORS_SCHEMA}, id int, cell int, kept int",
        [(*row, 0, 0, None) for row in rows],
    )
    matched = [(1, 3, 1, True), (2, 3, 1, False), (3, 3, 1, False), (3, 3, 1, False)]
    unmatched = [(vec_id, 0, vec_id, True) for vec_id in (4, 5, 6, *range(10, 22))]
    assert collect_sorted_rows(embedding_duplicate_groups(vectors, 0.93, "label")) == [
        (None, 0, None, True),
        *matched,
        *unmatched,
    ]


def test_empty_input_returns_no_rows(spark):
    assert embedding_duplicate_groups(create_df(spark, VECTORS_SCHEMA, [])).count() == 0
