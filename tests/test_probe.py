import pytest

from freshet.operators.probe import KeyProbe
from tests.support import (
    at,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

pytestmark = pytest.mark.usefixtures("large_table_plans")


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [None],
        [7],
        [None, -(2**63), 2**63 - 1],
        [2**62, 2**62 + 1],
        list(range(0, 1000, 9)),
    ],
)
def test_range_filters_keep_all_matching_rows(spark, keys):
    ids = [None, -(2**63), 2**63 - 1, 2**62, 2**62 + 1, 2**62 + 2, *range(1000)]
    table_df, keys_df = (
        create_df(spark, "id bigint", [[key] for key in values])
        for values in (ids, keys)
    )
    assert collect_sorted_rows(
        KeyProbe(keys_df, "id").matching(table_df)
    ) == collect_sorted_rows(keys_df)


def test_range_filters_skip_key_gaps_and_are_pushed_down(spark, root):
    spark.range(100_000).write.parquet(root)
    keys_df = spark.range(500, 600).union(spark.range(90_000, 90_010))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "20000"}):
        filtered_df = KeyProbe(keys_df, "id").nearby(spark.read.parquet(root), "id")
        assert "GreaterThanOrEqual(id,90000)" in get_physical_plan(filtered_df)
    assert filtered_df.count() == 110


def test_range_filter_on_window_start_covers_full_window(spark):
    times_df = create_df(
        spark,
        "time timestamp",
        [[at(seconds)] for seconds in (-0.000001, 0, 4.999999, 5)],
    )
    filtered_df = KeyProbe(
        create_df(spark, "start timestamp", [[at(0)]]), "start"
    ).nearby(times_df, "time", width=5_000_000)
    assert collect_sorted_rows(filtered_df) == [(at(0),), (at(4.999999),)]
