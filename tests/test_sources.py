import json
import time
from decimal import Decimal

import pytest

from freshet.plans import intake
from freshet.schemas import (
    AUCTION_EVENTS,
    BIDS,
    LISTINGS,
    MESSAGES,
    PERSONS,
    READINGS,
    TableSpec,
)
from freshet.sources import synthetic
from freshet.sources.envelopes import wrap_in_envelopes, route_events
from freshet.sources.files import SchemaMismatchError, read_table, read_verified
from freshet.sources.literals import literal_table
from tests.support import at, deliver, collect_sorted_rows, settings, get_test_data_dir


@pytest.mark.parametrize(
    ("written", "problem"),
    [
        ({"lsn": "bigint"}, "payload should be string but is missing"),
        ({"lsn": "int", "payload": "string"}, "is int"),
    ],
)
def test_read_verified_rejects_missing_column_or_type_mismatch(
    spark, data, written, problem
):
    deliver(data, TableSpec(MESSAGES.name, written, ("lsn",)), [{"lsn": 1}])
    with pytest.raises(SchemaMismatchError, match=problem):
        read_verified(spark, str(data), MESSAGES)


def test_read_verified_rejects_missing_nested_field(spark, data):
    deliver(
        data,
        AUCTION_EVENTS.with_types({"bid": "struct<auction: bigint>"}),
        [{"seq": 1}],
    )
    with pytest.raises(SchemaMismatchError, match="bid should be"):
        read_verified(spark, str(data), AUCTION_EVENTS)


def test_literal_table_casts_values_to_declared_types(spark):
    column_types = {"id": "bigint", "rate": "decimal(2,1)", "since": "timestamp"}
    df = literal_table(spark, column_types, [(1, "0.9", at(1.5)), (2, None, None)])
    assert dict(df.dtypes) == column_types
    assert collect_sorted_rows(df) == [(1, Decimal("0.9"), at(1.5)), (2, None, None)]


def make_message(amount_json: str, remark_json: str) -> str:
    """Build a synthetic CDC insert message, embedding both arguments as raw JSON."""
    column_names_json = '"columnnames":["consumption_id","consumption_amount","remark"]'
    return f'{{"change":[{{"kind":"insert","table":"{READINGS.name}",{column_names_json},"columnvalues":[1,{amount_json},{remark_json}]}}]}}'


def test_envelope_wrapping_and_routing_round_trip(spark, odd_data):
    event_specs = (PERSONS, LISTINGS, BIDS)
    routed_dfs = [
        route_events(read_table(spark, odd_data, AUCTION_EVENTS), spec)
        for spec in event_specs
    ]
    envelopes_df = wrap_in_envelopes(*routed_dfs)
    assert envelopes_df.dtypes == read_table(spark, odd_data, AUCTION_EVENTS).dtypes
    assert [
        collect_sorted_rows(route_events(envelopes_df, spec)) for spec in event_specs
    ] == [collect_sorted_rows(df) for df in routed_dfs]


def test_synthetic_readings_are_uniformly_distributed_and_uncorrelated(spark):
    data_dir = get_test_data_dir("sf0.01")
    readings_pdf = intake.synthetic_readings(spark, data_dir).toArrow().to_pandas()
    assert sorted(readings_pdf.consumption_id) == list(
        range(1, read_table(spark, data_dir, READINGS).count() + 1)
    )
    assert set(readings_pdf.remark.str.len()) == {20} and readings_pdf.remark.is_unique
    assert (readings_pdf.consumption_date.dt.microsecond % 1000 == 0).all()

    readings_pdf["age"] = (
        at(days=7) - readings_pdf.consumption_date
    ).dt.total_seconds()
    ranges = {
        "user_id": (1, 1000),
        "consumption_amount": (10, 500),
        "consumption_cost": (5, 300),
        "meter_reading_before": (1000, 100_000),
        "meter_reading_after": (1100, 100_500),
        "age": (0, 86_400),
    }
    numeric_pdf = readings_pdf[list(ranges)].astype(float)
    for name, (low, high) in ranges.items():
        scaled = (numeric_pdf[name] - low) / (high - low)
        assert scaled.between(0, 1).all()
        assert list(scaled.quantile([0, 0.25, 0.5, 0.75, 1])) == pytest.approx(
            [0, 0.25, 0.5, 0.75, 1], abs=0.02
        )
    assert (numeric_pdf.corr().abs() > 0.05).sum().sum() == len(ranges)


def test_synthetic_readings_depend_on_seed_but_not_partitioning(spark):
    data_dir = get_test_data_dir("sf0.001")
    readings = collect_sorted_rows(intake.synthetic_readings(spark, data_dir))
    with settings(spark, {"spark.sql.leafNodeDefaultParallelism": "3"}):
        assert (
            collect_sorted_rows(intake.synthetic_readings(spark, data_dir)) == readings
        )
    assert (
        collect_sorted_rows(intake.synthetic_readings(spark, data_dir, seed=1))
        != readings
    )


def test_synthetic_stream_matches_batch_table(spark):
    rules = synthetic.reading_rules(at(0))
    stream_df = synthetic.generate_synthetic_stream(
        spark, READINGS, rules, row_count=30, rows_per_second=100
    )
    query = stream_df.writeStream.format("memory").queryName("generated").start()
    try:
        deadline = time.monotonic() + 120
        while spark.table("generated").count() < 30 and time.monotonic() < deadline:
            time.sleep(0.2)
    finally:
        query.stop()
    assert collect_sorted_rows(spark.table("generated")) == collect_sorted_rows(
        synthetic.generate_synthetic_table(spark, READINGS, rules, 30)
    )
