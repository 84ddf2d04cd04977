"""Test the models against brute-force implementations, baselines and held-out data."""

import random
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from freshet.models import clicks, feedback, forecast, load_profiles, usage_types
from freshet.models.features import read_positive_readings
from freshet.plans.layers_sql import (
    SNAPSHOT_DETAIL,
    compute_hourly_load,
    assign_dates,
    to_utc,
)
from freshet.plans.recommendations_sql import WIDE_TABLE
from freshet.schemas import COMMERCIAL, INDUSTRIAL, READINGS, RESIDENTIAL, USERS
from freshet.sources.files import read_table
from tests.support import (
    assert_matches_sql,
    at,
    deliver,
    create_df,
    query_tables,
    collect_sorted_rows,
    settings,
    get_test_data_dir,
)


@pytest.fixture(params=["shared", "odd"])
def folder(request, odd_data):
    return get_test_data_dir("sf0.01") if request.param == "shared" else odd_data


def make_consumption_record(
    consumption_id: int, user_id: int, amount: int, **time_offset: int
) -> dict:
    return {
        "consumption_id": consumption_id,
        "user_id": user_id,
        "consumption_amount": Decimal(amount),
        "consumption_date": at(**time_offset),
    }


def test_clusters_converge_with_inertia_no_worse_than_usage_type_baseline(
    spark, folder
):
    hourly_pdf = query_tables(
        folder,
        f"SELECT user_id, if(usage_type IN ('工业', '商业'), usage_type, '') AS kind,"
        f" hour({to_utc('consumption_date')}) AS hour, sum(consumption_amount)::DOUBLE AS amount"
        f" FROM {assign_dates(SNAPSHOT_DETAIL)} WHERE user_id IS NOT NULL AND consumption_amount > 0 GROUP BY ALL",
    ).to_pandas()
    amounts_pdf = hourly_pdf.pivot_table(
        "amount", ["user_id", "kind"], "hour", fill_value=0
    )
    profiles_pdf = amounts_pdf.div(amounts_pdf.sum(axis=1), axis=0)
    user_ids, cluster_ids, distances = map(
        np.array,
        zip(*collect_sorted_rows(load_profiles.load_profile_clusters(spark, folder))),
    )

    def compute_squared_distances_to_centroid(groups):
        return (
            ((profiles_pdf - profiles_pdf.groupby(groups).transform("mean")) ** 2)
            .sum(axis=1)
            .to_numpy()
        )

    assert list(user_ids) == list(profiles_pdf.index.get_level_values("user_id"))
    assert distances == pytest.approx(
        compute_squared_distances_to_centroid(cluster_ids), abs=1e-7
    )
    assert distances.sum() <= compute_squared_distances_to_centroid("kind").sum() + 1e-6
    centroids = profiles_pdf.groupby(cluster_ids).mean().to_numpy()
    min_distances = (
        ((profiles_pdf.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert (
        np.mean(min_distances < distances - 1e-7) <= load_profiles.CONVERGENCE_THRESHOLD
    )


def test_clustering_works_without_usage_types(spark, data):
    deliver(data, USERS, [])
    deliver(
        data,
        READINGS,
        [
            make_consumption_record(user, user, amount=1 + user, hours=user % 3)
            for user in range(9)
        ],
    )
    clusters_df = load_profiles.load_profile_clusters(spark, str(data))
    members_df = clusters_df.groupBy("cluster_id").agg(
        F.sort_array(F.collect_list("user_id")), F.max("squared_distance")
    )
    assert collect_sorted_rows(members_df.drop("cluster_id")) == [
        ([0, 3, 6], 0),
        ([1, 4, 7], 0),
        ([2, 5, 8], 0),
    ]


def test_click_probabilities_match_newtons_method(spark, folder, root):
    pairs = collect_sorted_rows(
        query_tables(
            folder,
            "SELECT user_id, item_id, (click_cnt > 0) IS TRUE, 1, rec_score, ln(imp_cnt)"
            f" FROM ({WIDE_TABLE}) WHERE rec_score BETWEEN 0 AND 1 AND imp_cnt > 0",
        )
    )
    labels = np.array([pair[2] for pair in pairs])
    features = np.array([pair[3:] for pair in pairs])
    weights = np.zeros(3)
    l2_penalty = np.diag([0.0, 1.0, 1.0])
    for _ in range(30):
        expected = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * expected * (1 - expected)) @ features + l2_penalty
        weights -= np.linalg.solve(
            hessian, features.T @ (expected - labels) + l2_penalty @ weights
        )

    scored_rows = collect_sorted_rows(
        clicks.click_probability_model(spark, folder, root)
    )
    assert [row[:3] for row in scored_rows] == [pair[:3] for pair in pairs]
    assert [row[3] for row in scored_rows] == pytest.approx(expected, rel=1e-7)
    new_pair_df = create_df(spark, "rec_score double, imp_cnt int", [(0.5, 1)])
    (probability,) = new_pair_df.select(
        clicks.ClickModel.load(spark, root).probability()
    ).first()
    assert probability == pytest.approx(1 / (1 + np.exp(-weights[0] - weights[1] / 2)))


@pytest.mark.parametrize("clicked", [True, False])
def test_click_model_predicts_zero_or_one_for_single_class_data(spark, clicked):
    pairs_df = create_df(
        spark,
        "rec_score double, imp_cnt int, clicked boolean",
        [(0.1, 1, clicked), (0.9, 5, clicked)],
    )
    assert (
        collect_sorted_rows(
            pairs_df.select(clicks.ClickModel.fit(pairs_df).probability())
        )
        == [(float(clicked),)] * 2
    )


def test_usage_type_inference_beats_baseline(spark, caplog):
    data_dir = get_test_data_dir("sf0.01")
    with caplog.at_level("INFO", "freshet"):
        predictions_df = usage_types.usage_type_inference(spark, data_dir)
    (metrics,) = [
        record.args for record in caplog.records if "accuracy" in record.message
    ]
    is_correct = [
        label == predicted
        for _, label, predicted in collect_sorted_rows(predictions_df)
        if label
    ]
    assert np.mean(is_correct) == pytest.approx(metrics["accuracy"])
    assert metrics["accuracy"] > 0.97 > metrics["baseline_accuracy"] > 0.8


def test_usage_type_prediction_is_independent_of_own_label_and_partitioning(
    spark, odd_data
):
    readings_df = read_positive_readings(spark, odd_data)
    users_df = read_table(spark, odd_data, USERS)
    predicted_types = set()
    for num_partitions, label in enumerate(
        (None, RESIDENTIAL, COMMERCIAL, INDUSTRIAL), start=1
    ):
        usage_type = F.when(F.col("user_id") == 1, F.lit(label)).otherwise(
            F.col("usage_type")
        )
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            predictions_df = usage_types.predict_usage_types(
                readings_df, users_df.withColumn("usage_type", usage_type)
            )
            predicted_types.add(
                predictions_df.where("user_id = 1").first().predicted_type
            )
    assert len(predicted_types - {None}) == len(predicted_types) == 1


def test_sole_labelled_user_gets_no_prediction(spark, data):
    deliver(
        data,
        USERS,
        [
            {"user_id": 1, "usage_type": INDUSTRIAL},
            {"user_id": 2, "usage_type": " 商业"},
        ],
    )
    deliver(
        data,
        READINGS,
        [
            make_consumption_record(1, 1, amount=5),
            make_consumption_record(2, 2, amount=9),
            make_consumption_record(3, 3, amount=0),
        ],
    )
    predictions_df = usage_types.usage_type_inference(spark, str(data))
    assert collect_sorted_rows(predictions_df) == [
        (1, INDUSTRIAL, None),
        (2, None, INDUSTRIAL),
    ]


@pytest.mark.parametrize("day", [date(2024, 3, 3), date(2024, 2, 28)])
def test_forecast_beats_weekly_seasonal_naive_baseline(spark, day):
    data_dir = get_test_data_dir("sf0.01")
    hourly_rows = collect_sorted_rows(
        query_tables(
            data_dir,
            f"SELECT * FROM {compute_hourly_load(assign_dates(SNAPSHOT_DETAIL))}",
        )
    )
    loads = {
        (region, (day - stat_date).days, hour): load or 0
        for region, stat_date, hour, _, load, _ in hourly_rows
    }
    rows = collect_sorted_rows(forecast.region_load_forecast(spark, data_dir, day))
    assert len(rows) == 24 * len({region for region, _, _ in loads})
    assert [row[3] for row in rows] == [
        loads.get((region, 0, hour), 0) for region, _, hour, _, _ in rows
    ]
    error = sum(abs(predicted - float(actual)) for *_, actual, predicted in rows)
    baseline_error = sum(
        abs(loads.get((region, 7, hour), 0) - actual)
        for region, _, hour, actual, _ in rows
    )
    assert error < 0.9 * float(baseline_error)


@pytest.mark.parametrize(
    ("earlier_days", "expected"),
    [(range(-21, 0), 10.0), (range(-200, -57), 10.0), ((), 0.0)],
)
def test_forecast_uses_only_earlier_days(spark, data, earlier_days, expected):
    deliver(data, USERS, [])
    history = [
        make_consumption_record(day, 1, amount=10, days=day) for day in earlier_days
    ]
    deliver(
        data,
        READINGS,
        [
            *history,
            make_consumption_record(0, 1, amount=999),
            make_consumption_record(7, 1, amount=999, days=7),
        ],
    )
    rows = collect_sorted_rows(
        forecast.region_load_forecast(spark, str(data), at(0).date())
    )
    assert [row[3:] for row in rows] == [(999, expected)] + [(0, 0.0)] * 23


def test_feedback_scores_predict_held_out_pairs(spark):
    rng = random.Random(0)
    true_rates = {
        (f"u{user}", f"i{item}"): 0.05 + 0.6 * item / 30 + 0.3 * (user % 2)
        for user in range(100)
        for item in range(30)
    }
    observed_clicks = {
        pair: int(rng.random() < rate)
        for pair, rate in true_rates.items()
        if rng.random() < 0.7
    }
    pairs = [
        (*pair, 1 if pair in observed_clicks else None, observed_clicks.get(pair))
        for pair in true_rates
    ]
    scores_df = feedback.learn_scores(
        create_df(
            spark, "user_id string, item_id string, imp_cnt int, click_cnt int", pairs
        )
    )
    held_out_rows = collect_sorted_rows(
        scores_df.where("imp_cnt IS NULL").select("user_id", "item_id", "rec_score")
    )
    errors = [score - true_rates[user, item] for user, item, score in held_out_rows]
    assert len(held_out_rows) == len(true_rates) - len(observed_clicks)
    assert np.mean(np.square(errors)) < 0.25 * np.var(list(true_rates.values()))


def test_feedback_replaces_only_score_column(spark, folder):
    rescored_df = feedback.rec_scores_from_feedback(spark, folder)
    assert_matches_sql(
        rescored_df.drop("rec_score"),
        folder,
        f"SELECT * EXCLUDE (rec_score) FROM ({WIDE_TABLE})",
    )
    assert rescored_df.where("rec_score BETWEEN 0 AND 1").count() == rescored_df.count()
