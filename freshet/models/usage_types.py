"""Usage type classification from the timing and amount of each user's consumption.

The model is naive Bayes: each type has a distribution over reading hours and a normal distribution
of the log amount. It stores only sums (sufficient statistics). Subtracting a user's contribution gives
the model trained without that user, so all leave-one-out predictions are computed in a single pass.
"""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from freshet.functions.predicates import present
from freshet.models.features import (
    HOURS,
    array_sum,
    collect_hourly_array,
    read_positive_readings,
)
from freshet.schemas import COMMERCIAL, INDUSTRIAL, RESIDENTIAL, USERS
from freshet.sources.files import read_table
from freshet.sources.literals import nested_literal
from freshet.storage.workspace import materialize

LOG = logging.getLogger(__name__)

HABIT_READINGS = 50.0
# Prior variance of the log amount within each usage type.
PRIOR_VARIANCE = 0.25
# Features are fixed-point integers so that their sums do not depend on summation order.
_FIXED_POINT_SCALE = 1000
_MODEL_SCHEMA = """array<struct<
    known_type: string, users: double, hours: array<double>, level: double, square: double, log_mean: double
>>"""


def usage_type_inference(
    spark: SparkSession, data_dir: str, habit_readings: float = HABIT_READINGS
) -> DataFrame:
    """Return each user's recorded and predicted usage type, and log the accuracy.

    Readings from the same user are correlated, so n readings have an effective sample size of
    ``n / (1 + n / habit_readings)``. This applies equally to all users and stops any one from dominating a type.
    """
    readings = read_positive_readings(spark, data_dir)
    users = read_table(spark, data_dir, USERS)
    predictions = materialize(predict_usage_types(readings, users, habit_readings))
    LOG.info(
        "usage type accuracy %(accuracy)s, baseline %(baseline_accuracy)s",
        accuracy(predictions).asDict(),
    )
    return predictions.drop("baseline_type")


def predict_usage_types(
    readings: DataFrame, users: DataFrame, habit_readings: float = HABIT_READINGS
) -> DataFrame:
    """Return ``known_type``, ``predicted_type`` and ``baseline_type`` (the type with the nearest log mean amount)."""
    features = materialize(_build_features(readings, users, habit_readings))
    model = nested_literal(_fit(features), _MODEL_SCHEMA)

    def argmax_type(score: Callable[[Column], Column]) -> Column:
        scored = F.transform(
            model,
            lambda sums: F.struct(
                score(sums).alias("score"), sums["known_type"].alias("type")
            ),
        )
        return F.array_max(
            F.filter(scored, lambda candidate: candidate["score"].isNotNull())
        )["type"]

    return features.select(
        "user_id",
        "known_type",
        argmax_type(_log_likelihood).alias("predicted_type"),
        argmax_type(lambda sums: -F.abs(F.col("log_mean") - sums["log_mean"])).alias(
            "baseline_type"
        ),
    )


def accuracy(predictions: DataFrame) -> Row:
    """Return the accuracy of the model and the baseline on labelled users."""
    return predictions.selectExpr(
        "avg(int(predicted_type = known_type)) AS accuracy",
        "avg(int(baseline_type = known_type)) AS baseline_accuracy",
    ).first()


def _build_features(
    readings: DataFrame, users: DataFrame, habit_readings: float
) -> DataFrame:
    hourly_stats = readings.groupBy("user_id", "hour").agg(
        F.count("*").alias("readings"),
        F.sum("amount").alias("amount"),
        F.sum(F.floor(F.ln("amount") * _FIXED_POINT_SCALE)).alias("logs"),
    )
    user_stats = hourly_stats.groupBy("user_id").agg(
        collect_hourly_array("readings").alias("hours"),
        (1 / (1 + F.sum("readings") / habit_readings)).alias("weight"),
        F.floor(F.sum("logs") / F.sum("readings")).alias("level"),
        F.ln(F.sum("amount").cast("double") / F.sum("readings")).alias("log_mean"),
    )
    usage_type = F.col("usage_type")
    return user_stats.join(users, "user_id", "left").select(
        "user_id",
        F.when(usage_type.isin(RESIDENTIAL, COMMERCIAL, INDUSTRIAL), usage_type).alias(
            "known_type"
        ),
        F.transform(
            "hours", lambda count: F.floor(count * F.col("weight") * _FIXED_POINT_SCALE)
        ).alias("hours"),
        "level",
        "log_mean",
    )


def _fit(features: DataFrame) -> list[dict]:
    """Compute sufficient statistics, returning one record per usage type that has labelled users (at most three)."""
    level = F.col("level").cast("decimal(10,0)")
    type_aggs = {
        "users": F.count("*"),
        "level": F.sum(level),
        "square": F.sum(level * level),
        "log_mean": F.avg("log_mean"),
    }
    hourly_stats = (
        features.filter(present("known_type"))
        .select("*", F.posexplode("hours").alias("hour", "weight"))
        .groupBy("known_type", "hour")
        .agg(
            F.sum("weight").alias("weight"),
            *[expr.alias(name) for name, expr in type_aggs.items()]
        )
    )
    sums = hourly_stats.groupBy("known_type").agg(
        collect_hourly_array("weight").alias("hours"),
        *[F.max(name).cast("double").alias(name) for name in type_aggs]
    )
    return [row.asDict() for row in sums.collect()]


def _log_likelihood(sums: Column) -> Column:
    """Return the user's leave-one-out joint log-likelihood for one type, or null if no other user has that type."""
    in_class = F.equal_null(sums["known_type"], "known_type").cast("int")
    num_users = F.when(sums["users"] > in_class, sums["users"] - in_class)

    # Laplace smoothing: add one reading per hour so that unseen hours have non-zero probability.
    weights = F.zip_with(
        sums["hours"],
        "hours",
        lambda total, count: total - in_class * count + _FIXED_POINT_SCALE,
    )
    total_weight = (
        array_sum(sums["hours"])
        - in_class * array_sum("hours")
        + HOURS * _FIXED_POINT_SCALE
    )
    weighted_logs = array_sum(
        F.zip_with("hours", weights, lambda count, weight: count * F.ln(weight))
    )
    hour_log_likelihood = (
        weighted_logs - array_sum("hours") * F.ln(total_weight)
    ) / _FIXED_POINT_SCALE

    level = F.col("level")
    mean = (sums["level"] - in_class * level) / num_users
    squared_deviations = (
        sums["square"] - in_class * level * level - num_users * mean * mean
    )
    variance = (squared_deviations + PRIOR_VARIANCE * _FIXED_POINT_SCALE**2) / (
        num_users + 1
    )
    amount_log_likelihood = -(F.ln(variance) + F.pow(level - mean, 2) / variance) / 2
    return F.ln(num_users) + hour_log_likelihood + amount_log_likelihood
