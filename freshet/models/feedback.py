"""Recommendation scores learned from impressions and clicks.

A score estimates the probability that a shown user-item pair is clicked: the global click rate plus
an item bias and a user bias. Each bias is shrunk towards 0 according to how much of the variance
between items, or between users, is sampling noise. Training uses only grouped sums, so popular items
cost no more than others.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.predicates import is_true, present
from freshet.operators.joins import lookup_join
from freshet.plans.recommendations import WideTable, read_partial_updates
from freshet.storage.workspace import (
    resolve_job_root,
    materialize_if_large,
    scratch_scope,
)


def rec_scores_from_feedback(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update the wide table under ``root`` with scores learned from feedback, and return the table.

    If the table does not exist, it is first backfilled from the logs. Its streaming query must be paused during
    the update and can resume afterwards.
    """
    table = WideTable(spark, resolve_job_root(spark, root, "rescored"))
    if table.version < 0:
        table.merge_in(read_partial_updates(spark, data_dir))
    with scratch_scope():
        table.rescore(learn_scores)
    return table.read()


def learn_scores(pairs: DataFrame) -> DataFrame:
    """Return ``pairs`` with a new ``rec_score`` in [0, 1]. Pairs never shown are scored but excluded from training."""
    clicked = is_true(F.col("click_cnt") > 0)
    scored = pairs.withColumn(
        "_outcome", F.when(clicked | (F.col("imp_cnt") > 0), clicked.cast("double"))
    )
    global_click_rate = scored.agg(F.avg("_outcome")).first()[0] or 0.0
    scored = scored.withColumn("rec_score", F.lit(global_click_rate))
    for join_key, other_key in (("item_id", "user_id"), ("user_id", "item_id")):
        with_bias = lookup_join(
            scored, _estimate_biases(scored, join_key), [join_key], spread_by=other_key
        )
        scored = with_bias.withColumn(
            "rec_score", F.expr("rec_score + coalesce(effect, 0)")
        ).drop("effect")
    return scored.withColumn(
        "rec_score", F.expr("round(least(greatest(rec_score, 0), 1), 6)")
    ).drop("_outcome")


def _estimate_biases(scored: DataFrame, group_key: str) -> DataFrame:
    """Return the mean residual of the current scores per ``group_key``, shrunk towards 0."""
    residual = F.col("_outcome") - F.col("rec_score")
    group_stats = materialize_if_large(
        scored.filter(present("_outcome"))
        .groupBy(group_key)
        .agg(
            F.count("*").alias("pairs"),
            F.sum(residual).alias("error"),
            F.sum(residual * residual).alias("squares"),
        )
    )
    # Estimate the variance of the true biases as the mean product of two distinct residuals in the same group.
    total_variance, bias_variance = group_stats.selectExpr(
        "coalesce(try_divide(sum(squares), sum(pairs)), 0)",
        "coalesce(try_divide(sum((error * error - squares) / pairs), sum(pairs - 1)), 0)",
    ).first()
    if bias_variance <= 0:
        return group_stats.select(group_key, F.lit(0.0).alias("effect"))
    pseudo_count = max(total_variance / bias_variance - 1, 1)
    return group_stats.select(
        group_key, (F.col("error") / (F.col("pairs") + pseudo_count)).alias("effect")
    )
