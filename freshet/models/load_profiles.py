"""Clustering of users by daily load profile, for demand response."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.models.features import (
    HOURS,
    array_sum,
    collect_hourly_array,
    read_positive_readings,
)
from freshet.schemas import COMMERCIAL, INDUSTRIAL, USERS
from freshet.sources.files import read_table
from freshet.sources.literals import nested_literal
from freshet.storage.workspace import materialize

NUM_CLUSTERS = 3
# Clustering has converged when at most this fraction of users would be reassigned.
CONVERGENCE_THRESHOLD = 0.005
# Shares are summed as fixed-point integers so that the centres do not depend on summation order.
_FIXED_POINT_SCALE = 10**9

Centres = dict[int, list[float]]


def load_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means on hourly consumption shares, and return each user's cluster and squared distance to its centre.

    Clusters are initialised from the recorded usage type, and no iteration can increase the cost. MLlib's k-means
    does not support this initialisation, and its random initialisation depends on how the input is partitioned.
    """
    hourly = (
        read_positive_readings(spark, data_dir)
        .groupBy("user_id", "hour")
        .agg(F.sum("amount").alias("amount"))
    )
    amounts = hourly.groupBy("user_id").agg(
        collect_hourly_array("amount").alias("amounts"), F.sum("amount").alias("total")
    )
    usage_type = F.col("usage_type")
    profiles = amounts.join(
        read_table(spark, data_dir, USERS), "user_id", "left"
    ).select(
        "user_id",
        F.transform(
            "amounts",
            lambda amount: amount.cast("double") / F.col("total").cast("double"),
        ).alias("shares"),
        F.when(usage_type == INDUSTRIAL, 2)
        .when(usage_type == COMMERCIAL, 1)
        .otherwise(0)
        .alias("first_cluster"),
    )
    return cluster_profiles(materialize(profiles))


def cluster_profiles(profiles: DataFrame) -> DataFrame:
    """Run Lloyd's algorithm on ``shares``, initialised from ``first_cluster``, with one aggregation per iteration."""
    cluster = F.col("first_cluster")
    centres, _ = _compute_centres(profiles, cluster, cluster)
    if not centres:
        return profiles.select(
            "user_id", cluster.alias("cluster_id"), F.lit(0.0).alias("squared_distance")
        )

    for empty_cluster_id in sorted(set(range(NUM_CLUSTERS)) - set(centres)):
        outlier = profiles.orderBy(
            _nearest_centre(centres)["distance"].desc(), "user_id"
        ).first()
        cluster = _nearest_centre({**centres, empty_cluster_id: outlier.shares})[
            "cluster"
        ]
        centres, _ = _compute_centres(profiles, cluster, cluster)

    seen_centres: list[Centres] = []
    while centres not in seen_centres:
        seen_centres.append(centres)
        next_cluster = _nearest_centre(centres)["cluster"]
        next_centres, reassigned_fraction = _compute_centres(
            profiles, next_cluster, cluster
        )
        if reassigned_fraction <= CONVERGENCE_THRESHOLD:
            break
        cluster, centres = next_cluster, next_centres
    else:
        raise RuntimeError(
            f"the clusters go round in a circle after {len(seen_centres)} passes"
        )

    distances = [
        F.when(F.col("cluster_id") == k, _squared_distance_to(centre))
        for k, centre in centres.items()
    ]
    return profiles.withColumn("cluster_id", cluster).select(
        "user_id", "cluster_id", F.coalesce(*distances).alias("squared_distance")
    )


def _compute_centres(
    profiles: DataFrame, cluster: Column, previous_cluster: Column
) -> tuple[Centres, float]:
    """Return each non-empty cluster's mean profile and the fraction of users reassigned from ``previous_cluster``."""
    stats = (
        profiles.select(
            cluster.alias("cluster"), previous_cluster.alias("previous"), "shares"
        )
        .select("cluster", "previous", F.posexplode("shares").alias("hour", "share"))
        .groupBy("cluster", "hour")
        .agg(
            F.sum(
                F.rint(F.col("share") * _FIXED_POINT_SCALE)
                .cast("int")
                .cast("decimal(10,0)")
            ).alias("units"),
            F.count("*").alias("users"),
            F.count_if(F.col("cluster") != F.col("previous")).alias("moving"),
        )
        .collect()
    )
    centres: Centres = {
        cluster_id: [0.0] * HOURS
        for cluster_id in sorted({row.cluster for row in stats})
    }
    for row in stats:
        centres[row.cluster][row.hour] = int(row.units) / (
            row.users * _FIXED_POINT_SCALE
        )
    return centres, sum(row.moving for row in stats) / max(
        sum(row.users for row in stats), 1
    )


def _nearest_centre(centres: Centres) -> Column:
    candidates = [
        F.struct(
            _squared_distance_to(centre).alias("distance"),
            F.lit(cluster_id).alias("cluster"),
        )
        for cluster_id, centre in centres.items()
    ]
    return F.array_min(F.array(*candidates))


def _squared_distance_to(centre: list[float]) -> Column:
    centre_col = nested_literal(centre, "array<double>")
    return array_sum(F.zip_with("shares", centre_col, lambda x, y: (x - y) * (x - y)))
