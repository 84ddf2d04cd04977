"""User dimension history, and the readings restated by joining on current user attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.predicates import DELETE, op_is, present
from freshet.operators.joins import lookup_join
from freshet.operators.keyed import filter_effective_changes
from freshet.operators.ordered import (
    next_row,
    previous_row,
    running_max,
    running_sum,
    scan_in_order,
)
from freshet.operators.wide import union_by_name
from freshet.plans.layers import USER_DEFAULTS
from freshet.schemas import READINGS, USER_CHANGES, USERS
from freshet.sources.files import read_raw_rows, read_table
from freshet.storage.workspace import materialize_if_large

TRACKED_COLUMNS = ("user_name", "usage_type", "region_id")


def user_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each user's name, usage type and region.

    ``valid_from`` is null for the snapshot version, and ``valid_to`` is null for the current version.
    """
    # A null state marks a deleted user. Snapshot rows have a null lsn, so they sort first.
    state = F.struct(*TRACKED_COLUMNS)
    change_log = filter_effective_changes(read_table(spark, data_dir, USER_CHANGES))
    states = union_by_name(
        change_log.select(
            "user_id",
            "lsn",
            "commit_time",
            F.when(~op_is(DELETE), state).alias("state"),
        ).distinct(),
        read_table(spark, data_dir, USERS).select("user_id", state.alias("state")),
    )
    with_previous = scan_in_order(
        materialize_if_large(states),
        ["user_id"],
        ["lsn"],
        previous=previous_row("state"),
    )
    transitions = with_previous.filter(~F.equal_null("state", "previous.state")).drop(
        "previous"
    )
    versions = scan_in_order(
        materialize_if_large(transitions),
        ["user_id"],
        ["lsn"],
        version_no=running_sum(F.isnotnull("state").cast("int")),
        closing=next_row("commit_time"),
    )
    return versions.filter(present("state")).select(
        "user_id",
        F.col("version_no").cast("int"),
        "state.*",
        F.col("commit_time").alias("valid_from"),
        F.col("closing.commit_time").alias("valid_to"),
    )


def readings_region_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose region in the warehouse differs from the user's region at event time.

    This is an as-of join. To avoid joining every reading to every change for its user, it unions both
    into one timeline per user and forward-fills the latest change.
    """
    default_region_id = USER_DEFAULTS["region_id"]
    upserts = filter_effective_changes(
        read_table(spark, data_dir, USER_CHANGES), ignore_deletes=True
    )
    region_updates = upserts.select(
        "user_id", "lsn", "commit_time", "region_id"
    ).fillna({"region_id": default_region_id})
    changed_users = materialize_if_large(
        _find_users_with_region_changes(
            region_updates, read_table(spark, data_dir, USERS)
        )
    )

    readings = read_raw_rows(
        spark, data_dir, READINGS, ["user_id", "consumption_date", "consumption_amount"]
    )
    events = union_by_name(
        readings.filter(present("consumption_date")).withColumnsRenamed(
            {"consumption_id": "id", "consumption_date": "time"}
        ),
        region_updates.distinct().selectExpr(
            "user_id",
            "lsn AS id",
            "commit_time AS time",
            "struct(lsn, region_id) AS move",
        ),
    )
    timeline = materialize_if_large(
        lookup_join(events, changed_users, ["user_id"], spread_by="id", how="inner")
    )
    is_reading = F.isnull("move")
    forward_filled = scan_in_order(
        timeline,
        ["user_id"],
        ["time", is_reading, "id"],
        last_move=running_max(F.col("move")),
    )
    with_regions = forward_filled.filter(is_reading).select(
        F.col("id").alias("consumption_id"),
        "user_id",
        F.col("time").alias("consumption_date"),
        "consumption_amount",
        F.coalesce("last_move.region_id", "first_region").alias("region_then"),
        "region_now",
    )
    return with_regions.filter("region_then <> region_now")


def _find_users_with_region_changes(
    region_updates: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Return ``first_region`` and ``region_now`` for users who have been in more than one region."""
    latest_regions = region_updates.groupBy("user_id").agg(
        F.max_by("region_id", "lsn").alias("region_now"),
        (F.min("region_id") < F.max("region_id")).alias("varies"),
    )
    first_region = F.coalesce("region_id", F.lit(USER_DEFAULTS["region_id"])).alias(
        "first_region"
    )
    users = latest_regions.join(snapshot, "user_id", "left").select(
        "user_id", first_region, "region_now", "varies"
    )
    return users.filter("varies OR first_region <> region_now").drop("varies")
