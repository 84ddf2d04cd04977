"""Data quality audits: input constraint checks and source-to-warehouse reconciliation."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.measures import total
from freshet.functions.predicates import DELETE, INSERT, is_true, op_is, present
from freshet.functions.times import FIVE_SECONDS, utc_date, window_start
from freshet.operators.constraints import (
    find_primary_key_violations,
    find_foreign_key_violations,
)
from freshet.operators.joins import lookup_join
from freshet.operators.keyed import filter_effective_changes
from freshet.operators.ordered import previous_row, scan_in_order
from freshet.operators.wide import union_by_name
from freshet.plans import layers
from freshet.plans.layers import GROUP
from freshet.plans.summaries import read_enriched_raw_rows
from freshet.schemas import (
    CLICKS,
    DASHBOARD,
    DETAIL,
    IMPRESSIONS,
    USER_ITEM_KEY,
    RAW_READINGS,
    RAW_USERS,
    READINGS,
    REGION_STATS,
    SCORES,
    TOTAL_TYPE,
    USER_RANKING,
    USERS,
    TableSpec,
    build_change_log_spec,
)
from freshet.sources.files import read_table, read_source_rows
from freshet.storage.workspace import materialize_if_large
from freshet.streaming.warehouse import Warehouse


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate keys, missing parents and null keys that plain inserts of the logged rows would hit."""
    users = _read_candidate_inserts(spark, data_dir, USERS, "user_id")
    readings = _read_candidate_inserts(
        spark, data_dir, READINGS, "consumption_id", "user_id"
    )
    checks = [
        (USERS, "duplicate_key", find_primary_key_violations(users, USERS.key)),
        (
            READINGS,
            "duplicate_key",
            find_primary_key_violations(readings, READINGS.key),
        ),
        (
            READINGS,
            "missing_parent",
            find_foreign_key_violations(readings, users, USERS.key),
        ),
    ]
    for log_spec in (SCORES, IMPRESSIONS, CLICKS):
        null_key_rows = (
            read_table(spark, data_dir, log_spec)
            .filter(~present(*USER_ITEM_KEY))
            .select("seq")
            .distinct()
        )
        checks.append(
            (
                log_spec,
                "null_key",
                null_key_rows.withColumn("row_count", F.lit(1).cast("bigint")),
            )
        )
    return union_by_name(
        *[
            violations.select(F.lit(spec.name), F.lit(rule), "*").toDF(
                "table_name", "rule", "key_value", "row_count"
            )
            for spec, rule, violations in checks
        ]
    )


def ignored_delete_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day, how much the raw readings table overstates its source by ignoring deletes."""
    readings = _read_raw_with_stale_flag(
        spark,
        data_dir,
        READINGS,
        "consumption_date",
        "consumption_amount",
        "consumption_cost",
    )
    is_stale = F.col("stale")

    def sum_stale(measure: str) -> Column:
        return F.coalesce(F.sum(F.when(is_stale, F.col(measure))), F.lit(0)).cast(
            TOTAL_TYPE
        )

    return readings.groupBy(utc_date("consumption_date").alias("stat_date")).agg(
        F.count("*").alias("raw_count"),
        F.count_if(~is_stale).alias("source_count"),
        F.count_if(is_stale).alias("stale_count"),
        sum_stale("consumption_amount").alias("stale_consumption"),
        sum_stale("consumption_cost").alias("stale_cost"),
    )


def layer_counts(
    spark: SparkSession,
    data_dir: str,
    window: timedelta = FIVE_SECONDS,
    root: str | None = None,
) -> DataFrame:
    """Return the expected row counts of the two source tables and the six warehouse tables.

    If a warehouse ``root`` is given, return its actual row counts instead, which reveals any lagging layer.
    """
    if root:
        if not (warehouse := Warehouse.existing(spark, root)):
            raise ValueError(f"there is no warehouse in {root}")
        tables = {
            spec.name: read_source_rows(spark, data_dir, spec, [])
            for spec in (USERS, READINGS)
        }
        tables |= {table.name: table.read() for table in warehouse.tables}
        row_counts = (
            df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
            for name, df in tables.items()
        )
        return union_by_name(*row_counts)
    users = _read_raw_with_stale_flag(spark, data_dir, USERS, "region_id")
    readings = _read_raw_with_stale_flag(
        spark, data_dir, READINGS, "user_id", "consumption_date"
    )
    total_count = F.count("*")
    live_count = F.count_if(~F.col("stale"))
    group_counts = (
        layers.enrich_readings(readings, users, "region_id")
        .groupBy(
            "region_id", window_start("consumption_date", window).alias("stat_date")
        )
        .agg(
            total_count.alias("readings"),
            live_count.alias("live"),
            F.count_distinct("user_id").alias("users"),
        )
    )
    user_counts = users.agg(
        live_count.alias(USERS.name), total_count.alias(RAW_USERS.name)
    )
    reading_counts = group_counts.agg(
        F.sum("live").alias(READINGS.name),
        F.sum("readings").alias(RAW_READINGS.name),
        F.sum("readings").alias(DETAIL.name),
        F.count("stat_date").alias(REGION_STATS.name),
        F.sum(F.when(present("stat_date"), F.col("users"))).alias(USER_RANKING.name),
        F.count("stat_date").alias(DASHBOARD.name),
    )
    unpivoted = [
        counts.unpivot([], None, "table_name", "row_count")
        for counts in (user_counts, reading_counts)
    ]
    return union_by_name(*unpivoted).fillna({"row_count": 0})


def meter_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose meter values are inconsistent with the user's previous reading or the amount consumed."""
    readings = read_table(spark, data_dir, READINGS).drop("consumption_cost", "remark")
    with_previous = scan_in_order(
        readings.filter(present("user_id", "consumption_date")),
        ["user_id"],
        ["consumption_date", "consumption_id"],
        previous=previous_row("consumption_id", "meter_reading_after"),
    )
    meter_before = F.col("meter_reading_before")
    meter_after = F.col("meter_reading_after")
    gaps = with_previous.select(
        "consumption_id",
        "user_id",
        F.col("previous.consumption_id").alias("previous_id"),
        (meter_before - F.col("previous.meter_reading_after"))
        .cast("decimal(12,2)")
        .alias("meter_gap"),
        (meter_after - meter_before - F.col("consumption_amount"))
        .cast("decimal(12,2)")
        .alias("amount_gap"),
    )
    return gaps.filter("meter_gap <> 0 OR amount_gap <> 0")


def region_name_collisions(
    spark: SparkSession, data_dir: str, window: timedelta = FIVE_SECONDS
) -> DataFrame:
    """Find groups dropped by the statistics layer, which keeps only the maximum name per region ID and window."""
    fact_columns = ["user_id", "consumption_date", "consumption_amount"]
    readings = read_enriched_raw_rows(
        spark, data_dir, fact_columns, "region_id", "region_name"
    )
    groups = materialize_if_large(
        layers.assign_windows(readings, window)
        .groupBy(*GROUP, "region_name")
        .agg(
            F.count("*").alias("reading_count"),
            total("consumption_amount").alias("lost_consumption"),
        )
    )
    retained_names = groups.groupBy(*GROUP).agg(
        F.max("region_name").alias("kept_name"), F.count("*").alias("names")
    )
    collisions = lookup_join(
        groups,
        retained_names.filter("names > 1"),
        GROUP,
        spread_by="region_name",
        how="inner",
    )
    return collisions.filter("region_name <> kept_name").select(
        *GROUP, "region_name", "kept_name", "reading_count", "lost_consumption"
    )


def _read_candidate_inserts(
    spark: SparkSession, data_dir: str, spec: TableSpec, *columns: str
) -> DataFrame:
    inserts = (
        read_table(spark, data_dir, build_change_log_spec(spec))
        .filter(op_is(INSERT))
        .select("lsn", *columns)
    )
    return (
        read_table(spark, data_dir, spec)
        .select(*columns)
        .unionByName(inserts.distinct().drop("lsn"))
    )


def _read_raw_with_stale_flag(
    spark: SparkSession, data_dir: str, spec: TableSpec, *columns: str
) -> DataFrame:
    """Return the raw layer's key and ``columns``, with a ``stale`` flag for rows deleted at the source."""
    upsert_lsn = F.when(~op_is(DELETE), F.col("lsn"))
    latest_changes = (
        filter_effective_changes(
            read_table(spark, data_dir, build_change_log_spec(spec))
        )
        .groupBy(*spec.key)
        .agg(
            F.max_by(F.struct(*columns), upsert_lsn).alias("written"),
            F.max_by("op", "lsn").alias("op"),
        )
    )
    snapshot = read_table(spark, data_dir, spec).select(
        *spec.key, F.struct(*columns).alias("original")
    )
    merged = snapshot.join(latest_changes, list(spec.key), "full").withColumn(
        "row", F.coalesce("written", "original")
    )
    return merged.filter(present("row")).select(
        *spec.key, "row.*", is_true(op_is(DELETE)).alias("stale")
    )
