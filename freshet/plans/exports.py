"""Summary tables exported as files for downstream systems."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.times import FIVE_SECONDS, day_literal, is_on_dates
from freshet.operators.keyed import apply_changes, filter_effective_changes
from freshet.operators.ordered import row_number, scan_in_order
from freshet.plans import layers
from freshet.plans.layers import GROUP
from freshet.plans.summaries import read_enriched_snapshot
from freshet.schemas import READING_CHANGES, READINGS, TOTAL_TYPE, USERS, TableSpec
from freshet.sources.files import read_table
from freshet.storage.dated import DatePartitionedTable
from freshet.storage.versioned import VersionedTable
from freshet.storage.workspace import resolve_job_root, materialize, scratch_scope

_TOTAL_COLUMN_TYPES = {"total_consumption": TOTAL_TYPE, "total_cost": TOTAL_TYPE}
DAILY_SUMMARY = TableSpec(
    "daily_summary",
    {
        "region_id": "int",
        "stat_date": "date",
        "reading_count": "bigint",
        **_TOTAL_COLUMN_TYPES,
    },
    tuple(GROUP),
)
STATS_EXPORT = TableSpec(
    "stats_export",
    {
        "row_position": "bigint",
        "stat_date": "timestamp",
        "region_id": "int",
        **_TOTAL_COLUMN_TYPES,
    },
    ("stat_date", "region_id"),
)


def daily_stats_backfill(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill the daily summary with late and corrected readings, overwriting only the affected date partitions.

    If ``root`` has no summary yet, it is first built from the snapshot. ``rewritten`` flags the rows in
    partitions affected by the change log.
    """
    users = read_table(spark, data_dir, USERS)
    snapshot = read_table(spark, data_dir, READINGS).select(
        "consumption_id", *layers.READING_FACT_COLUMNS
    )
    change_log = read_table(spark, data_dir, READING_CHANGES)
    summary_table = DatePartitionedTable(
        spark, resolve_job_root(spark, root, "backfill"), DAILY_SUMMARY, "stat_date"
    )

    def compute_daily_stats(dated_readings: DataFrame) -> DataFrame:
        grouped = layers.enrich_readings(dated_readings, users, "region_id").groupBy(
            *GROUP
        )
        return grouped.agg(
            F.count("*").alias("reading_count"), *layers.sum_consumption_and_cost()
        )

    if not summary_table.exists():
        summary_table.replace_dates(compute_daily_stats(layers.assign_dates(snapshot)))

    affected_dates = get_affected_dates(snapshot, change_log)
    # Also recompute the previous backfill's dates, since a reading may have moved to another date since then.
    stale_dates = sorted(
        {
            *affected_dates,
            *map(date.fromisoformat, summary_table.notes().get("touched", [])),
        }
    )
    current_readings = apply_changes(
        snapshot, change_log, READINGS.key, ignore_deletes=True
    )
    daily_stats = compute_daily_stats(
        layers.assign_dates(
            current_readings.filter(is_on_dates("consumption_date", stale_dates))
        )
    )
    summary_table.replace_dates(
        daily_stats,
        cleared=stale_dates,
        touched=[day.isoformat() for day in affected_dates],
    )
    return summary_table.read().withColumn("rewritten", _stat_date_in(affected_dates))


def get_affected_dates(snapshot: DataFrame, change_log: DataFrame) -> list[date]:
    """Return the old and new dates of upserted readings. Distinct dates are few enough to collect to the driver."""
    latest_upserts = (
        filter_effective_changes(change_log, ignore_deletes=True)
        .groupBy("consumption_id")
        .agg(F.max_by("consumption_date", "lsn").alias("consumption_date"))
    )
    superseded = snapshot.select(latest_upserts.columns).join(
        latest_upserts, "consumption_id", "left_semi"
    )
    dates = (
        layers.assign_dates(latest_upserts.unionByName(superseded))
        .select("stat_date")
        .distinct()
    )
    return sorted(row.stat_date for row in dates.collect())


def sorted_stats_export(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    window: timedelta = FIVE_SECONDS,
) -> DataFrame:
    """Export regional window totals, globally sorted by time and region when read in file name order.

    Each export atomically replaces the previous one; ``VersionedTable.data_paths`` gives its directory.
    """
    export_table = VersionedTable(
        spark, resolve_job_root(spark, root, "export"), STATS_EXPORT
    )
    readings = layers.assign_windows(
        read_enriched_snapshot(spark, data_dir, "region_id"), window
    )
    with scratch_scope():
        totals = materialize(
            readings.groupBy(*GROUP).agg(*layers.sum_consumption_and_cost())
        )
        numbered = scan_in_order(
            totals, [], STATS_EXPORT.key, row_position=row_number()
        )
        export_table.replace(numbered.orderBy("row_position"))
    return export_table.read()


def _stat_date_in(dates: list[date]) -> Column:
    return F.col("stat_date").isin(*map(day_literal, dates))
