"""Audit and drill-down queries over a warehouse's stored tables. Existing tables are never modified."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.times import DAY, FIVE_SECONDS, to_micros
from freshet.operators.constraints import conform_to_schema
from freshet.operators.groups import per_group
from freshet.operators.joins import lookup_join
from freshet.operators.probe import KeyProbe
from freshet.operators.wide import union_by_name
from freshet.plans import layers
from freshet.plans.layers import GROUP, READING_FACT_COLUMNS
from freshet.schemas import (
    DASHBOARD,
    DETAIL,
    RAW_READINGS,
    RAW_USERS,
    READINGS,
    REGION_STATS,
    USER_RANKING,
    USERS,
    TableSpec,
)
from freshet.sources.literals import literal_table
from freshet.storage.keyed import KeyedTable
from freshet.storage.workspace import materialize
from freshet.streaming.runner import AVAILABLE_NOW_TRIGGER
from freshet.streaming.warehouse import Warehouse

_MISMATCH_CONDITIONS = {
    "missing_rows": "stored IS NULL",
    "surplus_rows": "implied IS NULL",
    "stale_rows": "stored <> implied",
}


def audit_stored_layers(
    spark: SparkSession, data_dir: str, root: str, window: timedelta = FIVE_SECONDS
) -> DataFrame:
    """Reconcile each warehouse table under ``root`` with the rows expected from the snapshots and change logs.

    An out-of-date layer has ``missing_rows``, ``surplus_rows`` or ``stale_rows``. Audit timestamps are ignored.
    """
    warehouse = Warehouse.existing(spark, root)
    if not warehouse or warehouse.window != window:
        raise ValueError(f"there is no warehouse with windows of {window} in {root}")
    users = materialize(warehouse.current_rows(data_dir, USERS))
    # Compare readings in the shuffle that applies their change log, keeping only fact columns for downstream layers.
    readings = _join_stored_and_expected(
        warehouse.readings, warehouse.current_rows(data_dir, READINGS)
    )
    readings = materialize(
        _flag_mismatches(
            RAW_READINGS,
            readings,
            *READINGS.key,
            *map("implied.{}".format, READING_FACT_COLUMNS),
        )
    )
    detail = materialize(layers.detail(readings.filter("NOT surplus_rows"), users))
    windowed = layers.assign_windows(detail, window)

    def audit_ranking(df: DataFrame, stored: DataFrame, gathered: bool) -> DataFrame:
        return _compare_summary_rows(
            USER_RANKING, stored, layers.compute_user_ranking(df, window, gathered)
        )

    def audit_regions(
        df: DataFrame,
        stored_stats: DataFrame,
        stored_dashboard: DataFrame,
        gathered: bool,
    ) -> DataFrame:
        stats = layers.compute_region_stats(df, window)
        dashboard = layers.dashboard(
            stats, layers.compute_user_ranking(df, window, gathered), df, window
        )
        return union_by_name(
            *map(
                _compare_summary_rows,
                (REGION_STATS, DASHBOARD),
                (stored_stats, stored_dashboard),
                (stats, dashboard),
            )
        )

    comparisons = union_by_name(
        _flag_mismatches(RAW_USERS, _join_stored_and_expected(warehouse.users, users)),
        readings,
        _flag_mismatches(
            DETAIL, _join_stored_and_expected(warehouse.detail.table, detail)
        ),
        # A user's stored and expected ranks may be in different regions, but never in different windows.
        per_group(audit_ranking, ["stat_date"], windowed, warehouse.ranking.read()),
        per_group(
            audit_regions,
            GROUP,
            windowed,
            warehouse.stats.read(),
            warehouse.dashboard.read(),
        ),
        # Include empty tables in the report.
        literal_table(
            spark,
            {"table_name": "string"},
            [(table.name,) for table in warehouse.tables],
        ),
    )
    counts = comparisons.groupBy("table_name").agg(
        *[
            F.count_if(name).alias(name)
            for name in ("stored_rows", *_MISMATCH_CONDITIONS)
        ]
    )
    return counts.withColumn("is_current", F.greatest(*_MISMATCH_CONDITIONS) == 0)


def dashboard_drilldown(
    spark: SparkSession, data_dir: str, root: str | None = None, page_size: int = 10
) -> DataFrame:
    """Drill down from the latest stored dashboard rows through ranking and detail to their raw readings.

    If ``root`` has no warehouse, one with daily windows is built first. Its tables stay registered as SQL views.
    """
    warehouse = Warehouse.existing(spark, root)
    if not warehouse:
        warehouse = Warehouse(spark, root, DAY)
        warehouse.start(data_dir, [], AVAILABLE_NOW_TRIGGER).awaitTermination()
        warehouse.catch_up(warehouse.stages)
    warehouse.create_views()

    latest_rows = (
        warehouse.dashboard.read()
        .orderBy(F.desc("stat_date"), "region_id")
        .limit(page_size)
    )
    page = materialize(
        latest_rows.select(
            *GROUP, "total_consumption", F.col("region_name").alias("counted_name")
        )
    )
    group_probe = KeyProbe(page.select(GROUP), "stat_date")
    candidate_rows = group_probe.nearby(
        warehouse.detail.read(), "consumption_date", to_micros(warehouse.window)
    )
    windowed = layers.assign_windows(candidate_rows, warehouse.window)
    detail = materialize(lookup_join(windowed, page, GROUP, "consumption_id", "inner"))
    ranks = group_probe.matching(warehouse.ranking.read()).select(
        *GROUP, "user_id", "ranking"
    )
    remarks = warehouse.readings.lookup(
        warehouse.readings.probe(detail), columns=["remark"]
    )
    return (
        lookup_join(detail, ranks, [*GROUP, "user_id"], "consumption_id")
        .join(remarks, "consumption_id")
        .selectExpr(
            "stat_date",
            "region_id",
            "total_consumption",
            "ranking",
            "user_id",
            "user_name",
            "consumption_id",
            "consumption_amount",
            "remark",
            "region_name = counted_name AS in_totals",
        )
    )


def _join_stored_and_expected(table: KeyedTable, implied: DataFrame) -> DataFrame:
    """Full outer join the ``stored`` and expected (``implied``) values by key. A missing side is null."""
    stored_df, expected_df = _build_comparison_inputs(table.spec, table.read(), implied)
    return stored_df.join(expected_df, list(table.spec.key), "full")


def _compare_summary_rows(
    spec: TableSpec, stored: DataFrame, implied: DataFrame
) -> DataFrame:
    """Compare rows by aggregation, which unlike a join avoids a shuffle if they are partitioned by part of the key."""
    agg_exprs = [F.any_value(side, True).alias(side) for side in ("stored", "implied")]
    return _flag_mismatches(
        spec,
        union_by_name(*_build_comparison_inputs(spec, stored, implied))
        .groupBy(*spec.key)
        .agg(*agg_exprs),
    )


def _build_comparison_inputs(
    spec: TableSpec, stored: DataFrame, implied: DataFrame
) -> list[DataFrame]:
    values = F.struct(*[name for name in spec.value_columns if name != spec.audit])
    sides = {"stored": stored, "implied": conform_to_schema(implied, spec)}
    return [df.select(*spec.key, values.alias(side)) for side, df in sides.items()]


def _flag_mismatches(
    spec: TableSpec, paired_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return the table name, a boolean flag per audit count and ``passthrough_columns`` for each paired row."""
    mismatch_flags = [
        F.expr(condition).alias(name)
        for name, condition in _MISMATCH_CONDITIONS.items()
    ]
    is_stored = F.isnotnull("stored").alias("stored_rows")
    return paired_df.select(
        F.lit(spec.name).alias("table_name"),
        is_stored,
        *mismatch_flags,
        *passthrough_columns,
    )
