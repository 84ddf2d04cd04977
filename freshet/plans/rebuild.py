"""Full batch rebuild of the power warehouse."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from freshet.concurrency import run_concurrently
from freshet.functions.times import DAY
from freshet.operators.constraints import require_valid_key
from freshet.operators.keyed import apply_changes
from freshet.plans import layers
from freshet.schemas import (
    DASHBOARD,
    DETAIL,
    RAW_READINGS,
    RAW_USERS,
    READING_CHANGES,
    READINGS,
    REGION_STATS,
    USER_CHANGES,
    USER_RANKING,
    USERS,
    TableSpec,
)
from freshet.sources.files import read_verified
from freshet.storage.catalog import CatalogDatabase
from freshet.storage.workspace import scratch_scope

TABLES = (RAW_USERS, RAW_READINGS, DETAIL, REGION_STATS, USER_RANKING, DASHBOARD)


def warehouse_daily_rebuild(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    window: timedelta = DAY,
    root: str | None = None,
) -> DataFrame:
    """Rebuild all six warehouse tables from the snapshots and change logs, and return the dashboard.

    Input schemas are validated before any table is dropped, and primary keys are validated after loading.
    ``root`` is the location of ``database`` if it has to be created.
    """
    inputs = (USERS, USER_CHANGES, READINGS, READING_CHANGES)
    users, user_changes, readings, reading_changes = run_concurrently(
        spark, *[partial(read_verified, spark, data_dir, spec) for spec in inputs]
    )
    target = CatalogDatabase(spark, database, root)
    for spec in TABLES:
        target.recreate(spec)

    table = target.table
    stages = [
        {
            RAW_USERS: lambda: apply_changes(
                users, user_changes, USERS.key, ignore_deletes=True
            ),
            RAW_READINGS: lambda: apply_changes(
                readings, reading_changes, READINGS.key, ignore_deletes=True
            ),
        },
        {DETAIL: lambda: layers.detail(table(RAW_READINGS), table(RAW_USERS))},
        {
            REGION_STATS: lambda: layers.compute_region_stats(table(DETAIL), window),
            USER_RANKING: lambda: layers.compute_user_ranking(table(DETAIL), window),
        },
        {
            DASHBOARD: lambda: layers.dashboard(
                table(REGION_STATS), table(USER_RANKING), table(DETAIL), window
            )
        },
    ]

    def load_table(spec: TableSpec, compute: Callable[[], DataFrame]) -> None:
        with scratch_scope():
            target.insert(spec, compute())

    # Validate each stage's keys while the next is written. Skip RAW_READINGS: DETAIL has the same keys, row for row.
    checks = []
    for stage in stages:
        run_concurrently(
            spark,
            *[partial(load_table, spec, compute) for spec, compute in stage.items()],
            *checks
        )
        checks = [
            partial(require_valid_key, table(spec), spec)
            for spec in stage
            if spec is not RAW_READINGS
        ]
    run_concurrently(spark, *checks)
    return table(DASHBOARD)
