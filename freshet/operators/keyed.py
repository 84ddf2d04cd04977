"""Insert, upsert, update and delete on tables with a primary key.

DataFrames are unordered, so order-dependent operations take an ordering column from the
caller. Rows with the same key and ordering value must be exact duplicates.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.functions.predicates import DELETE, INSERT, UPDATE, is_true, op_is
from freshet.functions.reuse import named
from freshet.operators.ordered import row_number, scan_in_order


def latest_per_key(df: DataFrame, key: Sequence[str], order: Column | str) -> DataFrame:
    """Return the full row with the highest ``order`` value for each key.

    Uses an aggregate instead of a window, so a hot key is reduced to one row per task before the shuffle.
    """
    return _one_per_key(df, key, lambda values: F.max_by(values, order))


def first_per_key(df: DataFrame, key: Sequence[str], order: Column | str) -> DataFrame:
    """Return the full row with the lowest ``order`` value for each key."""
    return _one_per_key(df, key, lambda values: F.min_by(values, order))


def filter_effective_changes(
    change_log: DataFrame, ignore_deletes: bool = False
) -> DataFrame:
    """Filter a change log to inserts, updates and, unless ``ignore_deletes`` is set, deletes."""
    return change_log.filter(
        op_is(INSERT, UPDATE) if ignore_deletes else op_is(INSERT, UPDATE, DELETE)
    )


def apply_changes(
    base: DataFrame,
    change_log: DataFrame,
    key: Sequence[str],
    order: str = "lsn",
    ignore_deletes: bool = False,
) -> DataFrame:
    """Apply a change log with an ``op`` column to ``base``, using the latest change for each key.

    Inserts and updates are both full-row upserts. With ``ignore_deletes``, a deleted row keeps its last
    written values. Only the log is aggregated; ``base`` just goes through an anti-join on a unique key.
    """
    changes = filter_effective_changes(change_log, ignore_deletes).select(
        order, "op", *base.columns
    )
    upserts = (
        latest_per_key(changes, key, order).filter(~op_is(DELETE)).select(base.columns)
    )
    unchanged = base.join(changes.select(*key).distinct(), list(key), "left_anti")
    return upserts.unionByName(unchanged)


def partial_upsert(
    base: DataFrame,
    patches: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    order: str,
) -> DataFrame:
    """Overwrite only ``columns`` with the values from each key's latest patch, including nulls.

    Keys missing from ``base`` are inserted with nulls in the remaining columns.
    """
    invalid_columns = set(columns) - (set(base.columns) - set(key))
    if invalid_columns:
        raise ValueError(
            f"only value columns can be patched, not {sorted(invalid_columns)}"
        )
    latest_patches = patches.groupBy(*key).agg(
        F.max_by(F.struct(*columns), order).alias("_patch")
    )
    patch = F.col("_patch")
    patched_columns = {
        name: F.when(patch.isNull(), F.col(name)).otherwise(patch[name])
        for name in columns
    }
    return (
        base.join(latest_patches, list(key), "full")
        .withColumns(patched_columns)
        .select(base.columns)
    )


def insert_if_absent(
    base: DataFrame, incoming: DataFrame, key: Sequence[str], order: str
) -> DataFrame:
    """Insert the earliest row for each new key, leaving existing rows unchanged. ``inserted`` flags new rows."""
    deduplicated = first_per_key(
        incoming.select(order, *base.columns), key, order
    ).drop(order)
    inserts = deduplicated.join(base.select(*key), list(key), "left_anti")
    return base.withColumn("inserted", F.lit(False)).unionByName(
        inserts.withColumn("inserted", F.lit(True))
    )


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply ``UPDATE ... SET ... WHERE``. Expressions read pre-update values, and ``updated`` flags matched rows."""
    is_match = is_true(condition)
    updated_columns = {
        name: F.when(is_match, value.cast(df.schema[name].dataType)).otherwise(
            F.col(name)
        )
        for name, value in assignments.items()
    }
    return df.withColumns({**updated_columns, "updated": is_match})


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Apply ``DELETE ... WHERE``, keeping the rows where the condition is false or null."""
    return df.filter(~is_true(condition))


def with_serial_ids(
    df: DataFrame, existing: DataFrame, id_column: str, order: str
) -> DataFrame:
    """Assign consecutive IDs by ``order``, starting after the highest ID in ``existing``, or at 1 if it has none."""
    max_id = existing.agg(F.coalesce(F.max(id_column), F.lit(0))).scalar()
    numbered = scan_in_order(df, [], [order], **{id_column: row_number()})
    return numbered.withColumn(id_column, F.col(id_column) + max_id)


def deduplicate_deliveries(
    batch: DataFrame, processed: DataFrame, position: str
) -> DataFrame:
    """Deduplicate a batch from an at-least-once log and drop rows whose ``position`` is already in ``processed``.

    Only positions within the batch's range are read, so older files are skipped using Parquet statistics.
    """
    min_position, max_position = batch.agg(F.min(position), F.max(position)).first()
    processed_in_range = processed.select(position).filter(
        F.col(position).between(min_position, max_position)
    )
    return batch.distinct().join(processed_in_range, position, "left_anti")


def _one_per_key(
    df: DataFrame, key: Sequence[str], aggregate: Callable[[Column], Column]
) -> DataFrame:
    values = F.struct(*[named(name) for name in df.columns if name not in key])
    select_exprs = [
        f"`{name}`" if name in key else f"_row.`{name}`" for name in df.columns
    ]
    return (
        df.groupBy(*map(named, key))
        .agg(aggregate(values).alias("_row"))
        .selectExpr(*select_exprs)
    )
