"""Relational constraints enforced on whole DataFrames: column types, primary keys and foreign keys."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.functions.predicates import present
from freshet.operators.joins import lookup_join, restrict
from freshet.schemas import TableSpec

NOT_FOUND = "not_found"
BLOCKED = "blocked"
DELETED = "deleted"


class ConstraintError(ValueError):
    """Raised when a table violates its primary key constraint."""


def conform_to_schema(
    rows: DataFrame,
    spec: TableSpec,
    by_position: bool = False,
    defaults: Mapping[str, str] | None = None,
    not_null: Collection[str] = (),
) -> DataFrame:
    """Conform ``rows`` to the table schema using ``INSERT`` semantics.

    Columns are matched by name or ``by_position`` and cast to their declared types. ``defaults`` holds
    SQL expressions for columns missing from ``rows``. A null in a ``not_null`` column fails the job.
    """
    if by_position:
        rows = rows.toDF(*spec.columns[: len(rows.columns)])
    source_exprs = {**(defaults or {}), **{name: f"`{name}`" for name in rows.columns}}
    missing_columns = [name for name in spec.columns if name not in source_exprs]
    if missing_columns:
        raise ValueError(
            f"{spec.name} needs a value or a default for {missing_columns}"
        )

    def build_column_expr(name: str) -> str:
        expr = f"CAST({source_exprs[name]} AS {spec.types[name]})"
        if name in not_null:
            expr = (
                f"coalesce({expr}, raise_error('{spec.name}.{name} must not be null'))"
            )
        return f"{expr} AS `{name}`"

    return rows.selectExpr(*map(build_column_expr, spec.columns))


def find_primary_key_violations(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null, each with its ``row_count``."""
    key_counts = rows.groupBy(*key).agg(F.count("*").alias("row_count"))
    return key_counts.filter((F.col("row_count") > 1) | ~present(*key))


def require_valid_key(rows: DataFrame, spec: TableSpec) -> None:
    """Raise ``ConstraintError`` unless the primary key is unique and non-null."""
    count, example = (
        find_primary_key_violations(rows, spec.key)
        .agg(F.count("*"), F.min(F.struct("*")))
        .first()
    )
    if count:
        raise ConstraintError(
            f"{spec.name} has {count} repeated or null keys, such as {example.asDict()}"
        )


def find_foreign_key_violations(
    children: DataFrame, parents: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the non-null foreign keys with no matching parent, each with its ``row_count``."""
    key_counts = (
        children.filter(present(*key))
        .groupBy(*key)
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts.join(parents.select(*key).distinct(), list(key), "left_anti")


def check_delete_restrict(
    requests: DataFrame, parents: DataFrame, children: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``outcome`` and ``child_count`` for each requested key under ``ON DELETE RESTRICT``."""
    requested_keys = requests.select(*key).distinct()
    child_counts = restrict(
        children.groupBy(*key).agg(F.count("*").alias("child_count")), requested_keys
    )
    parent_keys = parents.select(*key, F.lit(True).alias("_known"))
    outcome = (
        F.when(F.isnull("_known"), NOT_FOUND)
        .when(F.col("child_count") > 0, BLOCKED)
        .otherwise(DELETED)
    )
    joined = requested_keys.join(parent_keys, list(key), "left").join(
        child_counts, list(key), "left"
    )
    return joined.fillna({"child_count": 0}).select(
        *key, outcome.alias("outcome"), "child_count"
    )


def delete_cascade(
    requests: DataFrame,
    parents: DataFrame,
    children: DataFrame,
    key: Sequence[str],
    child_id: str,
) -> tuple[DataFrame, DataFrame]:
    """Apply ``ON DELETE CASCADE`` and return the remaining parent and child rows.

    A request for a nonexistent parent deletes nothing, even if child rows reference it.
    """
    delete_keys = parents.select(*key).join(
        requests.select(*key).distinct(), list(key), "left_semi"
    )
    flagged_children = lookup_join(
        children,
        delete_keys.withColumn("_doomed", F.lit(True)),
        key,
        spread_by=child_id,
    )
    remaining_parents = parents.join(delete_keys, list(key), "left_anti").select(
        parents.columns
    )
    return remaining_parents, flagged_children.filter(F.isnull("_doomed")).select(
        children.columns
    )
