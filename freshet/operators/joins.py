"""Joins that handle key skew by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.session import get_shuffle_partitions
from freshet.storage.workspace import estimate_size_bytes, is_small

SALT = "_salt"
SPLITS = "_splits"
# Use several slots per task so that hash partitioning distributes a skewed key's splits evenly.
SLOTS_PER_TASK = 4


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Inner- or left-join ``facts`` to a ``dimension`` with at most one row per join key.

    A small dimension is broadcast. If both sides are large, fact rows with skewed keys are salted
    with a hash of ``spread_by``, and only the dimension rows for those keys are replicated per salt.
    """
    if is_small(dimension):
        return facts.join(F.broadcast(dimension), list(on), how)
    if is_small(facts):
        return facts.join(dimension, list(on), how)
    skewed_keys = find_skewed_keys(facts, on)
    salted_facts = add_salt(facts, skewed_keys, on, spread_by)
    return salted_facts.join(
        replicate_per_salt(dimension, skewed_keys, on), [*on, SALT], how
    ).drop(SALT)


def find_skewed_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys (including null) that exceed one slot's share of the rows, with their split counts.

    There are always fewer skewed keys than slots, so the result size is bounded by the number of
    shuffle partitions times ``SLOTS_PER_TASK`` and is always safe to broadcast.
    """
    num_slots = SLOTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    key_counts = df.groupBy(*key).agg(F.count("*").alias("_rows"))
    row_fraction = F.col("_rows") / key_counts.agg(F.sum("_rows")).scalar()
    return key_counts.select(
        *key, F.ceil(row_fraction * num_slots).alias(SPLITS)
    ).filter(F.col(SPLITS) > 1)


def add_salt(
    df: DataFrame, skewed_keys: DataFrame, key: Sequence[str], spread_by: str
) -> DataFrame:
    """Add a salt column. The salt is a hash of ``spread_by``, so it is deterministic across task retries."""
    salt = F.pmod(F.xxhash64(spread_by), F.col(SPLITS))
    return _with_splits(df, skewed_keys, key).withColumn(SALT, salt).drop(SPLITS)


def replicate_per_salt(
    df: DataFrame, skewed_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Replicate each row once per salt value of its key."""
    salts = F.explode(F.sequence(F.lit(0), F.col(SPLITS) - 1))
    return _with_splits(df, skewed_keys, key).withColumn(SALT, salts).drop(SPLITS)


def restrict(df: DataFrame, keys: DataFrame, row_key: Sequence[str] = ()) -> DataFrame:
    """Semi-join ``df`` to ``keys`` on all columns of ``keys``, using null-safe equality.

    If ``keys`` is small it is broadcast, so ``df`` is scanned but not shuffled. Otherwise, rows that share
    a join key are salted by ``row_key``, potentially across all tasks. Detecting skewed keys first would
    need a second full table scan, so any remaining skew is left to adaptive query execution.
    """
    on = keys.columns
    if is_small(keys):
        return null_safe_join(df, F.broadcast(keys), on, "left_semi")
    if set(row_key) <= set(on):
        return null_safe_join(df, keys, on, "left_semi")
    # Cap the salt count so that replication never makes the keys larger than df.
    max_salts = estimate_size_bytes(df) // max(estimate_size_bytes(keys), 1)
    num_salts = max(1, min(get_shuffle_partitions(df.sparkSession), max_salts))
    salted = df.withColumn(SALT, F.pmod(F.xxhash64(*row_key), F.lit(num_salts)))
    replicated_keys = keys.withColumn(
        SALT, F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return null_safe_join(salted, replicated_keys, [*on, SALT], "left_semi").drop(SALT)


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with no null-safe match in ``keys`` (the complement of ``restrict``)."""
    return null_safe_join(
        df, F.broadcast(keys) if is_small(keys) else keys, keys.columns, "left_anti"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Equi-join using null-safe equality, keeping the join columns from the left side."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def _with_splits(
    df: DataFrame, skewed_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    return null_safe_join(
        df, F.broadcast(skewed_keys.select(*key, SPLITS)), key, "left"
    ).fillna({SPLITS: 1})
