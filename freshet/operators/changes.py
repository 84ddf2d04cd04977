"""Change data capture (CDC) operators that let downstream layers update incrementally instead of recomputing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.functions.predicates import DELETE, INSERT, UPDATE
from freshet.functions.reuse import named
from freshet.operators.ordered import previous_row, scan_in_order
from freshet.storage.workspace import materialize_if_large

WEIGHT = "_weight"
RECENT = "_recent"


def diff(old: DataFrame, new: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per changed key, with ``op``, the key columns, and the ``old`` and ``new`` value structs.

    Value comparison is null-safe. A struct is null if the key is missing from that side.
    """
    values = F.struct(*[name for name in new.columns if name not in key_cols])
    before = old.select(*key_cols, values.alias("old"))
    after = new.select(*key_cols, values.alias("new"))
    op = F.when(F.isnull("old"), INSERT).when(F.isnull("new"), DELETE).otherwise(UPDATE)
    changed = before.join(after, list(key_cols), "full").filter(
        ~F.equal_null("old", "new")
    )
    return changed.select(op.alias("op"), *key_cols, "old", "new")


def added(df: DataFrame) -> DataFrame:
    """Mark every row of ``df`` as an insertion (weight +1)."""
    return df.withColumn(WEIGHT, F.lit(1))


def negate_weights(changes: DataFrame) -> DataFrame:
    """Negate each weight to produce the inverse of ``changes``."""
    return changes.withColumn(WEIGHT, F.expr(f"-{WEIGHT}"))


def consolidate(changes: DataFrame, audit_col: str | None = None) -> DataFrame:
    """Net out insertions (+1) and retractions (-1) of identical rows, keeping the latest ``audit_col`` timestamp."""
    columns = changes.columns
    group_cols = [named(name) for name in columns if name not in (WEIGHT, audit_col)]
    latest = (
        [F.expr(f"max(`{audit_col}`) AS `{audit_col}`")] if audit_col in columns else []
    )
    return (
        changes.groupBy(*group_cols)
        .agg(F.expr(f"int(sum({WEIGHT})) AS {WEIGHT}"), *latest)
        .filter(f"{WEIGHT} <> 0")
    )


def before_and_after_snapshots(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rebuild the snapshots before and after the changes marked ``RECENT`` in the weighted ``history``.

    Each row is repeated according to its net weight, so no key is needed. Both results read the same columns,
    which lets them reuse one shuffle of ``history``.
    """
    value_cols = [name for name in history.columns if name not in (WEIGHT, RECENT)]
    counts = history.groupBy(*value_cols).agg(
        F.expr(f"sum(if({RECENT}, 0, {WEIGHT})) AS _before"),
        F.expr(f"sum(if({RECENT}, {WEIGHT}, 0)) AS _change"),
    )

    def repeat_rows(count_expr: str) -> DataFrame:
        return counts.select(
            *value_cols, F.expr(f"explode(array_repeat(true, int({count_expr})))")
        ).select(*value_cols)

    return repeat_rows("_before"), repeat_rows("_before + _change")


def row_images(
    table: DataFrame, upserts: DataFrame, key_cols: Sequence[str], seq_col: str
) -> DataFrame:
    """Return the changelog of applying ``upserts`` to ``table`` in order: ``seq_col``, ``row_kind`` and the row.

    An upsert to a new key emits ``+I``. Any other emits ``-U`` with the before image and ``+U`` with
    the after image. ``upserts`` must not contain duplicates.
    """
    history = materialize_if_large(
        upserts.select(seq_col, *table.columns).unionByName(
            table, allowMissingColumns=True
        )
    )
    lagged = scan_in_order(
        history, key_cols, [seq_col], _earlier=previous_row(*table.columns)
    )

    def build_image(kind: str, row: Column) -> Column:
        return F.struct(F.lit(kind).alias("row_kind"), row.alias("_row"))

    before = F.col("_earlier")
    after = F.struct(*table.columns)
    images = F.when(before.isNull(), F.array(build_image("+I", after))).otherwise(
        F.array(build_image("-U", before), build_image("+U", after))
    )
    return (
        lagged.filter(F.isnotnull(seq_col))
        .select(seq_col, F.inline(images))
        .select(seq_col, "row_kind", "_row.*")
    )
