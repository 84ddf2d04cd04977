"""Window functions for groups too large for one task, including unpartitioned (global) windows.

A Spark window processes each group in one task. ``scan_in_order`` range-partitions large groups into
slices, evaluates the window within each slice, and combines it with a one-row aggregate carried over
from the other slices. The result matches a regular window regardless of the slice boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from freshet.session import get_shuffle_partitions
from freshet.storage.workspace import is_small

SLICES_PER_TASK = 2
PROBES_PER_SLICE = 20
_EXACT_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}

WindowFunction = Callable[[Column, WindowSpec], Column]


@dataclass(frozen=True)
class WindowScan:
    """A window function and the operations needed to evaluate it per slice and combine the results."""

    value: Column
    within_slice: WindowFunction
    summarise: Callable[[Column, Column], Column]
    across_slices: WindowFunction
    combine: Callable[[Column, Column], Column]


def row_number() -> WindowScan:
    """Build a scan for the 1-based row number within each group, as a bigint."""
    return WindowScan(
        F.lit(1),
        lambda _, window: F.row_number().over(window).cast("bigint"),
        *_SUM_SCAN_OPS,
    )


def running_sum(value: Column) -> WindowScan:
    """Build a scan for the sum of ``value`` up to and including the current row, treating nulls as 0."""
    return WindowScan(
        F.coalesce(value, F.lit(0)),
        _cumulative_window_function(F.sum, Window.currentRow),
        *_SUM_SCAN_OPS,
    )


def running_max(value: Column) -> WindowScan:
    """Build a scan for the maximum ``value`` up to and including the current row."""
    return WindowScan(
        value, _cumulative_window_function(F.max, Window.currentRow), *_MAX_SCAN_OPS
    )


def max_before(value: Column) -> WindowScan:
    """Build a scan for the maximum ``value`` over the preceding rows (null for the first row)."""
    return WindowScan(value, _cumulative_window_function(F.max, -1), *_MAX_SCAN_OPS)


def previous_row(*columns: str) -> WindowScan:
    """Build a scan for a struct of the previous row's ``columns`` (null for the first row)."""
    lag = _lead_window_function(-1)
    return WindowScan(F.struct(*columns), lag, F.max_by, lag, F.coalesce)


def next_row(*columns: str) -> WindowScan:
    """Build a scan for a struct of the next row's ``columns`` (null for the last row)."""
    lead = _lead_window_function(1)
    return WindowScan(F.struct(*columns), lead, F.min_by, lead, F.coalesce)


def scan_in_order(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    gathered: bool = False,
    **scans: WindowScan,
) -> DataFrame:
    """Add one column per entry of ``scans``, computed over each group in ``order_by`` order.

    ``order_by`` sorts ascending with nulls first and must be unique within a group. Large inputs are
    read several times, so call ``materialize_if_large`` first if ``rows`` is expensive to compute.
    Set ``gathered`` for groups already co-located by ``per_group``: they fit in one task and need no slicing.
    """
    if partition_by and (gathered or is_small(rows)):
        return _scan_unsliced(rows, partition_by, order_by, scans)

    group_key = _ordinal_struct(partition_by or [F.lit(0)])
    sort_key = F.struct(
        group_key.alias("group"), _ordinal_struct(order_by).alias("order")
    )
    boundaries, num_boundaries = _sample_slice_boundaries(
        rows.select(sort_key.alias("place"))
    )
    if partition_by and not num_boundaries:
        return _scan_unsliced(rows, partition_by, order_by, scans)

    sliced = _with_slice_id(
        rows.withColumns({"_group": group_key, "_place": sort_key}),
        boundaries,
        num_boundaries,
    )
    scanned = _scan_unsliced(
        sliced.drop("_group", "_place"), [*partition_by, "_slice"], order_by, scans
    )
    # Both broadcasts hold at most two rows per boundary, regardless of input size.
    split_groups = rows.sparkSession.range(1, numPartitions=1).select(
        F.explode(boundaries["group"]).alias("_group")
    )
    split_group_rows = (
        sliced.join(F.broadcast(split_groups), "_group", "left_semi")
        if partition_by
        else sliced
    )
    carries = F.broadcast(_compute_slice_carries(split_group_rows, scans))

    joined = scanned.withColumn("_group", group_key).join(
        carries, ["_group", "_slice"], "left"
    )
    combined_columns = {
        name: scan.combine(F.col(name), F.col("_carried")[name])
        for name, scan in scans.items()
    }
    return joined.withColumns(combined_columns).drop("_group", "_slice", "_carried")


def _scan_unsliced(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    scans: Mapping[str, WindowScan],
) -> DataFrame:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return rows.withColumns(
        {name: scan.within_slice(scan.value, window) for name, scan in scans.items()}
    )


def _sample_slice_boundaries(sort_keys: DataFrame) -> tuple[Column, int]:
    """Return a sorted array literal of slice boundaries and its length.

    Like a range partitioner, this samples a few sort keys per slice. The sample only affects how the
    work is distributed. Using a literal keeps the boundaries stable across task retries.
    """
    num_slices = SLICES_PER_TASK * get_shuffle_partitions(sort_keys.sparkSession)
    fraction = min(1.0, num_slices * PROBES_PER_SLICE / max(sort_keys.count(), 1))
    sampled = sort_keys.sample(fraction, seed=0).agg(
        F.sort_array(F.collect_list("place")).alias("probes")
    )
    stride = F.ceil(F.size("probes") / num_slices).cast("int")

    def is_slice_boundary(sort_key: Column, index: Column) -> Column:
        return (index % stride == 0) & (
            sort_key["group"] == F.get("probes", index - stride)["group"]
        )

    boundaries = F.filter("probes", is_slice_boundary)
    boundaries_json, count = sampled.select(
        F.to_json(boundaries, _EXACT_JSON), F.size(boundaries)
    ).first()
    return (
        F.from_json(
            F.lit(boundaries_json),
            ArrayType(sort_keys.schema["place"].dataType),
            _EXACT_JSON,
        ),
        count,
    )


def _with_slice_id(df: DataFrame, boundaries: Column, num_boundaries: int) -> DataFrame:
    """Add ``_slice``: the number of sorted ``boundaries`` less than or equal to the row's sort key.

    The binary search is unrolled, because a higher-order function would be interpreted and cost more
    than the window itself. Each step is a one-row generator, which the optimizer cannot inline into the
    next step; inlining would make the expression grow exponentially.
    """
    sliced = df.withColumn("_slice", F.lit(0))
    for bit in reversed(range(num_boundaries.bit_length())):
        candidate_slice = F.col("_slice") + (1 << bit)
        reaches_boundary = F.try_element_at(boundaries, candidate_slice) <= F.col(
            "_place"
        )
        slice_id = F.when(reaches_boundary, candidate_slice).otherwise(F.col("_slice"))
        sliced = sliced.withColumn("_slice", F.explode(F.array(slice_id)))
    return sliced


def _compute_slice_carries(
    sliced: DataFrame, scans: Mapping[str, WindowScan]
) -> DataFrame:
    """Compute the values carried into each slice from the other slices of its group."""
    summaries = sliced.groupBy("_group", "_slice").agg(
        *[
            scan.summarise(scan.value, F.col("_place")).alias(name)
            for name, scan in scans.items()
        ]
    )
    window = Window.partitionBy("_group").orderBy("_slice")
    carry_columns = [
        scan.across_slices(F.col(name), window).alias(name)
        for name, scan in scans.items()
    ]
    return summaries.select(
        "_group", "_slice", F.struct(*carry_columns).alias("_carried")
    )


def _ordinal_struct(columns: Sequence[Column | str]) -> Column:
    fields = [
        F.col(column) if isinstance(column, str) else column for column in columns
    ]
    return F.struct(*[field.alias(f"_{index}") for index, field in enumerate(fields)])


def _cumulative_window_function(
    aggregate: Callable[[Column], Column], frame_end: int
) -> WindowFunction:
    return lambda value, window: aggregate(value).over(
        window.rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _lead_window_function(offset: int) -> WindowFunction:
    return lambda value, window: F.lead(value, offset).over(window)


_SUM_SCAN_OPS = (
    lambda value, _: F.sum(value),
    _cumulative_window_function(F.sum, -1),
    lambda local_sum, carry: local_sum + F.coalesce(carry, F.lit(0)),
)
_MAX_SCAN_OPS = (
    lambda value, _: F.max(value),
    _cumulative_window_function(F.max, -1),
    F.greatest,
)
