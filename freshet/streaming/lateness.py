"""Late-event detection using the watermark at the time each event arrived.

Spark advances its own watermark only between batches, so which events it considers late depends on
batch boundaries. Here, each event's watermark is derived from the preceding events in the log.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.predicates import is_true, present
from freshet.functions.times import FIVE_SECONDS, shift_timestamp, window_start
from freshet.operators.keyed import deduplicate_deliveries
from freshet.operators.ordered import max_before, scan_in_order
from freshet.schemas import AUCTION_EVENTS, TOTAL_TYPE, TableSpec
from freshet.sources.envelopes import event_time
from freshet.sources.files import stream_table
from freshet.storage.keyed import AggregatingTable
from freshet.storage.versioned import VersionedTable
from freshet.storage.workspace import resolve_job_root
from freshet.streaming.runner import AVAILABLE_NOW_TRIGGER, Pace, start_foreach_batch
from freshet.streaming.windows import stream_inserted_readings

SECOND = timedelta(seconds=1)
AUCTION_WATERMARK_DELAY = timedelta(seconds=4)

WINDOW_TOTALS = TableSpec(
    "on_time_window_totals",
    {
        "stat_date": "timestamp",
        "on_time_count": "bigint",
        "late_count": "bigint",
        "total_consumption": TOTAL_TYPE,
        "amount_count": "bigint",
    },
    ("stat_date",),
)
EVENT_RATES = TableSpec(
    "auction_event_rates",
    {
        "event_type": "int",
        "second_start": "timestamp",
        "event_count": "bigint",
        "behind_count": "bigint",
    },
    ("event_type", "second_start"),
)


class WatermarkAggregator:
    """Sums the output of ``contribution`` over an event log with ``position`` and ``time`` columns.

    ``contribution`` also receives each event's ``watermark``: the maximum time at any earlier position, minus
    ``delay``. Duplicate events count once. An out-of-order event can change the watermarks of events at
    later positions, so their contributions are retracted and recomputed.
    """

    def __init__(
        self,
        events: DataFrame,
        root: str,
        totals_spec: TableSpec,
        delay: timedelta,
        contribution: Callable[[DataFrame], DataFrame],
    ):
        spark = events.sparkSession
        self.events = events
        self.root = root
        self.log = VersionedTable(
            spark, root, TableSpec("counted_events", dict(events.dtypes), ("position",))
        )
        self.totals = AggregatingTable(spark, root, totals_spec)
        self.delay = delay
        self.contribution = contribution

    def run(self, pace: Pace) -> DataFrame:
        """Run the streaming query until it terminates, and return the totals."""
        start_foreach_batch(
            self.events, self._apply, self.root, self.totals.name, pace
        ).awaitTermination()
        return self.totals.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log.append(
            deduplicate_deliveries(batch_df, self.log.read(batch_id - 1), "position"),
            batch_id,
        )
        new_events = self.log.changes(batch_id - 1, batch_id)
        min_position, max_position, max_time = new_events.agg(
            F.min("position"), F.max("position"), F.max(F.unix_micros("time"))
        ).first()
        # The maximum log position and event time are committed with the totals, so they survive a restart.
        progress = self.totals.commit(batch_id - 1).notes
        if min_position is None:
            self.totals.append(None, batch_id, **progress)
            return
        if progress and min_position < progress["position"]:
            contributions = self._restate(min_position, batch_id)
        else:
            contributions = self._judge(
                new_events,
                F.timestamp_micros(F.lit(progress.get("time")).cast("bigint")),
            )
        position = max(max_position, progress.get("position", max_position))
        time = max(max_time, progress.get("time", max_time))
        self.totals.merge_in(contributions, batch_id, position=position, time=time)

    def _restate(self, min_position: int, batch_id: int) -> DataFrame:
        """Recompute contributions from ``min_position`` onward, retracting those made before ``batch_id``."""
        is_affected = F.col("position") >= min_position
        prior_max_micros = (
            self.log.read(batch_id)
            .filter(~is_affected)
            .agg(F.max(F.unix_micros("time")))
            .first()[0]
        )
        prior_max_time = F.timestamp_micros(F.lit(prior_max_micros).cast("bigint"))
        previous, current = (
            self._judge(self.log.read(version).filter(is_affected), prior_max_time)
            for version in (batch_id - 1, batch_id)
        )
        return current.unionByName(
            previous.withColumns(
                {name: F.negative(name) for name in self.totals.spec.value_columns}
            )
        )

    def _judge(self, events: DataFrame, prior_max_time: Column) -> DataFrame:
        with_running_max = scan_in_order(
            events, [], ["position"], newest=max_before(F.col("time"))
        )
        watermark = shift_timestamp(F.greatest("newest", prior_max_time), -self.delay)
        return self.contribution(with_running_max.withColumn("watermark", watermark))


def on_time_window_totals(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    window: timedelta = FIVE_SECONDS,
    delay: timedelta = FIVE_SECONDS,
    pace: Pace = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Sum inserted readings per window in arrival order. Those arriving after it closed are only counted as late."""

    def compute_contributions(readings: DataFrame) -> DataFrame:
        start = window_start("time", window)
        is_late = is_true(shift_timestamp(start, window) <= F.col("watermark"))
        on_time_amount = F.when(~is_late, F.col("amount"))
        return readings.select(
            start.alias("stat_date"),
            (~is_late).cast("int").alias("on_time_count"),
            is_late.cast("int").alias("late_count"),
            on_time_amount.alias("total_consumption"),
            on_time_amount.isNotNull().cast("int").alias("amount_count"),
        )

    events = stream_inserted_readings(spark, data_dir, pace).selectExpr(
        "lsn AS position", "consumption_date AS time", "consumption_amount AS amount"
    )
    totals = WatermarkAggregator(
        events,
        resolve_job_root(spark, root, "on_time"),
        WINDOW_TOTALS,
        delay,
        compute_contributions,
    ).run(pace)
    # If all amounts in a window were retracted, they sum to 0, but the total should be null.
    total = F.when(F.col("amount_count") > 0, F.col("total_consumption"))
    return totals.withColumn("total_consumption", total).drop("amount_count")


def auction_event_rates(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    delay: timedelta = AUCTION_WATERMARK_DELAY,
    pace: Pace = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Count all auction events, and those behind the watermark, per event type and second of event time."""

    def compute_contributions(events: DataFrame) -> DataFrame:
        return events.select(
            "event_type",
            window_start("time", SECOND).alias("second_start"),
            F.lit(1).alias("event_count"),
            is_true(F.col("time") < F.col("watermark"))
            .cast("int")
            .alias("behind_count"),
        )

    event_stream = stream_table(spark, data_dir, AUCTION_EVENTS, pace.files_per_batch)
    timestamped_events = event_stream.select(
        F.col("seq").alias("position"), event_time().alias("time"), "event_type"
    ).filter(present("time"))
    return WatermarkAggregator(
        timestamped_events,
        resolve_job_root(spark, root, "event_rates"),
        EVENT_RATES,
        delay,
        compute_contributions,
    ).run(pace)
