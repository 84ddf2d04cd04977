"""Streaming jobs over the auction event log: keyed bid and listing tables, their join, and category totals."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freshet.concurrency import run_concurrently
from freshet.operators.joins import SALT
from freshet.plans.auctions import as_bid_side, as_listing_side, join_bids
from freshet.schemas import AUCTION_EVENTS, BIDS, JOINED_BIDS, LISTINGS, TableSpec
from freshet.sinks.quarantine import Quarantine
from freshet.sources.envelopes import get_rejected_events, route_events
from freshet.sources.files import stream_table
from freshet.storage.folders import Journal
from freshet.storage.keyed import DerivedTable, UpsertTable
from freshet.storage.workspace import resolve_job_root
from freshet.streaming.category_totals import BidderCounts, CategoryTotals
from freshet.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    DEFAULT_TRIGGER,
    Pace,
    start_foreach_batch,
)
from freshet.streaming.views import JoinView, MaterializedView


class AuctionTables:
    """The auction tables under ``root``. Reopening the same ``root`` resumes from the stored state."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = resolve_job_root(spark, root, "auctions")
        self.bids = UpsertTable(spark, self.root, BIDS)
        self.listings = UpsertTable(spark, self.root, LISTINGS)
        joined_table = DerivedTable(spark, self.root, JOINED_BIDS)
        self.joined = JoinView(
            joined_table, self.bids, self.listings, "auction", join_bids
        )
        self.bidder_counts = BidderCounts(joined_table)
        self.category_totals = CategoryTotals(joined_table, self.bidder_counts.table)

    def rejected(self, table: UpsertTable) -> Quarantine:
        """Return the quarantine for events routed to ``table`` that have a missing payload or key."""
        return Quarantine(self.spark, self.root, table.name, {"seq": "bigint"})

    def start(
        self,
        data_dir: str,
        tables: Sequence[UpsertTable],
        views: Sequence[MaterializedView] = (),
        pace: Pace = DEFAULT_TRIGGER,
    ) -> StreamingQuery:
        """Start a query that routes events into ``tables``, then refreshes ``views`` in order. The source may be empty.

        Each table's flattened events are also registered as the temp view ``<table>_view`` for streaming SQL.
        """
        events_df = stream_table(
            self.spark, data_dir, AUCTION_EVENTS, pace.files_per_batch
        )
        for table in (*tables, *[view.table for view in views]):
            table.create()
        for table in tables:
            route_events(events_df, table.spec).createOrReplaceTempView(
                f"{table.name}_view"
            )
        quarantines = [self.rejected(table) for table in tables]

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            write_tasks = []
            for table, quarantine in zip(tables, quarantines, strict=True):
                write_tasks.append(
                    partial(
                        table.upsert,
                        route_events(batch_df, table.spec),
                        batch_id,
                        position="seq",
                    )
                )
                write_tasks.append(
                    partial(
                        quarantine.set_aside,
                        get_rejected_events(batch_df, table.spec),
                        batch_id,
                    )
                )
            run_concurrently(self.spark, *write_tasks)
            for view in views:
                view.catch_up()

        projected_df = events_df.select(
            "seq", "event_type", *[table.name for table in tables]
        )
        return start_foreach_batch(
            projected_df, process_batch, self.root, "events", pace
        )


def auction_bid_ingest(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    pace: Pace = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Upsert each bidder's latest bid per auction into a keyed table."""
    tables = AuctionTables(spark, root)
    tables.start(data_dir, [tables.bids], pace=pace).awaitTermination()
    return tables.bids.read()


def auction_listing_ingest(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    pace: Pace = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Upsert each listing's latest revision into a keyed table."""
    tables = AuctionTables(spark, root)
    tables.start(data_dir, [tables.listings], pace=pace).awaitTermination()
    return tables.listings.read()


def auction_delta_join_stream(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    pace: Pace = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Route events into keyed bid and listing tables and maintain their join incrementally, without join state."""
    tables = AuctionTables(spark, root)
    tables.start(
        data_dir, [tables.bids, tables.listings], [tables.joined], pace
    ).awaitTermination()
    return tables.joined.read()


def category_bid_totals_stream(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    pace: Pace = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Incrementally maintain bid totals per category from changes to the bid-listing join."""
    tables = AuctionTables(spark, root)
    views = [tables.joined, tables.bidder_counts, tables.category_totals]
    tables.start(
        data_dir, [tables.bids, tables.listings], views, pace
    ).awaitTermination()
    return tables.category_totals.read()


def auction_regular_join_stream(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    num_salts: int = 8,
    pace: Pace = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Join bids to listings with Spark's stateful stream-stream join, and upsert the matches.

    Without a watermark, the state retains every bid and listing revision and emits every matching pair; the
    result table keeps the pair with the latest bid and listing. ``auction_delta_join_stream`` produces the same
    table at a cost that does not grow with history.

    Hot keys are not known in advance, so each auction's bids are salted by bidder across ``num_salts`` state keys,
    and its listing is replicated to all of them. State cannot be rekeyed, so ``num_salts`` is fixed for a ``root``.
    """
    root = resolve_job_root(spark, root, "regular_join")
    result_table = UpsertTable(spark, root, JOINED_BIDS)
    if (
        initial_num_salts := Journal(spark, f"{root}/salts").begin(
            {"salts": num_salts}
        )["salts"]
    ) != num_salts:
        raise ValueError(
            f"the join in {root} was started with {initial_num_salts} salts"
        )

    def read_event_stream(spec: TableSpec) -> DataFrame:
        return route_events(
            stream_table(spark, data_dir, AUCTION_EVENTS, pace.files_per_batch), spec
        ).dropDuplicates(["seq"])

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # A replayed batch cannot be skipped, because it must run for the join state to be committed.
        result_table.upsert(batch_df, None, position="bid_seq", step="auction_seq")

    bids_df = as_bid_side(read_event_stream(BIDS)).withColumn(
        SALT, F.pmod(F.xxhash64("bidder"), F.lit(num_salts)).cast("int")
    )
    listings_df = as_listing_side(read_event_stream(LISTINGS)).withColumn(
        SALT, F.explode(F.lit(list(range(num_salts))))
    )
    start_foreach_batch(
        bids_df.join(listings_df, ["auction", SALT]),
        process_batch,
        root,
        "regular_join",
        pace,
    ).awaitTermination()
    return result_table.read()
