"""Batch jobs over the auction event log.

The current bid is a bidder's latest bid on an auction, not their highest. No rows are filtered by auction expiry.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.concurrency import run_concurrently
from freshet.functions.predicates import is_true, present
from freshet.operators.components import connected_components
from freshet.operators.joins import lookup_join
from freshet.operators.keyed import latest_per_key
from freshet.operators.wide import union_by_name
from freshet.schemas import AUCTION_EVENTS, BIDS, JOINED_BIDS, LISTINGS, TableSpec
from freshet.sources.envelopes import event_time, route_events, routing_status
from freshet.sources.files import read_table, read_verified
from freshet.storage.catalog import (
    BucketSpec,
    CatalogDatabase,
    bucket_id_from_file_name,
)


def get_latest_records(events: DataFrame, spec: TableSpec, *columns: str) -> DataFrame:
    """Return ``seq``, the key and ``columns`` (all by default) of the latest bid or listing for each key."""
    records = route_events(events, spec).select(
        "seq", *spec.key, *columns or spec.value_columns
    )
    return latest_per_key(records, spec.key, "seq")


def as_bid_side(bids: DataFrame) -> DataFrame:
    """Rename bid columns to match the joined table's schema."""
    return bids.withColumnsRenamed(
        {name: f"bid_{name}" for name in ("seq", "date_time", "extra")}
    )


def as_listing_side(listings: DataFrame) -> DataFrame:
    """Rename listing columns to match the joined table's schema."""
    prefixed_names = {name: f"auction_{name}" for name in ("seq", "date_time", "extra")}
    return listings.withColumnsRenamed({"id": "auction", **prefixed_names})


def join_bids(bids: DataFrame, listings: DataFrame) -> DataFrame:
    """Join current bids to their current listings, dropping unmatched bids."""
    joined = lookup_join(
        as_bid_side(bids), as_listing_side(listings), ["auction"], "bidder", how="inner"
    )
    return joined.select(JOINED_BIDS.columns)


def auction_envelope_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's timestamp and a status indicating whether it can be routed to a keyed table."""
    events = read_verified(spark, data_dir, AUCTION_EVENTS)
    statuses = events.select(
        "seq",
        "event_type",
        event_time().alias("event_time"),
        routing_status().alias("status"),
    )
    return statuses.distinct()


def bid_auction_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the joined table of latest bids and listings from the full event log."""
    events = read_table(spark, data_dir, AUCTION_EVENTS)
    return join_bids(
        get_latest_records(events, BIDS), get_latest_records(events, LISTINGS)
    )


def bucketed_bid_table(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    buckets: int = 3,
    bid_bucket_key: str = "auction",
    listing_bucket_key: str = "id",
    root: str | None = None,
) -> DataFrame:
    """Write the current bids and listings to co-bucketed tables and return each row's bucket ID.

    Joins of the two tables on the bucket keys then need no shuffle, and lookups read one bucket.
    """
    events = read_table(spark, data_dir, AUCTION_EVENTS)
    target_db = CatalogDatabase(spark, database, root)

    def write_bucketed(spec: TableSpec, bucket_key: str) -> DataFrame:
        bucket_spec = BucketSpec((bucket_key,), buckets)
        target_db.recreate(spec, bucket_spec)
        target_db.insert(spec, get_latest_records(events, spec), bucket_spec)
        return target_db.table(spec).withColumns(
            {"table_name": F.lit(spec.name), "bucket": bucket_id_from_file_name()}
        )

    bids, listings = run_concurrently(
        spark,
        partial(write_bucketed, BIDS, bid_bucket_key),
        partial(write_bucketed, LISTINGS, listing_bucket_key),
    )
    combined = union_by_name(
        bids, listings.selectExpr("table_name", "id AS auction", "bucket")
    )
    return combined.select("table_name", "auction", "bidder", "price", "bucket")


def auction_leading_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's bidder count, leading bid (earliest on ties) and whether the reserve is met."""
    events = read_table(spark, data_dir, AUCTION_EVENTS)
    highest_then_earliest = F.when(
        present("price"), F.struct("price", F.bitwise_not("seq"))
    )
    leading_bids = (
        get_latest_records(events, BIDS, "price")
        .groupBy("auction")
        .agg(
            F.count("*").alias("bidder_count"),
            F.max_by("bidder", highest_then_earliest).alias("leading_bidder"),
            F.max("price").alias("leading_price"),
        )
    )
    listings = get_latest_records(events, LISTINGS, "reserve").selectExpr(
        "id AS auction", "reserve"
    )
    joined = listings.join(leading_bids, "auction", "left").fillna({"bidder_count": 0})
    return joined.withColumn(
        "reserve_met", is_true(F.col("leading_price") >= F.col("reserve"))
    )


def unmatched_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per auction, the bids that arrived before their listing or have no listing."""
    events = read_table(spark, data_dir, AUCTION_EVENTS)
    listings = (
        route_events(events, LISTINGS)
        .groupBy(F.col("id").alias("auction"))
        .agg(F.min("seq").alias("listing_seq"))
    )
    bids = route_events(events, BIDS).select("auction", "bidder", "seq").distinct()
    return (
        lookup_join(bids, listings, ["auction"], spread_by="seq")
        .filter("listing_seq IS NULL OR listing_seq > seq")
        .groupBy("auction", "listing_seq")
        .agg(
            F.min("seq").alias("first_bid_seq"),
            F.count("*").alias("waiting_bids"),
            F.count_distinct("bidder").alias("waiting_bidders"),
        )
    )


def trader_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the bidder-seller graph, each identified by its lowest person ID."""
    events = read_table(spark, data_dir, AUCTION_EVENTS)
    sellers = (
        get_latest_records(events, LISTINGS, "seller")
        .filter(present("seller"))
        .selectExpr("id AS auction", "seller")
    )
    bids = route_events(events, BIDS).select(*BIDS.key).distinct()
    edges = lookup_join(bids, sellers, ["auction"], spread_by="bidder", how="inner")
    members = connected_components(edges.selectExpr("bidder AS a", "seller AS b"))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    labelled = lookup_join(members, groups, ["component"], spread_by="node")
    return labelled.selectExpr("node AS person_id", "group_id", "group_size")
