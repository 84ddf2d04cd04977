"""Bid totals per category, updated incrementally with each batch rather than recomputed.

Category cardinality is low, so nearly every batch affects all categories, and recomputing the affected
groups would mean aggregating the entire join each time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.functions.predicates import present
from freshet.operators.changes import WEIGHT, consolidate
from freshet.operators.joins import anti_join, restrict
from freshet.operators.probe import KeyProbe
from freshet.operators.wide import union_by_name
from freshet.schemas import TableSpec
from freshet.storage.followers import VersionRange
from freshet.storage.keyed import DerivedTable
from freshet.storage.workspace import materialize_if_large
from freshet.streaming.views import MaterializedView

_ADDITIVE_COLUMN_TYPES = {
    "bid_count": "bigint",
    "auction_count": "bigint",
    "bidder_count": "bigint",
    "total_price": "decimal(38,0)",
    "_priced_bids": "bigint",
}
CATEGORY_TOTALS = TableSpec(
    "category_bid_totals",
    {"category": "bigint", **_ADDITIVE_COLUMN_TYPES, "max_price": "bigint"},
    ("category",),
)
BIDDER_COUNTS = TableSpec(
    "category_bidders",
    {"bidder": "bigint", "category": "bigint", "bids": "bigint"},
    ("bidder", "category"),
)
_BID_COLUMNS = ["category", "auction", "bidder", "price"]


class BidderCounts(MaterializedView):
    """Bid counts per bidder and category. The joined table is sorted by auction, so querying it by bidder is slow."""

    def __init__(self, joined_table: DerivedTable):
        super().__init__(
            DerivedTable(joined_table.spark, joined_table.root, BIDDER_COUNTS),
            [joined_table],
        )

    def build(self, joined_range: VersionRange) -> DataFrame:
        return self._added_up(joined_range.changes().withColumnRenamed(WEIGHT, "bids"))

    def update(self, joined_range: VersionRange) -> DataFrame:
        delta_df = materialize_if_large(self.build(joined_range))
        old_df = materialize_if_large(
            self.table.probe(delta_df).matching(self.table.stored())
        )
        new_df = self._added_up(self.table.settle(old_df).unionByName(delta_df))
        return self.table.merge(self.table.exchange(old_df, new_df))

    @staticmethod
    def _added_up(counts_df: DataFrame) -> DataFrame:
        return (
            counts_df.groupBy(*BIDDER_COUNTS.key)
            .agg(F.sum("bids").alias("bids"))
            .filter("bids <> 0")
        )


class CategoryTotals(MaterializedView):
    """Totals over the joined table and its ``BidderCounts``. Counts and sums are updated from weighted changes."""

    def __init__(self, joined_table: DerivedTable, bidder_counts: DerivedTable):
        super().__init__(
            DerivedTable(joined_table.spark, joined_table.root, CATEGORY_TOTALS),
            [joined_table, bidder_counts],
        )
        self.joined = joined_table

    def read(self) -> DataFrame:
        return self.table.read().drop("_priced_bids")

    def build(
        self, joined_range: VersionRange, _bidder_range: VersionRange
    ) -> DataFrame:
        return (
            self.joined.read(joined_range.until, _BID_COLUMNS)
            .groupBy("category")
            .agg(
                F.count("*").alias("bid_count"),
                F.count_distinct("auction").alias("auction_count"),
                F.count_distinct("bidder").alias("bidder_count"),
                F.sum(F.col("price").cast("decimal(28,0)")).alias("total_price"),
                F.count("price").alias("_priced_bids"),
                F.max("price").alias("max_price"),
            )
        )

    def update(
        self, joined_range: VersionRange, bidder_range: VersionRange
    ) -> DataFrame:
        changes_df = materialize_if_large(
            consolidate(joined_range.changes().select(*_BID_COLUMNS, WEIGHT))
        )
        category_probe = self.table.probe(changes_df.select("category").distinct())
        old_totals_df = materialize_if_large(category_probe.matching(self.table.read()))
        weight = F.col(WEIGHT)
        delta_df = changes_df.select(
            "category",
            weight.alias("bid_count"),
            (F.col("price").cast("decimal(20,0)") * weight).alias("total_price"),
            F.when(present("price"), weight).otherwise(0).alias("_priced_bids"),
        )
        partial_totals_df = union_by_name(
            old_totals_df.drop("max_price"),
            delta_df,
            self._auctions_coming_and_going(changes_df, joined_range),
            bidder_range.changes().select("category", weight.alias("bidder_count")),
            self._maximum_candidates(changes_df, joined_range, old_totals_df),
        )
        totals_df = partial_totals_df.groupBy("category").agg(
            *[F.sum(name).alias(name) for name in _ADDITIVE_COLUMN_TYPES],
            F.max("price").alias("max_price")
        )
        new_totals_df = totals_df.withColumn(
            "total_price", F.when(F.col("_priced_bids") > 0, F.col("total_price"))
        )
        return self.table.changes_to(
            new_totals_df.filter("bid_count > 0"), category_probe
        )

    def _auctions_coming_and_going(
        self, changes_df: DataFrame, joined_range: VersionRange
    ) -> DataFrame:
        """Return auction count deltas: +1 if an auction gets its first bid in a category, -1 if it loses its last."""
        auction_probe = KeyProbe(
            changes_df.select("category", "auction").distinct(), "auction"
        )
        previous_df = auction_probe.matching(
            self.joined.stored(joined_range.since), self.joined.spec.key
        )
        bids_df = union_by_name(
            previous_df.select(
                "category", "auction", WEIGHT, F.col(WEIGHT).alias("_earlier")
            ),
            changes_df,
        )
        has_bids = F.sum(WEIGHT) > 0
        had_bids = F.coalesce(F.sum("_earlier"), F.lit(0)) > 0
        count_delta = (has_bids.cast("int") - had_bids.cast("int")).alias(
            "auction_count"
        )
        return bids_df.groupBy("category", "auction").agg(count_delta).drop("auction")

    def _maximum_candidates(
        self,
        changes_df: DataFrame,
        joined_range: VersionRange,
        old_totals_df: DataFrame,
    ) -> DataFrame:
        """Return each category's new prices and old max, or all current prices if a bid at that max was retracted."""
        old_max_df = old_totals_df.select(
            "category", F.col("max_price").alias("price")
        ).filter(present("price"))
        retracted_df = (
            changes_df.filter(F.col(WEIGHT) < 0).select("category", "price").distinct()
        )
        keys_to_recompute = materialize_if_large(
            restrict(old_max_df, retracted_df).select("category")
        )
        category_bids_df = restrict(
            self.joined.stored(joined_range.until),
            keys_to_recompute,
            self.joined.spec.key,
        )
        current_prices_df = consolidate(
            category_bids_df.select("category", "price", WEIGHT)
        )
        candidates_df = union_by_name(
            anti_join(old_max_df, keys_to_recompute),
            changes_df.filter(F.col(WEIGHT) > 0),
            current_prices_df,
        )
        return candidates_df.select("category", "price")
