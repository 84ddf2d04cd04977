"""DuckDB reference queries for the auction tables after all events have been processed."""

from freshet.plans.auctions_sql import CURRENT_BIDS, CURRENT_LISTINGS, JOINED_BIDS

BIDS = f"SELECT * EXCLUDE (seq) FROM {CURRENT_BIDS}"
LISTINGS = f"SELECT * EXCLUDE (seq) FROM {CURRENT_LISTINGS}"

CATEGORY_TOTALS = f"""
SELECT category, count(*) AS bid_count, count(DISTINCT auction) AS auction_count,
    count(DISTINCT bidder) AS bidder_count, sum(price)::DECIMAL(38,0) AS total_price, max(price) AS max_price
FROM ({JOINED_BIDS}) GROUP BY category
"""
