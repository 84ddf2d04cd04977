"""DuckDB reference queries for the auction jobs."""

_BID_EVENTS = """(
    SELECT DISTINCT seq, unnest(bid) FROM auction_events
    WHERE event_type = 2 AND bid.auction IS NOT NULL AND bid.bidder IS NOT NULL
)"""
_LISTING_EVENTS = """(
    SELECT DISTINCT seq, unnest(auction) FROM auction_events WHERE event_type = 1 AND auction.id IS NOT NULL
)"""
CURRENT_BIDS = f"(SELECT * FROM {_BID_EVENTS} QUALIFY seq = max(seq) OVER (PARTITION BY auction, bidder))"
CURRENT_LISTINGS = (
    f"(SELECT * FROM {_LISTING_EVENTS} QUALIFY seq = max(seq) OVER (PARTITION BY id))"
)

EVENT_ROUTING = """
SELECT DISTINCT seq, event_type,
    CASE event_type WHEN 0 THEN person.date_time WHEN 1 THEN auction.date_time ELSE bid.date_time END
        AS event_time,
    CASE WHEN event_type IS NULL OR event_type NOT IN (0, 1, 2) THEN 'unknown_type'
        WHEN [person IS NULL, auction IS NULL, bid IS NULL][event_type + 1] THEN 'no_body'
        WHEN [person.id IS NULL, auction.id IS NULL, bid.auction IS NULL OR bid.bidder IS NULL][event_type + 1]
            THEN 'no_key'
        WHEN event_time IS NULL THEN 'no_time' ELSE 'ok' END AS status
FROM auction_events
"""

JOINED_BIDS = f"""
SELECT b.auction, b.bidder, b.price, b.channel, b.url, b.date_time AS bid_date_time, b.extra AS bid_extra,
    l.item_name, l.description, l.initial_bid, l.reserve, l.date_time AS auction_date_time, l.expires,
    l.seller, l.category, l.extra AS auction_extra
FROM {CURRENT_BIDS} b JOIN {CURRENT_LISTINGS} l ON b.auction = l.id
"""

LEADING_BIDS = f"""
SELECT l.id AS auction, l.reserve, count(b.bidder) OVER (PARTITION BY l.id) AS bidder_count,
    if(b.price IS NULL, NULL, b.bidder) AS leading_bidder, b.price AS leading_price,
    (b.price >= l.reserve) IS TRUE AS reserve_met
FROM {CURRENT_LISTINGS} l LEFT JOIN {CURRENT_BIDS} b ON b.auction = l.id
QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY b.price DESC NULLS LAST, b.seq) = 1
"""

UNMATCHED_BIDS = f"""
SELECT auction, listing_seq, min(seq) AS first_bid_seq, count(*) AS waiting_bids,
    count(DISTINCT bidder) AS waiting_bidders
FROM {_BID_EVENTS}
LEFT JOIN (SELECT id, min(seq) AS listing_seq FROM {_LISTING_EVENTS} GROUP BY id) ON auction = id
WHERE listing_seq IS NULL OR listing_seq > seq
GROUP BY ALL
"""

# Label propagation: each person adopts the minimum label among their partners until no label decreases.
TRADER_GROUPS = f"""
WITH RECURSIVE trades AS (SELECT bidder, seller FROM ({JOINED_BIDS}) WHERE seller IS NOT NULL),
links AS (SELECT bidder AS person_id, seller AS partner FROM trades UNION SELECT seller, bidder FROM trades),
labelled (person_id, group_id) USING KEY (person_id) AS (
    SELECT DISTINCT person_id, person_id FROM links
    UNION ALL
    SELECT links.partner, min(labelled.group_id)
    FROM labelled JOIN links USING (person_id) JOIN recurring.labelled known ON known.person_id = links.partner
    WHERE labelled.group_id < known.group_id GROUP BY links.partner
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM labelled
"""
