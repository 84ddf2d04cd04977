"""Explicit schemas for all input and stored tables. Schemas are never inferred from files."""

from collections.abc import Mapping
from dataclasses import dataclass, replace


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table definition: name, columns with their SQL types, and primary key.

    ``audit`` names a processing-time column that is excluded from row comparisons. Tables are stored
    sorted by ``event_time`` if set, otherwise by key. If ``looked_up_by`` is set, large files are
    range-partitioned on that sort order and each file is sorted by the lookup column.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...]
    audit: str | None = None
    event_time: str | None = None
    looked_up_by: str | None = None

    @property
    def sort_column(self) -> str:
        return self.event_time or self.key[0]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.types if name not in self.key]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.types.items()
        )

    def with_types(self, types: Mapping[str, str]) -> "TableSpec":
        """Return a copy of this spec with columns added or existing column types overridden."""
        return replace(self, types={**self.types, **types})


MEASURE_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(38,2)"
AVERAGE_TYPE = "decimal(35,2)"


def build_change_log_spec(snapshot_spec: TableSpec) -> TableSpec:
    """Build the spec for a table's CDC log. A higher ``lsn`` is later; rows with the same ``lsn`` are duplicates."""
    metadata_types = {"lsn": "bigint", "op": "string", "commit_time": "timestamp"}
    return TableSpec(
        f"{snapshot_spec.name}_changes",
        {**metadata_types, **snapshot_spec.types},
        ("lsn",),
    )


# Power inputs

USERS = TableSpec(
    "power_user",
    {
        "user_id": "bigint",
        "user_name": "string",
        "usage_type": "string",
        "region_id": "int",
        "region_name": "string",
        "address": "string",
        "phone": "string",
        "create_time": "timestamp",
        "update_time": "timestamp",
    },
    ("user_id",),
)
READINGS = TableSpec(
    "power_consumption",
    {
        "consumption_id": "bigint",
        "user_id": "bigint",
        "consumption_amount": MEASURE_TYPE,
        "consumption_cost": MEASURE_TYPE,
        "consumption_date": "timestamp",
        "meter_reading_before": MEASURE_TYPE,
        "meter_reading_after": MEASURE_TYPE,
        "remark": "string",
    },
    ("consumption_id",),
)
USER_CHANGES = build_change_log_spec(USERS)
READING_CHANGES = build_change_log_spec(READINGS)
MESSAGES = TableSpec("wal_messages", {"lsn": "bigint", "payload": "string"}, ("lsn",))
UPLOADS = TableSpec(
    "reading_uploads",
    {"line_id": "bigint", "received_at": "timestamp", "line_text": "string"},
    ("line_id",),
)
DASHBOARD_WRITES = TableSpec(
    "dashboard_writes",
    {
        "write_id": "bigint",
        "region_id": "int",
        "stat_date": "date",
        "update_time": "timestamp",
    },
    ("write_id",),
)
OPERATION_TIMINGS = TableSpec(
    "operation_timings",
    {
        "timing_id": "bigint",
        "run_id": "bigint",
        "op": "string",
        "started_at": "timestamp",
        "latency_ms": "double",
    },
    ("timing_id",),
)

# The values of usage_type: residential, commercial, industrial.
RESIDENTIAL = "居民"
COMMERCIAL = "商业"
INDUSTRIAL = "工业"

# Warehouse layers: raw, detail, summary, dashboard

RAW_USERS = replace(USERS, name="ods_power_user")
RAW_READINGS = replace(READINGS, name="ods_power_consumption", looked_up_by="user_id")
DETAIL = TableSpec(
    "dwd_power_consumption_detail",
    {
        "consumption_id": "bigint",
        "user_id": "bigint",
        "user_name": "string",
        "consumption_amount": MEASURE_TYPE,
        "consumption_cost": MEASURE_TYPE,
        "consumption_date": "timestamp",
        "region_id": "int",
        "region_name": "string",
        "usage_type": "string",
        "etl_time": "timestamp",
    },
    ("consumption_id",),
    audit="etl_time",
    event_time="consumption_date",
)
REGION_STATS = TableSpec(
    "dws_region_daily_stats",
    {
        "region_id": "int",
        "region_name": "string",
        "stat_date": "timestamp",
        "total_consumption": TOTAL_TYPE,
        "total_cost": TOTAL_TYPE,
        "user_count": "bigint",
        "avg_consumption": AVERAGE_TYPE,
        "max_consumption": MEASURE_TYPE,
        "min_consumption": MEASURE_TYPE,
    },
    ("region_id", "stat_date"),
    event_time="stat_date",
)
USER_RANKING = TableSpec(
    "dws_user_ranking",
    {
        "user_id": "bigint",
        "user_name": "string",
        "region_id": "int",
        "region_name": "string",
        "stat_date": "timestamp",
        "total_consumption": TOTAL_TYPE,
        "total_cost": TOTAL_TYPE,
        "ranking": "bigint",
    },
    ("user_id", "stat_date"),
    event_time="stat_date",
)
DASHBOARD = TableSpec(
    "ads_power_dashboard",
    {
        "dashboard_id": "string",
        "stat_date": "timestamp",
        "region_id": "int",
        "region_name": "string",
        "total_consumption": TOTAL_TYPE,
        "total_cost": TOTAL_TYPE,
        "user_count": "bigint",
        "avg_consumption": AVERAGE_TYPE,
        "peak_hour": "int",
        "peak_consumption": MEASURE_TYPE,
        "top_user_id": "bigint",
        "top_user_name": "string",
        "top_user_consumption": MEASURE_TYPE,
        "update_time": "timestamp",
    },
    ("dashboard_id", "stat_date", "region_id"),
    audit="update_time",
    event_time="stat_date",
)
# Sinks expose only the window's date; dashboard_id distinguishes windows within the same day.
PUBLISHED_DASHBOARD = DASHBOARD.with_types({"stat_date": "date"})
DAILY_LEADERS = TableSpec(
    "daily_leaders",
    {
        "region_id": "int",
        "stat_date": "timestamp",
        "max_consumption": MEASURE_TYPE,
        "top_user_id": "bigint",
        "top_user_consumption": TOTAL_TYPE,
        "peak_hour": "int",
        "peak_hour_consumption": TOTAL_TYPE,
    },
    ("region_id", "stat_date"),
    event_time="stat_date",
)

# Auctions

PERSONS = TableSpec(
    "person",
    {
        "id": "bigint",
        "name": "string",
        "email_address": "string",
        "credit_card": "string",
        "city": "string",
        "state": "string",
        "date_time": "timestamp",
        "extra": "string",
    },
    ("id",),
)
LISTINGS = TableSpec(
    "auction",
    {
        "id": "bigint",
        "item_name": "string",
        "description": "string",
        "initial_bid": "bigint",
        "reserve": "bigint",
        "date_time": "timestamp",
        "expires": "timestamp",
        "seller": "bigint",
        "category": "bigint",
        "extra": "string",
    },
    ("id",),
)
BIDS = TableSpec(
    "bid",
    {
        "auction": "bigint",
        "bidder": "bigint",
        "price": "bigint",
        "channel": "string",
        "url": "string",
        "date_time": "timestamp",
        "extra": "string",
    },
    ("auction", "bidder"),
)
AUCTION_EVENTS = TableSpec(
    "auction_events",
    {
        "seq": "bigint",
        "event_type": "int",
        **{spec.name: f"struct<{spec.ddl}>" for spec in (PERSONS, LISTINGS, BIDS)},
    },
    ("seq",),
)
JOINED_BIDS = TableSpec(
    "bid_with_listing",
    {
        "auction": "bigint",
        "bidder": "bigint",
        "price": "bigint",
        "channel": "string",
        "url": "string",
        "bid_date_time": "timestamp",
        "bid_extra": "string",
        "item_name": "string",
        "description": "string",
        "initial_bid": "bigint",
        "reserve": "bigint",
        "auction_date_time": "timestamp",
        "expires": "timestamp",
        "seller": "bigint",
        "category": "bigint",
        "auction_extra": "string",
    },
    ("auction", "bidder"),
)

# Recommendations

USER_ITEM_KEY = ("user_id", "item_id")
_USER_ITEM_LOG_TYPES = {"seq": "bigint", "user_id": "string", "item_id": "string"}
SCORES = TableSpec(
    "rec_scores",
    {**_USER_ITEM_LOG_TYPES, "rec_score": "double", "rec_ts": "timestamp"},
    ("seq",),
)
IMPRESSIONS = TableSpec(
    "rec_impressions",
    {**_USER_ITEM_LOG_TYPES, "imp_cnt": "int", "imp_ts": "timestamp"},
    ("seq",),
)
CLICKS = TableSpec(
    "rec_clicks",
    {**_USER_ITEM_LOG_TYPES, "click_cnt": "int", "clk_ts": "timestamp"},
    ("seq",),
)
WIDE_TABLE = TableSpec(
    "user_rec_wide",
    {
        "user_id": "string",
        "item_id": "string",
        "rec_score": "double",
        "imp_cnt": "int",
        "click_cnt": "int",
    },
    USER_ITEM_KEY,
)
