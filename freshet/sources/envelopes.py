"""Auction event envelopes, in which ``event_type`` identifies which of three structs holds the event body.

All functions support both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.functions.predicates import present
from freshet.operators.wide import union_by_name
from freshet.schemas import AUCTION_EVENTS, BIDS, LISTINGS, PERSONS, TableSpec

# Maps each event_type to the spec of its body.
BODY_SPECS = {0: PERSONS, 1: LISTINGS, 2: BIDS}
_EVENT_TYPES = {spec.name: event_type for event_type, spec in BODY_SPECS.items()}


def matches_event_type(spec: TableSpec) -> Column:
    """Return a predicate for events whose ``event_type`` corresponds to ``spec``."""
    return F.col("event_type") == _EVENT_TYPES[spec.name]


def event_time() -> Column:
    """Return the event body's timestamp. Unknown and null event types fall back to the bid timestamp."""
    return (
        F.when(matches_event_type(PERSONS), F.col("person.date_time"))
        .when(matches_event_type(LISTINGS), F.col("auction.date_time"))
        .otherwise(F.col("bid.date_time"))
    )


def routing_status() -> Column:
    """Return ``ok`` or the first validation failure: an unknown type, or a missing body, key or event time."""
    time_status = F.when(event_time().isNull(), "no_time").otherwise("ok")
    statuses = [
        F.when(
            matches_event_type(spec), F.coalesce(_rejection_reason(spec), time_status)
        )
        for spec in BODY_SPECS.values()
    ]
    return F.coalesce(*statuses, F.lit("unknown_type"))


def route_events(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Return ``seq`` and the flattened body for events of ``spec``'s type that have no null key columns."""
    return events.filter(matches_event_type(spec) & _has_key(spec)).select(
        "seq", f"{spec.name}.*"
    )


def get_rejected_events(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Return ``seq`` and ``reason`` for events of ``spec``'s type that ``route_events`` filters out."""
    return events.filter(matches_event_type(spec) & ~_has_key(spec)).select(
        "seq", _rejection_reason(spec).alias("reason")
    )


def wrap_in_envelopes(
    persons: DataFrame, listings: DataFrame, bids: DataFrame
) -> DataFrame:
    """Combine three flat logs, each with a ``seq`` column, into one event log. Inverse of ``route_events``."""
    envelope_dfs = [
        df.select(
            "seq",
            F.lit(event_type).alias("event_type"),
            F.struct(*spec.columns).alias(spec.name),
        )
        for (event_type, spec), df in zip(
            BODY_SPECS.items(), (persons, listings, bids), strict=True
        )
    ]
    return union_by_name(*envelope_dfs).select(AUCTION_EVENTS.columns)


def _has_key(spec: TableSpec) -> Column:
    return present(*[f"{spec.name}.{name}" for name in spec.key])


def _rejection_reason(spec: TableSpec) -> Column:
    return F.when(F.isnull(spec.name), "no_body").when(~_has_key(spec), "no_key")
