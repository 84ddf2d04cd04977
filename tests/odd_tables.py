"""Small versions of all input tables, sampled from a few boundary values so that edge cases occur together.

All data is synthetic, including the deliberately malformed messages and lines. Each log arrives
in several deliveries, out of order and with duplicates, and is skewed towards one hot key.
"""

import json
import math
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

from freshet import schemas
from freshet.schemas import TableSpec
from tests.support import at, deliver

NUM_DELIVERIES = 3
SNAPSHOT_SPECS = (
    schemas.USERS,
    schemas.READINGS,
    schemas.UPLOADS,
    schemas.DASHBOARD_WRITES,
    schemas.OPERATION_TIMINGS,
)
LOG_SPECS = (
    schemas.USER_CHANGES,
    schemas.READING_CHANGES,
    schemas.MESSAGES,
    schemas.AUCTION_EVENTS,
    schemas.SCORES,
    schemas.IMPRESSIONS,
    schemas.CLICKS,
)

BIGINT_MAX = 2**63 - 1
KNOWN_USERS = [1, 2, 3, 4, 5, 6, 7, -5, 2**40]
USER_IDS = [*KNOWN_USERS, 8, 9, 10, 1, 1, 1, 1, 1]
# The last two sort differently by code point than by UTF-16 code unit.
TEXTS = [None, "", " a", "a", "A", "o'q\t\"", "自动抄表", "ｚ", "😀"]
AMOUNTS = [
    None,
    *map(
        Decimal,
        "0 0.01 -0.01 0.02 0.05 -0.05 100 100 7.5 99999999.99 -99999999.99".split(),
    ),
]
TIMES = [
    at(0),
    at(0),
    at(0.999),
    at(4.999999),
    at(5),
    at(9),
    at(10),
    at(10.001),
    at(299),
    at(300),
    at(hours=1),
    at(-0.000001),
    at(days=-7),
    at(days=3, hours=12),
    at(1, days=3, hours=12),
    at(1800, days=6, hours=2),
    datetime(1, 1, 5, tzinfo=UTC),
    datetime(1970, 1, 1, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 59, 58, 500000, tzinfo=UTC),
]
_VALUES_BY_TYPE = {
    "string": TEXTS,
    "timestamp": [None, *TIMES],
    "date": [date(2024, 3, 4), date(2024, 3, 3), date(2024, 3, 7), date(2025, 1, 1)],
    "int": [None, 0, 1, 1, 2, -3],
    "bigint": [None, 1, 1, 1, 2, 3, 4, 5],
    "double": [
        None,
        0.0,
        -0.0,
        0.5,
        0.5,
        1.0,
        10.0,
        64.0,
        500.0,
        -2.0,
        math.nan,
        math.inf,
    ],
    schemas.MEASURE_TYPE: AMOUNTS,
}
_VALUES_BY_COLUMN = {
    "usage_type": [None, "", "居民", "商业", "工业", " 工业"],
    "price": [None, 1, 2, 3, 3, BIGINT_MAX, -BIGINT_MAX - 1],
    "bidder": [None, *range(1, 12)],
    "category": [None, 1, 2, 3],
}


def write_delivery(data_dir: Path, delivery_index: int, seed: int = 0) -> None:
    """Write one delivery of every log table. The first delivery also writes the snapshot tables."""
    tables = _generate_tables(seed)
    for spec in SNAPSHOT_SPECS if delivery_index == 0 else ():
        deliver(data_dir, spec, tables[spec.name])
    for spec in LOG_SPECS:
        deliver(data_dir, spec, tables[spec.name][delivery_index::NUM_DELIVERIES])


@cache
def _generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def make_row(spec: TableSpec, **overrides) -> dict:
        random_cols = [name for name in spec.columns if name not in overrides]
        return {
            name: choice(
                _VALUES_BY_COLUMN.get(name) or _VALUES_BY_TYPE[spec.types[name]]
            )
            for name in random_cols
        } | overrides

    def make_reading(spec: TableSpec, **overrides) -> dict:
        return make_row(spec, user_id=choice([None, 11, *USER_IDS[2:]]), **overrides)

    def make_log(sequence_col: str, count: int, row_factory) -> list[dict]:
        rows = [
            row_factory() | {sequence_col: seq}
            for seq in rng.sample(range(-50, 5000), count)
        ]
        rows += rng.choices(rows, k=count // 5)
        rng.shuffle(rows)
        return rows

    def make_cdc_header() -> dict:
        return {"op": choice("IIIUUUDDXi"), "commit_time": choice(TIMES)}

    def make_auction_event() -> dict:
        payload_specs = (schemas.PERSONS, schemas.LISTINGS, schemas.BIDS)
        event_type = choice([None, -1, 3, 0, 1, 1, 2, 2, 2, 2, 2, 2])
        return {"event_type": event_type} | {
            spec.name: make_row(spec) for spec in payload_specs if rng.random() < 0.9
        }

    def make_user_item_log(spec: TableSpec) -> list[dict]:
        return make_log("seq", 70, lambda: make_row(spec, user_id=choice(TEXTS[:5])))

    changed_reading_ids = [*range(50, 100), *[60] * 20, 2**40]
    return {
        "power_user": [make_row(schemas.USERS, user_id=key) for key in KNOWN_USERS],
        "power_consumption": [
            make_reading(schemas.READINGS, consumption_id=key)
            for key in [*range(-3, 80), 2**40]
        ],
        "power_user_changes": make_log(
            "lsn",
            40,
            lambda: make_row(schemas.USERS, user_id=choice(USER_IDS))
            | make_cdc_header(),
        ),
        "power_consumption_changes": make_log(
            "lsn",
            150,
            lambda: make_reading(
                schemas.READINGS, consumption_id=choice(changed_reading_ids)
            )
            | make_cdc_header(),
        ),
        "wal_messages": make_log(
            "lsn", 90, lambda: {"payload": _generate_wal_payload(rng)}
        ),
        "reading_uploads": [
            {
                "line_id": 1000 - 7 * i,
                "received_at": choice(TIMES),
                "line_text": _generate_upload_line(rng),
            }
            for i in range(200)
        ],
        "dashboard_writes": [
            make_row(schemas.DASHBOARD_WRITES, write_id=key, region_id=key % 3)
            for key in range(12)
        ],
        "operation_timings": [
            make_row(
                schemas.OPERATION_TIMINGS,
                timing_id=key,
                run_id=key % 15,
                op=choice([None, "READ", "read", "E2E"]),
            )
            for key in range(45)
        ],
        "auction_events": make_log("seq", 160, make_auction_event),
        **{
            spec.name: make_user_item_log(spec)
            for spec in (schemas.SCORES, schemas.IMPRESSIONS, schemas.CLICKS)
        },
    }


def _generate_wal_payload(rng: random.Random) -> str | None:
    values_by_type = {
        "bigint": [1, 1, 2, 3, 4, 2**40, 2**70, None, "x"],
        "int": [1, 2, 2**40, None, True],
        "string": TEXTS,
        "timestamp": [
            "2024-03-07 09:00:01.5",
            "2024-03-10 02:30:00",
            "infinity",
            "2024-02-30 00:00:00",
            2024,
        ],
        schemas.MEASURE_TYPE: [1.5, -0.01, 12345678.91, 7, 1e9, None, "n/a", [1]],
    }

    def make_change():
        spec = rng.choice([schemas.USERS, schemas.READINGS])
        column_names = [*spec.key, *rng.choices([*spec.columns, "unknown"], k=8)]
        rng.shuffle(column_names)
        populated_cols = column_names[: rng.randint(7, 9)]
        change = {
            "kind": rng.choice(
                ["insert", "insert", "update", "update", "delete", "INSERT", "message"]
            ),
            "table": rng.choice([spec.name] * 5 + ["meter_visit"]),
            "columnnames": column_names,
            "columnvalues": [
                rng.choice(values_by_type[spec.types.get(name, "int")])
                for name in populated_cols
            ],
            "oldkeys": {
                "keynames": list(spec.key),
                "keyvalues": [rng.choice(values_by_type["bigint"])],
            },
        }
        return rng.choice(
            [change] * 12
            + [None, 7, {}, change | {"columnvalues": 7}, change | {"oldkeys": None}]
        )

    payload = json.dumps(
        {"xid": 1, "change": [make_change() for _ in range(rng.randint(0, 5))]}
    )
    malformed = [
        None,
        "",
        "keepalive",
        "{}",
        '{"change":null}',
        '{"change":{}}',
        '{"change":"[]"}',
        "{'change':[]}",
    ]
    malformed += [
        payload[:-1],
        payload[: len(payload) // 2],
        f"{payload} x",
        payload * 2,
        f"[{payload}]",
        f"{payload},{payload}",
    ]
    return f" {payload}\n" if rng.random() < 0.65 else rng.choice(malformed)


def _generate_upload_line(rng: random.Random) -> str | None:
    def sample_field(valid: list[str], invalid: list[str]) -> str:
        return rng.choice(invalid if rng.random() < 0.1 else [*valid, "", " "])

    def sample_measure() -> str:
        valid = ["1.005", "-1.005", " 7 ", "99999999.994", "-0.001", "0001.5"]
        return sample_field(
            valid, ["99999999.995", "1e3", "+1", ".5", "5.", "NaN", "1\n", "１"]
        )

    valid_dates = [
        "2024-03-10 02:30:00",
        "2024-02-29 23:59:59.999999",
        "1969-12-31 23:59:59.0009",
    ]
    invalid_dates = [
        "2023-02-29 00:00:00",
        "2024-03-11",
        "2024-03-11 24:00:00",
        "2024-03-11 00:00:00.1234567",
    ]
    fields = [
        sample_field(
            ["1", " 2 ", "007", "11", "9" * 18], ["U1", "-5", "1" * 19, "\t1", "1\n"]
        ),
        sample_measure(),
        sample_measure(),
        sample_field(valid_dates, invalid_dates),
        sample_measure(),
        sample_measure(),
        sample_field(["a, b,c", "　估算", "😀" * 200], ["😀" * 201]),
    ]
    return rng.choice(
        [",".join(fields)] * 20 + [None, "", ";".join(fields), ",".join(fields[:6])]
    )
