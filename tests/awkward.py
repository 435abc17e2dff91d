"""Generate random warehouse data that satisfies the schema constraints but is full of edge cases.

All data is synthetic, including the corrupted dump lines. Values come from short lists of boundary
cases, so ties and collisions are common. Batches move between products, timestamps disagree with
`seq` order, foreign keys are orphaned, and one hot product has about a third of all rows.
"""

import json
import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from functools import partial

from stockwarden.sources import schemas
from stockwarden.sources.schemas import STORED_TABLES, Table
from tests.tables import TODAY

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)
MIDNIGHT = datetime(2026, 1, 1, tzinfo=UTC)
ONE_MICROSECOND = timedelta(microseconds=1)

_NEVER_NULL_IN_FEEDS = ("seq", "event_ts", "sent_at", "op", "count_id", "counted_at")
_NEVER_NULL_IN_CHANGES = (
    "inventory_id",
    "product_id",
    "batch_number",
    "manufacturing_date",
)

_QUANTITY_VALUES = [*range(12), 0, 0, 5, 6, 20, 35, 60, -1, -7] * 4 + [INT_MAX, INT_MIN]
_RESERVED_VALUES = [0, 0, 0, 0, 1, 2, 5, 11, -3] * 5 + [INT_MAX, INT_MIN]
_STATUSES = ["AVAILABLE"] * 12 + [*schemas.STATUSES, "available", ""]
_COUNT_DATES = [TODAY + timedelta(days) for days in (-400, -91, -90, -1, 0, 30, 31, 75)]
_TIMES_OF_DAY = [
    timedelta(0),
    ONE_MICROSECOND,
    -ONE_MICROSECOND,
    timedelta(hours=1),
    timedelta(hours=13, seconds=0.5),
]

_CHOICES = {
    "product_id": [1] * 12 + [2, 3, 4] * 3 + list(range(-2, 14)) + [99],
    "inventory_id": [7] * 30 + list(range(-4, 130)),
    "alert_id": [3] * 60 + list(range(-5, 260)),
    "sku": [
        "ab-1",
        "AB-1",
        "ab-1 ",
        "Éa",
        "éA",
        "Ea",
        "",
        "s" * 50,
        *map(str, range(14)),
    ],
    "product_name": ["Fan", " Fan ", "O'Neil {x} 100%", "静音 🌀", ""],
    "category": list(schemas.CATEGORIES),
    "sub_category": ["small", ""],
    "seasonality": [*schemas.SEASONALITIES, "SUMMER", "SUMMER", "summer"],
    "unit_price": [
        Decimal(text) for text in ("0", "-2.50", "0.01", "19.99", "99999999.99")
    ],
    "weight_kg": [Decimal("0.25"), Decimal("999999.99")],
    "shelf_life_months": [0, 6, 12],
    "min_stock": [0, 5, 30],
    "max_stock": [-1, 0, 20, 60, 300],
    "reorder_point": [0, 1, 10, 15, 40, 75, 150, -5, INT_MAX],
    "seasonal_multiplier": [Decimal("1.00"), Decimal("1.50")],
    "lead_time_days": [0, 7, 60, -3],
    "last_review_date": _COUNT_DATES,
    "batch_number": [
        "lot-é",
        "LOT-É",
        "lot-é ",
        "",
        "🌀" * 50,
        *(f"L{n}" for n in range(8)),
    ],
    "manufacturing_date": [TODAY - timedelta(days) for days in range(-20, 400, 19)],
    "expiry_date": [
        TODAY + timedelta(days) for days in (-30, -1, 0, 1, 31, 59, 60, 61, 92, 400)
    ],
    "received_date": _COUNT_DATES,
    "warehouse_location": ["A-1-1", "A-2", "a-1-1", "ALL-1", "DOCK", "-1-1", ""],
    "transaction_type": ["SOLD"] * 10
    + ["RECEIVED", "RETURNED", *schemas.TRANSACTION_TYPES],
    "reference_number": ["", "so-1", "SO-1 ", *(f"SO-{n}" for n in range(90))],
    "notes": ["", "two\nlines", "🌀" * 3],
    "performed_by": ["picker", "Picker", "packer "],
    "counted_by": ["picker"],
    "resolved_by": ["picker", "packer", ""],
    "alert_type": [*schemas.ALERT_TYPES, "LOW_STOCK", "LOW_STOCK", "low_stock"],
    "severity": [*schemas.SEVERITIES, "CRITICAL", "CRITICAL", "URGENT", "critical"],
    "message": ["Low", ""],
    "recommended_action": ["Reorder"],
    "is_resolved": [True, False],
    "quantity_delta": [-1, -2, -3, -8, -40, 0, 2, 9] * 8 + [INT_MAX, INT_MIN],
    "physical_count": _QUANTITY_VALUES,
    "quantity": _QUANTITY_VALUES,
    "reserved_quantity": _RESERVED_VALUES,
    "status": _STATUSES,
    "last_physical_count": _COUNT_DATES,
    **{
        f"{prefix}_{suffix}": choices
        for prefix in ("old", "new", "set")
        for suffix, choices in (
            ("quantity", _QUANTITY_VALUES),
            ("reserved", _RESERVED_VALUES),
            ("status", _STATUSES),
            ("count_date", _COUNT_DATES),
        )
    },
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table and feed."""
    draw = random.Random(seed)
    make_rows = partial(_generate_rows, draw)
    make_feed = partial(_generate_feed, draw)
    alert_timestamps = _generate_timestamps(
        -366, -365, -120, -31, -30, -29, -3, -2, -1, 0, 1
    )
    alert_ids = draw.sample(range(-5, 260), 220)
    alerts = make_rows(
        schemas.ALERTS,
        alert_ids,
        created_at=alert_timestamps,
        resolved_at=alert_timestamps,
    )
    idle_stock = make_rows(schemas.INVENTORY, range(200, 215), product_id=[70, 71, 72])
    thresholds = make_rows(schemas.REORDER_POINTS, [*range(-1, 11), 99], reorder_id=[0])
    return {
        "products": make_rows(schemas.PRODUCTS, [*range(-2, 12), 70, 71, 72]),
        "reorder_points": [
            {**row, "reorder_id": n} for n, row in enumerate(thresholds)
        ],
        "inventory": make_rows(schemas.INVENTORY, range(-2, 110)) + idle_stock,
        "stock_ledger": _generate_ledger(draw),
        "alerts": [*alerts, {"alert_id": 270, "alert_type": "NEW_THIS_YEAR"}],
        "stock_changes": make_feed(
            schemas.STOCK_CHANGES, 450, 2**40, op=["UPDATE"] * 5 + ["INSERT"]
        ),
        "stock_updates": make_feed(schemas.STOCK_UPDATES, 200, 120),
        "batch_receipts": make_feed(
            schemas.BATCH_RECEIPTS,
            90,
            120,
            warehouse_location=["A-1", "B", "w" * 50, "w" * 51],
        ),
        "stock_counts": make_feed(schemas.STOCK_COUNTS, 50, 100),
        "alert_resolutions": make_feed(schemas.ALERT_RESOLUTIONS, 300, 1000),
        "catalog_requests": make_feed(
            schemas.CATALOG_REQUESTS,
            160,
            500,
            op=["UPSERT"] * 5 + ["DELETE"],
            sku=[*_CHOICES["sku"], "s" * 51, "new", "NEW", "ab-1", "ab-1"],
            product_name=["Fan"] * 6 + ["n" * 200, "n" * 201],
            category=["FILTER", "filter"] * 3 + ["FILTER "],
            unit_price=[Decimal("19.99")],
            shelf_life_months=[6],
            seasonality=["SUMMER", "summer"] * 3 + ["SPRING"],
        ),
        "import_records": _generate_dump(draw),
    }


def _generate_timestamps(*day_offsets: int) -> list[datetime]:
    return [
        MIDNIGHT + timedelta(day) + time
        for day in day_offsets
        for time in _TIMES_OF_DAY
    ]


def _generate_rows(
    draw: random.Random, table: Table, keys: Iterable[int], **special: list
) -> list[dict]:
    """Generate one random row per key. `special` overrides the default choices per column."""
    choices = {**_CHOICES, **special}
    default_timestamps = _generate_timestamps(-1, 0, 1, 2, 29, 30, 58, 59, 89, 90)
    non_null_columns = {field.name for field in table.fields if field.required} | {
        *_NEVER_NULL_IN_FEEDS
    }
    if table is schemas.STOCK_CHANGES:
        non_null_columns |= {*_NEVER_NULL_IN_CHANGES, "new_quantity"}

    def sample_value(name: str) -> object:
        if name not in non_null_columns and draw.random() < (
            0.7 if name.startswith("set_") else 0.1
        ):
            return None
        return draw.choice(choices.get(name, default_timestamps))

    key_column, *value_columns = table.columns
    return [
        {key_column: key, **{name: sample_value(name) for name in value_columns}}
        for key in keys
    ]


def _generate_feed(
    draw: random.Random, table: Table, size: int, spread: int, **special: list
) -> list[dict]:
    """Generate shuffled rows keyed in [-spread, spread), with duplicates and one hot key."""
    unique_rows = _generate_rows(
        draw, table, draw.sample(range(-spread, spread), size), **special
    )
    all_rows = (
        unique_rows
        + draw.choices(unique_rows, k=size // 5)
        + unique_rows[:1] * (size // 3)
    )
    return draw.sample(all_rows, len(all_rows))


def _generate_ledger(draw: random.Random) -> list[dict]:
    timestamps = _generate_timestamps(
        -800, -731, -500, -365, -200, -181, -180, -92, -90, -40, -28, -8, -7, -2, -1, 0
    )
    entries = _generate_rows(
        draw, schemas.STOCK_LEDGER, range(0, 1200, 2), created_at=timestamps
    )
    duplicates = [
        {**row, "transaction_id": 2001 + n} for n, row in enumerate(entries[:5] * 3)
    ]
    near_duplicates = [
        {**row, "transaction_id": -1 - n, "notes": "x"}
        for n, row in enumerate(entries[:8])
    ]
    bulk_orders = [
        {"transaction_id": 3000 + 100 * order + product, "product_id": product}
        | {"reference_number": f"BULK-{order}"}
        for order, size in enumerate((50, 45, 30, 25, 18, 3, 3, 2, 2))
        for product in draw.sample(range(55), size)
    ]
    last_sales = [
        {"transaction_id": 5000 + n, "product_id": 70 + n}
        | {"created_at": MIDNIGHT - timedelta(180) - n * ONE_MICROSECOND}
        for n in (0, 1)
    ]
    return entries + duplicates + near_duplicates + bulk_orders + last_sales


# Raw JSON values that are invalid, or valid but unusual, for some column types.
_EDGE_CASE_VALUES = (
    *(
        "null",
        '""',
        "true",
        '"TRUE"',
        "7",
        '"7"',
        '"007"',
        '" 7"',
        '"+7"',
        '"7\\n"',
        '"٧"',
        "7.5",
    ),
    *(
        '"7."',
        '"1e3"',
        "2147483648",
        "-2147483648",
        '"9223372036854775808"',
        '"9.995"',
        '"9.994"',
    ),
    *(
        '"99999999.995"',
        '"2024-02-29"',
        '"2025-02-29"',
        '"2025-1-1"',
        '"2025-01-01 24:00:00"',
    ),
    *(
        '"2025-09-28 02:50:00"',
        '"2025-01-01T10:00:00"',
        '"sold"',
        '" SOLD"',
        f'"{"é" * 51}"',
    ),
)


def _generate_dump(draw: random.Random) -> list[dict]:
    records = []
    for table in STORED_TABLES.values():
        ids = list(range(25))
        id_choices = dict.fromkeys(("product_id", "inventory_id", "reorder_id"), ids)
        for row in _generate_rows(draw, table, draw.choices(ids, k=70), **id_choices):
            json_fields = {
                name: json.dumps(value, default=_as_text) for name, value in row.items()
            }
            if draw.random() < 0.4:
                json_fields[draw.choice(table.columns)] = draw.choice(_EDGE_CASE_VALUES)
            if draw.random() < 0.3:
                del json_fields[draw.choice(table.columns)]
            json_fields["Quantity"] = '{"quantity": [1, null], "inventory_id": "}"}'
            line = (
                "{"
                + ", ".join(f'"{name}": {text}' for name, text in json_fields.items())
                + "}"
            )
            corrupted_lines = [
                line[:-1],
                line + "x",
                line + line,
                f"[{line}]",
                f" {line}\n",
                "",
                None,
            ]
            records.append(
                {
                    "target_table": draw.choice(
                        [table.name] * 30 + [table.name.upper(), "docks"]
                    ),
                    "payload": draw.choice([line] * 60 + corrupted_lines),
                }
            )
    return draw.sample(records, len(records))


def _as_text(value: object) -> str:
    return f"{value:%Y-%m-%d %H:%M:%S}" if isinstance(value, datetime) else str(value)
