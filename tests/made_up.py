"""Synthetic source data for tests, including intentionally malformed values."""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from searchtide.marts.intent import SCORE_COLUMNS
from searchtide.sources.schemas import SCHEMAS

NOON = datetime(2024, 1, 10, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Dates near the cutoff, both DST transitions, New Year and default batch boundaries. No December.
_DAYS = [
    date(2023, 10, 31),
    date(2023, 11, 1),
    date(2023, 11, 5),
    date(2023, 11, 6),
    date(2024, 1, 1),
    date(2024, 1, 24),
    date(2024, 1, 25),
    date(2024, 2, 7),
    date(2024, 2, 29),
    date(2024, 3, 1),
    date(2024, 3, 10),
    date(2024, 3, 11),
    date(2024, 3, 20),
]
# Chosen so that IDs concatenated from different values collide, including across devices.
_SESSIONS = ["s", "s", "s", "sa", "", None]
_DEVICES = ["d", "d", "d", "ad", "ad", "d1", "", "lone", None]
_TERMS = [
    *["pizza", "pizz"] * 6,
    *[
        "Pizza ",
        "  PIZZA",
        "apizza",
        "pizza\t",
        "pizza ",
        "sushi",
        "sushi",
        "sushi",
        "suhsi",
    ],
    *[
        "burger",
        "burger",
        "burgers",
        "burgerz",
        "burghers",
        "Phở",
        "🌮🌮🌮🌮",
        "🌮🌮🌮",
        "a",
        "",
    ],
    *[" ", None, 'milk, "eggs"\n\\' * 300],
]
_POSITIONS = [1, 1, 2, 3, 0, 62, 63, 64, 999, -5, 2**40, None]
_ORDERS = ["o1", "o2", "o3", "O1", "", "7", *(f"order-{index}" for index in range(150))]
_PROPERTIES = [
    *[f'{{"order_uuid": "{order}"}}' for order in _ORDERS + _ORDERS[:6] * 5],
    *[
        '{"order_uuid": 7}',
        '{"order_uuid": null}',
        '{"Order_UUID": "o1"}',
        "[]",
        "",
        None,
    ]
    * 3,
    *[
        '{"cart": {"order_uuid": "o1"}}',
        '[{"order_uuid": "o1"}]',
        "{'order_uuid': 'o1'}",
    ]
    * 3,
    *[
        '{"order_uuid": "o1", "items": [1',
        '{"order_uuid": "o1"} x',
        '{"order_uuid": "o1"}]',
    ]
    * 3,
]


def search(**overrides):
    """Build a search row that passes the search base filters, with optional overrides."""
    return {
        "search_event_id": 1,
        "search_event_start_ts": NOON,
        "session_id": "s",
        "device_id": "d",
        "search_term": "pizza",
        "search_type": "core_search",
        "experience": "primary",
        "num_results_on_submission": 5,
        "is_search_clicked": 0,
        "is_search_converted": 0,
        "loaded_at": NOON + timedelta(hours=1),
        **overrides,
    }


def make_checkout(order_uuid="o1", **overrides):
    """Build a checkout event attributed to search, with optional overrides."""
    return {
        "attribution_event_id": 1,
        "conversion_event_time": NOON,
        "device_id": "d",
        "conversion_event_session_id": "s",
        "product_feature": "Core Search",
        "conversion_event_label": "checkout_success",
        "conversion_event_properties": f'{{"order_uuid": "{order_uuid}"}}',
        "loaded_at": NOON + timedelta(hours=1),
        **overrides,
    }


def make_visit(**overrides):
    return {"event_date": NOON.date(), "device_id": "d", "loaded_at": NOON, **overrides}


def write_table(path, table_name, rows):
    pq.write_table(pa.Table.from_pylist(rows, _build_arrow_schema(table_name)), path)


def write_tables(source_dir, **tables):
    """Write all source tables and return the path. Omitted tables are empty, unset fields null."""
    for name in SCHEMAS:
        write_table(source_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(source_dir)


def generate_edge_case_tables(seed=7):
    """Generate small, low-cardinality tables with many ties, duplicates, nulls and collisions."""
    rng = random.Random(seed)
    tables = {
        "search_facts": [_generate_search(rng) for _ in range(2500)],
        "attribution_events": [_generate_checkout(rng) for _ in range(900)],
        "daily_visitors": [_generate_visit(rng) for _ in range(160)],
        "term_scores": [_generate_scores(rng) for _ in range(30)],
        "usage_archive": [
            _generate_archive_row(rng, "usage_archive") for _ in range(60)
        ],
        "dashboard_archive": [
            _generate_archive_row(rng, "dashboard_archive") for _ in range(60)
        ],
    }
    for rows in tables.values():
        rows.extend(rng.choices(rows, k=len(rows) // 10))
    amounts = [1250, 1250, 0, -300, 10**14, None, *range(100, 4000, 170)]
    stores = [
        (1, "Grocery"),
        (1, "Grocery"),
        (1, "Retail"),
        (11, "Pets"),
        (2, "Packages"),
    ]
    stores += [(3, "packages"), (4, None), (None, "Grocery")]
    return tables | {
        "deliveries": [
            {"delivery_id": index, "order_cart_uuid": order, "gov": rng.choice(amounts)}
            for index, order in enumerate(
                rng.choices([*_ORDERS, *["o1", None] * 40], k=300)
            )
        ],
        "districts": [
            {"district_id": index, "district_name": name}
            for index, name in enumerate(["Old Town", "Old Town", "Docks", None])
        ],
        "vertical_stores": [
            {"store_id": store, "business_line": line} for store, line in stores
        ],
    }


def _build_arrow_schema(table_name):
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    return pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )


def _generate_event_time(rng):
    """Return a time within a microsecond of a half-hour boundary near UTC or Pacific midnight."""
    midnight = datetime.combine(rng.choice(_DAYS), datetime.min.time())
    half_hours = rng.choice([0, 1, 2, 3, 4, 5, 6, 14, 15, 16, 17, 46, 47])
    return midnight + timedelta(
        minutes=30 * half_hours, microseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _generate_load_time(rng, event_time):
    return event_time + timedelta(
        hours=rng.choice([0, 1, 1, 1, 1, 40, -2, 24 * 9, 24 * 130])
    )


def _generate_typo(rng):
    term = rng.choice([term for term in _TERMS if term])
    index = rng.randrange(len(term) + 1)
    return term[:index] + rng.choice(["", "x", "🌮"]) + term[index + rng.randrange(3) :]


def _generate_search(rng):
    choice = rng.choice
    event_time = _generate_event_time(rng)
    types = [
        "Core_Search",
        "recent_store-suggest",
        "storesuggest",
        "bounced",
        "x_addon",
        None,
    ]
    return {
        "search_event_id": rng.randrange(600),
        "search_event_start_ts": choice([event_time] * 30 + [None]),
        "search_date": event_time.date(),
        "session_id": choice(_SESSIONS),
        "device_id": choice(_DEVICES),
        "parent_term": choice([None] * 4 + [choice(_TERMS)]),
        "search_query": choice(
            [None] * 12 + [f"rare term {rng.randrange(300)}", _generate_typo(rng)]
        ),
        "search_term": choice(_TERMS),
        "search_type": choice(["core_search"] * 14 + ["vertical_search"] * 5 + types),
        "suggestion_type": choice([None, None, "cuisine_filter"]),
        "is_search_clicked": choice([0, 0, 1, 1, 2, None]),
        "first_clicked_card_vertical_position": choice(_POSITIONS),
        "is_search_converted": choice([0, 0, 0, 1, None]),
        "first_converted_vertical_position": choice(_POSITIONS),
        "num_results_on_submission": choice([0, 8, 8, 30, -1, None]),
        "platform": choice(["ios", "ios", "ios", "iOS", None]),
        "search_origin": choice(["home"] * 5 + [None]),
        "country_name": choice(["Avalon"] * 5 + [None]),
        "region_name": choice(["North", "North", "South", None]),
        "submarket_name": choice(["Metro", "Metro", "Coast", None]),
        "district_id": choice([0, 1, 2, 3, 99, None]),
        "experience": choice(["primary"] * 20 + ["Primary", None]),
        "is_user_id_null": choice([0] * 6 + [1, None]),
        "loaded_at": _generate_load_time(rng, event_time),
    }


def _generate_checkout(rng):
    choice = rng.choice
    event_time = _generate_event_time(rng)
    return {
        "attribution_event_id": rng.randrange(200),
        "conversion_event_time": choice([event_time] * 30 + [None]),
        "device_id": choice(_DEVICES),
        "conversion_event_session_id": choice(_SESSIONS),
        "product_feature": choice(
            ["Core Search", "Autocomplete"] * 6 + ["core search", None]
        ),
        "conversion_event_label": choice(
            ["checkout_success"] * 12 + ["add_to_cart", None]
        ),
        "conversion_event_properties": choice(_PROPERTIES),
        "store_id": choice([1, 1, 1, 11, 11, 2, 3, 4, 5, None]),
        "loaded_at": _generate_load_time(rng, event_time),
    }


def _generate_visit(rng):
    event_time = _generate_event_time(rng)
    return {
        "event_date": event_time.date(),
        "device_id": rng.choice([*_DEVICES, "idle"]),
        "platform": rng.choice(["ios", "ios", None]),
        "district_name": rng.choice(["Docks", "Docks", None]),
        "submarket_name": "Metro",
        "loaded_at": _generate_load_time(rng, event_time),
    }


def _generate_scores(rng):
    scores = [0.0, 0.0, 0.0, 0.005, 0.7, 0.995, 1.0, 1.0, float("nan"), None]
    return {
        "search_term": rng.choice(_TERMS),
        **{name: rng.choice(scores) for name in SCORE_COLUMNS},
        "loaded_at": rng.choice([datetime(2024, 1, 1), datetime(2024, 3, 1)]),
    }


def _generate_archive_row(rng, table_name):
    values = {
        pa.date32(): [date(2023, 10, 30), *_DAYS[:2], date(2024, 1, 25)],
        pa.string(): ["ios"] * 8 + [None],
        pa.int32(): [0] * 9 + [1],
        pa.int64(): [0, 3, 3, 3, 3, None],
    }
    return {
        field.name: rng.choice(values[field.type])
        for field in _build_arrow_schema(table_name)
    }
