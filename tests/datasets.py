"""Shop datasets for the tests. All rows, including the corrupted ones, are synthetic."""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from orderlake.schema import COUNTRIES, ORDER_FIELDS

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_TYPED_ORDER_COLUMNS = {
    **dict.fromkeys(ORDER_FIELDS, _TEXT),
    "order_date": pa.date32(),
    "customer_id": _LONG,
    "product_id": _LONG,
    "quantity": pa.int32(),
    "price": pa.decimal128(10, 2),
    "loaded_at": _TIME,
}
_SCHEMAS = {
    "raw_orders": _TYPED_ORDER_COLUMNS,
    "staged_orders": _TYPED_ORDER_COLUMNS,
    "order_source": {
        "source_id": _LONG,
        "row_no": _LONG,
        **dict.fromkeys(ORDER_FIELDS, _TEXT),
    },
    "extract_runs": {
        "run_id": _LONG,
        "source_id": _LONG,
        "started_at": _TIME,
        "start_offset": _LONG,
        "rows_sent": _LONG,
        "next_offset": _LONG,
    },
    "repair_rules": {
        "rule_id": _LONG,
        **dict.fromkeys(["column_name", "rule_kind", "old_text", "new_text"], _TEXT),
    },
    "order_messages": {
        "partition_id": _LONG,
        "msg_offset": _LONG,
        "sent_at": _TIME,
        "payload": pa.binary(),
    },
    "consumer_commits": {
        "commit_id": _LONG,
        "group_name": _TEXT,
        "partition_id": _LONG,
        "next_offset": _LONG,
        "committed_at": _TIME,
    },
    "landed_files": {"file_key": _TEXT, "landed_at": _TIME, "body": _TEXT},
    "load_manifest": {
        "load_id": _LONG,
        "file_key": _TEXT,
        "listed_at": _TIME,
        "load_state": _TEXT,
    },
    "quality_rules": {
        "rule_name": _TEXT,
        "layer": _TEXT,
        "column_name": _TEXT,
        "rule_kind": _TEXT,
        "accepted_values": pa.list_(_TEXT),
        "max_bad_per_mille": pa.int32(),
    },
}

EDGE_CASE_TEXTS = [
    " padded ",
    " ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    '",',
    "back\\slash",
    "ends in\\",
    '\\"',
    "two\nlines",
    "\n",
    "cr\r\nlf",
    "\ttab",
    "#note",
    "}]",
    "null",
    "Zoë",
    "Zoë",
    "Ｕ",
    "\U0001f33f",
    " ",
]

# Maps each field to (typical values, edge-case values).
_FIELD_VALUES = {
    "customer_id": (
        [7] * 6 + list(range(8, 40)),
        [None, -3, 0, 100, 2**63 - 1, -(2**63)],
    ),
    "customer_name": (["Ada", "Ben"], [None, "", *EDGE_CASE_TEXTS]),
    "country": (COUNTRIES, [None, "", "us", " UK ", "\tUK", "UK", "unknown", "Peru"]),
    "product_id": ([9] * 4 + list(range(5, 20)), [None, -1, 2**63 - 1]),
    "product_category": (
        ["Books", "Toys", "Tools", "Games"],
        [None, "", "toys", "Toys ", "all"],
    ),
    "quantity": ([1, 1, 2, 3], [None, 0, -4, 2**31 - 1, -(2**31)]),
    "price": (
        [Decimal("5.00"), Decimal("12.50"), Decimal("99.99")],
        [None, None, Decimal("0.00"), Decimal("-7.25"), Decimal("99999999.99")],
    ),
    "payment_method": (
        ["Credit Card", "Credit Card", "Cash"],
        [None, "", "cash", "Cash "],
    ),
    "order_status": (
        ["Processing", "Processing", "Shipped", "Delivered", "Delivered", "Cancelled"],
        [None, "", "cancelled", "Cancelled ", "Returned"],
    ),
}

_MALFORMED_VALUES = {
    "transaction": ["T" * 21, "\U0001f33f" * 20],
    "order_date": [
        "2025-02-30",
        "0000-01-01",
        "2025-1-5",
        "2025-12-01 ",
        "2025-12-01\n",
    ],
    "customer_id": [
        "007",
        "+7",
        "7.0",
        "-",
        "9223372036854775808",
        "٧",
        "0" * 30 + "8",
    ],
    "quantity": ["two", "2147483648", " 1", "1e2", "-0"],
    "price": ["1,50", "1.", ".5", "1.505", "123456789", "00000001.5", "NaN"],
    "order_status": ["S" * 21],
}

_BROKEN_PAYLOADS = [
    None,
    b"",
    b" ",
    b"\xff{}",
    b"{",
    b"[]",
    b"null",
    b"7",
    b"{'a': 1}",
    b"{}{}",
]


_REPAIR_RULES = [
    ("price", "prefix", "+", None),
    ("price", "anywhere", ",", "."),
    ("price", "anywhere", "", "0"),
    ("price", "suffix", ".", ""),
    ("price", "whole", "1e2", "100"),
    ("quantity", "anywhere", " ", None),
    ("quantity", "suffix", ".0", None),
    ("quantity", "whole", "two", "2"),
    ("quantity", "whole", "2", "22"),
    ("quantity", "regex", ".*", "1"),
    ("customer_id", "prefix", None, "1"),
    ("order_date", "day_first", None, None),
    ("Price", "whole", "free", "0"),
]


def write_empty_dataset(output_dir):
    """Write a dataset in which every table is empty."""
    return _write(output_dir, dict.fromkeys(_SCHEMAS, ()))


def write_edge_case_dataset(output_dir, seed=1):
    """Write small tables with many nulls, ties, duplicates, extreme values and special strings."""
    rng = random.Random(seed)
    landed_files = [
        (f"f{n}", _random_timestamp(rng), _random_csv_body(rng)) for n in range(60)
    ]
    tables = {
        "raw_orders": _random_loads(rng, 900, datetime(2025, 12, 20)),
        "staged_orders": _random_loads(rng, 200, datetime(2026, 1, 1)),
        "order_source": [
            (source_id, row_no, *_random_text_order(rng).values())
            for source_id, row_numbers in {
                1: range(150),
                2: range(5, 900, 40),
                -3: [0],
            }.items()
            for row_no in row_numbers
        ],
        "extract_runs": [
            (
                run_id,
                rng.choice([1, 2, 9]),
                _random_timestamp(rng),
                rng.randrange(0, 200, 4),
            )
            + (rng.choice([-1, 0, 4, 8, 8]), rng.choice([None, 0, 30, 45, 140]))
            for run_id in range(90)
        ],
        "order_messages": [
            (partition, offset, _random_timestamp(rng), _random_payload(rng))
            for partition, offsets in {
                0: range(400),
                1: range(3, 90),
                1234: [7, 10**6],
            }.items()
            for offset in offsets
        ],
        "consumer_commits": [
            (
                commit_id,
                rng.choice(["landing", "Landing", "audit"]),
                rng.choice([0, 1, 5]),
            )
            + (
                rng.choice([0, 40, 80, 500]),
                _random_timestamp(rng).replace(minute=0, second=0),
            )
            for commit_id in range(25)
        ],
        "landed_files": landed_files,
        "load_manifest": [
            (rng.randrange(4), f"f{rng.randrange(70)}", _random_timestamp(rng))
            + (rng.choice(["loaded", "loaded", "Loaded", "failed", None]),)
            for _ in range(70)
        ],
        "quality_rules": [
            (f"rule {n}", rng.choice(["raw", "raw", "silver", "silver", "gold"]))
            + (rng.choice([*ORDER_FIELDS, "loaded_at", "Country"]),)
            + (
                rng.choice(
                    [
                        "not_null",
                        "unique",
                        "accepted_values",
                        "accepted_values",
                        "range",
                    ]
                ),
            )
            + (
                rng.choice(
                    [None, [], ["US", None, "1", "5.00", "7", "2025-12-30", ""]]
                ),
            )
            + (rng.choice([None, 0, 100, 1000, -1, 2**31 - 1]),)
            for n in range(40)
        ],
        "repair_rules": [
            (rule_id, *rule) for rule_id, rule in enumerate(_REPAIR_RULES)
        ][::-1],
    }
    return _write(output_dir, tables)


def _write(output_dir, tables):
    for name, rows in tables.items():
        schema = pa.schema(_SCHEMAS[name])
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def _random_timestamp(rng):
    """Sample a timestamp from a coarse grid, so that ties and exact 30-second gaps occur.

    One of the dates is the start of daylight saving time in the test session's time zone.
    """
    day = rng.choice(
        [datetime(2025, 3, 9), *(datetime(2025, 12, d) for d in (4, 11, 16, 21, 28))]
    )
    seconds = rng.choice([0, 0, 30, 60, 75, 105.000001, 200])
    return day + timedelta(hours=rng.choice([0, 2, 23]), seconds=seconds)


def _random_order(rng):
    txn_id = f"T{rng.randrange(600)}"
    recent_date = date(2026, 1, 10) - timedelta(days=rng.randrange(45))
    older_date = date(2025, 9, 30) - timedelta(days=rng.randrange(0, 500, 3))
    fields = {
        "transaction": rng.choice(
            [txn_id] * 16 + [None, "", txn_id.lower(), f"{txn_id} "]
        ),
        "order_date": rng.choice([recent_date] * 15 + [older_date] * 4 + [None]),
    }
    for name, (typical_values, edge_cases) in _FIELD_VALUES.items():
        fields[name] = rng.choice(edge_cases if rng.random() < 0.2 else typical_values)
    return fields


def _random_loads(rng, num_rows, start_time):
    """Generate order rows, including exact duplicates and versions that differ in one field."""
    orders = [_random_order(rng)]
    while len(orders) < num_rows:
        new_order = _random_order(rng)
        name = rng.choice(ORDER_FIELDS[1:])
        existing = rng.choice(orders)
        orders.append(
            rng.choice(
                [new_order] * 4 + [existing, {**existing, name: new_order[name]}]
            )
        )
    return [
        (*order.values(), start_time + timedelta(hours=rng.randrange(160)))
        for order in orders
    ]


def _random_text_order(rng):
    fields = {
        name: rng.choice([None, ""]) if value is None else str(value)
        for name, value in _random_order(rng).items()
    }
    if fields["transaction"] and rng.random() < 0.6:
        fields["transaction"] = f"T{rng.randrange(60)}"
    if rng.random() < 0.1:
        name = rng.choice(list(_MALFORMED_VALUES))
        fields[name] = rng.choice(_MALFORMED_VALUES[name])
    return fields


def _random_payload(rng):
    if rng.random() < 0.08:
        return rng.choice(_BROKEN_PAYLOADS)
    is_redelivery = rng.random() < 0.15
    fields = _random_text_order(
        random.Random(rng.randrange(5)) if is_redelivery else rng
    )
    schema_drifts = [
        {"quantity": 3},
        {"Country": "UK"},
        {"coupon_code": "X"},
        {"box": [{"price": "1"}]},
    ]
    entries = list({**fields, **rng.choice([{}] * 8 + schema_drifts)}.items())
    if rng.random() < 0.2:
        entries = rng.sample(entries, rng.choice([0, 10, 11]))
    return json.dumps(dict(entries), ensure_ascii=rng.random() < 0.5).encode()


def _random_csv_body(rng):
    edge_case_headers = [
        ORDER_FIELDS[::-1],
        ORDER_FIELDS[:-1],
        (*ORDER_FIELDS, "country", "note"),
    ]
    header = rng.choice([ORDER_FIELDS] * 12 + edge_case_headers)
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n")
    writer.writerow(header)
    for _ in range(rng.choice([0, 1, 1, 2, 6])):
        fields = _random_text_order(rng)
        values = [fields.get(name) for name in dict.fromkeys(header)] + ["UK"] * (
            len(header) > 11
        )
        writer.writerow(rng.choice([values] * 20 + [values[:3], []]))
    text = buffer.getvalue()
    return rng.choice([text] * 8 + ["", "\n\n" + text, text[:-1]])
