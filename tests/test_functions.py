"""Edge-case tests for the CSV, JSON and casting expressions. All malformed input is synthetic."""

import csv
import io
import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import count_distinct, octet_length, spark_partition_id

from orderlake.functions.batch_keys import batch_key
from orderlake.functions.csv_text import (
    LARGE_FILE_BYTES,
    data_record_count,
    records_by_name,
    records_by_position,
)
from orderlake.functions.json_messages import decode_orders, encode_order
from orderlake.functions.validation import cast_and_validate_records
from orderlake.quality.schema_drift import schema_drift
from orderlake.schema import ORDER_FIELDS, ORDER_TEXT_DDL
from tests.datasets import EDGE_CASE_TEXTS
from tests.support import (
    HEADER,
    csv_body,
    csv_line,
    make_files_df,
    make_df,
    in_order,
    make_messages_df,
    payload,
    collect_rows,
    text_order,
    collect_values,
)

DECODE_STATES = {
    None: "no_payload",
    b"": "no_payload",
    b'{"country": "\xff"}': "bad_encoding",
    b'{"country": "\xed\xa0\x80"}': "bad_encoding",
    b" ": "bad_json",
    b"null": "bad_json",
    b'"text"': "bad_json",
    b'[{"country": "UK"}]': "bad_json",
    b"{'country': 'UK'}": "bad_json",
    b'{country: "UK"}': "bad_json",
    b'{"country": "UK",}': "bad_json",
    b'{"country": "UK"': "bad_json",
    b'{"country": "UK"} x': "bad_json",
    b'{"country": "UK"}{}': "bad_json",
    b'{"country": "UK"},{}': "bad_json",
    b'{"country": "UK"}}': "bad_json",
    b'{"country": "UK"}]': "bad_json",
    b'{"country": "U\nK"}': "bad_json",
    b'{"note": "\\q"}': "bad_json",
    b'{"price": NaN}': "bad_json",
    b'{"quantity": 01}': "bad_json",
    b"\xef\xbb\xbf{}": "bad_json",
    b"{}": "ok",
    b' \r\n\t{"country" : "}"} \n': "ok",
    b'{"_malformed": "x", "box": {"country": [1, {}]}}': "ok",
}


def test_csv_parser_round_trips_stdlib_writer_output(spark):
    rng = random.Random(3)
    fragments = [*EDGE_CASE_TEXTS, "", "", "plain"]
    records = [
        ["".join(rng.choices(fragments, k=2)) for _ in ORDER_FIELDS] for _ in range(300)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([ORDER_FIELDS, *records])
    files_df = make_files_df(spark, batch=buffer.getvalue())

    assert collect_rows(records_by_position(files_df), *ORDER_FIELDS) == in_order(
        records
    )
    assert files_df.select(data_record_count("body")).first()[0] == len(records)


def test_long_quoted_value_is_not_truncated(spark):
    name = 'a"\n,' * 100_000
    quoted_name = '"' + name.replace('"', '""') + '"'
    files_df = make_files_df(spark, batch=csv_body(csv_line(customer_name=quoted_name)))

    assert collect_values(records_by_name(files_df), "customer_name") == [name]


@pytest.mark.parametrize("read", [records_by_name, records_by_position])
def test_large_file_is_parsed_across_multiple_partitions(spark, read):
    lines = [
        csv_line(f"T{n}", customer_name="x" * 1000)
        for n in range(LARGE_FILE_BYTES // 1000)
    ]
    files_df = make_files_df(
        spark, large=csv_body(*lines), small=csv_body(csv_line("S"))
    )
    records_df = read(files_df.withColumn("size_bytes", octet_length("body")))
    counts_df = records_df.groupBy(spark_partition_id()).agg(
        count_distinct("transaction")
    )

    assert sum(count for _, count in counts_df.collect()) == len(lines) + 1
    assert max(count for _, count in counts_df.collect()) < len(lines) / 4


def test_columns_are_mapped_by_header_per_file(spark):
    files_df = make_files_df(
        spark,
        reordered="country,note,transaction\nUK,x,T1,surplus\n\nUS\n",
        repeated="transaction,Country,transaction\nfirst,UK,last",
        header_only=HEADER,
        empty="",
    )

    assert collect_rows(
        records_by_name(files_df), "file_key", "transaction", "country"
    ) == in_order(
        [
            ("reordered", "T1", "UK"),
            ("reordered", None, "US"),
            ("repeated", "last", None),
        ]
    )


def test_decode_accepts_only_a_single_valid_json_object(spark):
    rows = (
        decode_orders(make_messages_df(spark, DECODE_STATES))
        .orderBy("msg_offset")
        .collect()
    )

    assert dict(zip(DECODE_STATES, (row.decode_state for row in rows))) == DECODE_STATES
    assert all(row.country is None for row in rows if row.decode_state != "ok")


def test_json_keys_are_case_sensitive_and_duplicates_use_last_value(spark):
    message = (
        rb'{"Country":"UK","price":"1","price":null,"quantity":7,"transaction":""}'
    )
    decoded_df = decode_orders(make_messages_df(spark, [message]))

    assert collect_rows(decoded_df, "country", "price", "quantity", "transaction") == [
        (None, None, "7", "")
    ]


def test_strict_decode_error_includes_partition_and_offset(spark):
    assert decode_orders(make_messages_df(spark, [payload()]), strict=True).count() == 1
    with pytest.raises(PySparkException, match="partition 0, offset 1: bad_json"):
        decode_orders(
            make_messages_df(spark, [payload(), b"{bad"]), strict=True
        ).count()


def test_encode_preserves_text_and_key_order_and_writes_null_as_empty_string(spark):
    orders = [
        text_order(customer_name=text, price=None) for text in [*EDGE_CASE_TEXTS, "\0"]
    ]
    payloads = make_df(spark, orders, ORDER_TEXT_DDL).select(encode_order()).collect()

    assert [list(json.loads(row[0]).items()) for row in payloads] == [
        list({**order, "price": ""}.items()) for order in orders
    ]


def test_schema_drift_uses_last_value_of_duplicate_key(spark):
    suffixes = [
        b', "price": 5}',
        b', "price": 5, "price": "5"}',
        b', "price": null}',
        b', "price": {"a": 1, "a": 2}}',
        b', "note": 1, "note": 2}',
    ]
    drift_df = schema_drift(
        make_messages_df(spark, [payload()[:-1] + s for s in suffixes])
    )

    assert collect_rows(drift_df, "field_name", "issue", "messages") == [
        ("note", "unexpected", 1),
        ("price", "not_string", 2),
        ("price", "null_value", 1),
    ]


@pytest.mark.parametrize(
    ("field", "accepted", "rejected"),
    [
        (
            "order_date",
            {"2024-02-29": date(2024, 2, 29), "0001-01-01": date.min, "": None},
            [
                "2025-02-29",
                "0000-01-01",
                "2025-1-05",
                "2025-01-05\n",
                "2025-01-05T10:00",
            ],
        ),
        (
            "customer_id",
            {"007": 7, "-9223372036854775808": -(2**63), None: None},
            ["+7", " 7", "7.0", "-", "9223372036854775808", "٧"],
        ),
        ("quantity", {"2147483647": 2**31 - 1, "-0": 0}, ["2147483648", "two", "1e2"]),
        (
            "price",
            {"99999999.99": Decimal("99999999.99"), "-1.5": Decimal("-1.50")},
            ["1,50", "1.", ".5", "1.505", "000000001", "NaN"],
        ),
        (
            "transaction",
            {"\U0001f33f" * 20: "\U0001f33f" * 20, " ": " "},
            ["T" * 20 + " "],
        ),
    ],
)
def test_cast_accepts_only_strictly_formatted_values(spark, field, accepted, rejected):
    records = [{**text_order(), field: text} for text in [*accepted, *rejected]]
    typed_df = cast_and_validate_records(
        make_df(spark, records, ORDER_TEXT_DDL)
    ).select("reject_reason", field)

    expected = [(None, value) for value in accepted.values()] + [(field, None)] * len(
        rejected
    )
    assert list(map(tuple, typed_df.collect())) == expected


def test_batch_key_zero_pads_without_truncating_and_ignores_session_timezone(spark):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30, 22, 999_999)
    batches_df = make_df(
        spark, [(7, 12345, dst_gap_timestamp)], "p long, b long, t timestamp_ntz"
    )

    assert batches_df.select(batch_key("p", "b", "t")).first()[0] == (
        "orders/p007/year_2025_month_03_day_09_batch_20250309_023022_12345.csv"
    )
