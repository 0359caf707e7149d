"""Tests for reading databases, data lake folders, CSV files and JSON payloads. All malformed input is synthetic."""

import json
import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from doorstep.functions.clock import DayRange
from doorstep.schemas import (
    DATE_PARTITION,
    DESCRIPTOR_SCHEMA,
    MESSAGE_COLUMNS,
    MESSAGE_SCHEMA,
    ORDER_SCHEMA,
)
from doorstep.session import settings_applied
from doorstep.sources.bootstrap import DECLARED_ORDER_TABLE, bootstrap_table
from doorstep.sources.csv_files import read_csv_files
from doorstep.sources.files import ParquetSource, read_lake_folder, write_lake_folder
from doorstep.sources.payloads import decode_payloads
from doorstep.storage.scratch import unique_token
from doorstep.streaming.queries import stream_payloads_to_bronze
from tests.support import (
    parse_timestamp,
    to_multiset,
    get_physical_plan,
    create_df,
    order,
    run_sql,
    table,
)

# The first timestamp is the last instant before the DST gap: the test database cannot store the hour its JVM skips.
ORDERS = [
    order(-(2**62), "2022-10-02 01:59:59.999999", " é "),
    order(2**62, "2022-10-03 00:00:00", ""),
    order(5, "2022-10-03 23:59:59.999999", None),
    order(5, "2022-10-03 23:59:59.999999", None),
    order(None, "2022-10-04 00:00:00"),
    order(6, None),
]


@pytest.fixture(scope="module")
def database_url(spark):
    """Load orders into in-memory Derby and return its URL. Timestamps are sent as strings to avoid time zone conversion."""
    url = f"jdbc:derby:memory:{unique_token()};create=true"
    table_name = '"shop"."orders"'
    orders_df = create_df(spark, ORDERS, ORDER_SCHEMA)
    creation_time = col("creation_time")
    orders_df.filter(creation_time.isNull()).write.jdbc(url, table_name)
    orders_df.filter(creation_time.isNotNull()).withColumn(
        "creation_time", creation_time.cast("string")
    ).write.jdbc(url, table_name, "append")
    orders_df.limit(0).write.jdbc(url, '"shop"."nothing"')
    orders_df.select("city_code").write.jdbc(url, '"shop"."cities"')
    return url


def test_parquet_source_supports_directory_per_schema(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/shop/numbers.parquet")
    assert (
        ParquetSource(f"{tmp_path}/{{schema}}").read(spark, "shop", "numbers").count()
        == 3
    )


def test_read_lake_folder_discovers_and_prunes_date_partitions(spark, tmp_path):
    write_lake_folder(
        create_df(spark, ORDERS, ORDER_SCHEMA),
        str(tmp_path),
        "shop/orders",
        "creation_time",
    )
    recent_df = read_lake_folder(spark, str(tmp_path), "shop/orders").filter(
        col(DATE_PARTITION) >= "2022-10-04"
    )
    assert to_multiset(recent_df) == to_multiset(
        [(*ORDERS[4].values(), date(2022, 10, 4))]
    )
    assert re.search(
        rf"PartitionFilters: \[[^]]*{DATE_PARTITION}", get_physical_plan(recent_df)
    )


def test_bootstrap_casts_strings_and_skips_existing_table(spark, warehouse):
    schema = "order_id string, city_code string, creation_time string"
    first_df = table(
        spark, schema, [("1", " ABCD", "2022-10-03T08:00:00.5"), (None, None, None)]
    )
    second_df = table(spark, schema, [("2", "AB", "2022-10-03 09:00:00")] * 2)
    assert bootstrap_table(
        warehouse, "shop.orders", [first_df, second_df], DECLARED_ORDER_TABLE
    )
    assert not bootstrap_table(
        warehouse, "shop.orders", [second_df], DECLARED_ORDER_TABLE
    )
    expected = [
        (1, " AB", parse_timestamp("08:00:00.5")),
        (None, None, None),
        *[(2, "AB", parse_timestamp("09:00"))] * 2,
    ]
    assert to_multiset(warehouse.read("shop.orders")) == to_multiset(expected)


HEADER = '"order_id","p_creation_month"'
VALID_LINES = {
    '"1","2022-10-01"': (1, date(2022, 10, 1)),
    "-2,2022-10-31": (-2, date(2022, 10, 31)),
    '"",""': (None, None),
    ",": (None, None),
    '"9223372036854775807",': (2**63 - 1, None),
}
INVALID_LINES = {
    HEADER: "bad order_id",
    '"9223372036854775808",""': "bad order_id",
    '" 1","2022-10-01"': "bad order_id",
    '"1,2","2022-10-01"': "bad order_id",
    '"1","2022-02-30"': "bad p_creation_month",
    '"1","01/10/2022"': "bad p_creation_month",
    '"1"': "not 2 cells",
    '"1","2022-10-01",""': "not 2 cells",
    '"1","2022-10-01': "not 2 cells",
    " ": "not 2 cells",
}


def test_each_csv_line_has_one_outcome_across_file_splits(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\r\n".join([HEADER, *VALID_LINES, "", *INVALID_LINES]) + "\r\n"
    )
    (tmp_path / "b.csv").write_text(HEADER)
    with settings_applied(spark, {"spark.sql.files.maxPartitionBytes": "64"}):
        lines = read_csv_files(spark, str(tmp_path), DESCRIPTOR_SCHEMA).collect()
    assert {
        line.line_text: line[:2] for line in lines if line.outcome == "loaded"
    } == VALID_LINES
    assert {
        line.line_text: line.reason for line in lines if line.outcome == "rejected"
    } == INVALID_LINES
    other_outcomes = sorted(
        line.outcome for line in lines if line.outcome not in ("loaded", "rejected")
    )
    assert other_outcomes == ["header", "header", "skipped"]


NON_OBJECT_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "[{}]",
    '{"order_id": 1',
    "{'order_id': 1}",
]
NON_OBJECT_PAYLOADS += [
    '{"order_id": 1} x',
    "{} {}",
    "{},{}",
    "{}]}",
    '{"x": NaN}',
    '{"order_id": 01}',
    '{"order_id": 1,}',
]
INVALID_FIELD_VALUES = {
    "order_id": ["1", "", 1.0, 2**63, True, [1], {"id": 1}],
    "chat_started_by_message": ["true", 1],
    "order_stage": [5, False, ["A"], {}],
    "message_sent_time": [
        1664784000,
        "",
        "2022-10-03",
        "2022-02-30 08:00:00",
        "2022-10-03T08:00:00Z",
    ],
}
VALID_FIELD_VALUES = [
    {},
    {
        "order_id": -(2**63),
        "order_stage": "",
        "sender_app_type": None,
        "chat_started_by_message": False,
    },
    {
        "Order_Id": "other case",
        "flaw": 1,
        "_seal": [],
        "items": {"order_id": "nested"},
        "order_stage": ' "é"\n😀 ',
    },
    {
        "message_sent_time": "2022-10-02T02:30:00.000001",
        "order_stage": "null",
        "sender_app_type": "12",
    },
]


def decode_payload_in_python(payload: str | None) -> tuple | None:
    """Parse a payload with Python's JSON parser and return its message fields, or None if it is invalid."""
    python_types = {"bigint": int, "boolean": bool, "string": str, "timestamp_ntz": str}
    try:
        document = json.loads(payload, parse_constant=int)
        values = [document.get(name) for name in MESSAGE_COLUMNS]
        for value, field in zip(values, MESSAGE_SCHEMA, strict=True):
            if type(value) not in (
                type(None),
                python_types[field.dataType.simpleString()],
            ):
                return None
            if isinstance(value, int) and not -(2**63) <= value < 2**63:
                return None
        *other_values, sent_at = values
        if sent_at is not None and not re.fullmatch(
            r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?", sent_at
        ):
            return None
        return *other_values, sent_at and datetime.fromisoformat(sent_at)
    except (TypeError, ValueError, AttributeError):
        return None


def test_payload_must_be_single_json_object_matching_schema(spark):
    valid_payloads = [
        json.dumps(document, indent=1) + " " for document in VALID_FIELD_VALUES
    ]
    invalid_payloads = NON_OBJECT_PAYLOADS + [
        json.dumps({name: value})
        for name, values in INVALID_FIELD_VALUES.items()
        for value in values
    ]
    decoded_df = decode_payloads(
        table(
            spark,
            "payload string",
            [(text,) for text in valid_payloads + invalid_payloads],
        ),
        MESSAGE_SCHEMA,
    )
    valid_df = decoded_df.filter(col("reason").isNull()).drop("reason")
    assert to_multiset(valid_df) == to_multiset(
        (text, *decode_payload_in_python(text)) for text in valid_payloads
    )
    assert decoded_df.count() == len(valid_payloads + invalid_payloads)


def test_invalid_payload_has_rejection_reason(spark):
    expected_reasons = {
        "[]": "not one JSON object",
        '{"to_id": "1"}': "bad integer or boolean",
        '{"order_stage": 1}': "bad order_stage",
        '{"message_sent_time": "noon"}': "bad message_sent_time",
    }
    decoded_df = decode_payloads(
        table(spark, "payload string", [(text,) for text in expected_reasons]),
        MESSAGE_SCHEMA,
    )
    assert dict(decoded_df.select("payload", "reason").collect()) == expected_reasons


def test_streamed_payloads_match_python_reference_decoder(spark, data_dir):
    expected = [
        (
            record["feed_offset"],
            record["received_at"],
            *fields,
            fields[-1] and fields[-1].date(),
        )
        for record in run_sql(data_dir, "FROM message_payloads").to_pylist()
        if (fields := decode_payload_in_python(record["payload"]))
    ]
    assert to_multiset(stream_payloads_to_bronze(spark, data_dir)) == to_multiset(
        expected
    )


def test_csv_lines_are_neither_shuffled_nor_sorted(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n1,2022-10-01\n")
    plan = get_physical_plan(read_csv_files(spark, str(tmp_path), DESCRIPTOR_SCHEMA))
    assert "Window" not in plan and not re.search(
        r"\) (Exchange|Sort)\nInput.*(line_text|value)", plan
    )


def test_unknown_fields_are_ignored_within_parser_depth_and_number_length_limits(spark):
    extra_values = [
        "[" * 900 + "]" * 900,
        "9" * 900,
        "[" * 1200 + "]" * 1200,
        "9" * 1200,
    ]
    payloads_df = table(
        spark,
        "payload string",
        [(f'{{"order_id": 1, "extra": {extra}}}',) for extra in extra_values],
    )
    reasons = [
        row.reason for row in decode_payloads(payloads_df, MESSAGE_SCHEMA).collect()
    ]
    assert reasons == [None, None, "not one JSON object", "not one JSON object"]
