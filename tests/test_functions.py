"""Tests for the timestamp, sender and text column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, DateType, LongType, TimestampNTZType

from doorstep.functions import clock
from doorstep.functions.arrival import is_early, is_late, is_on_time
from doorstep.functions.senders import (
    COURIER,
    CUSTOMER,
    UNIDENTIFIED,
    sender_type,
    sender_type_by_app,
)
from doorstep.functions.text import normalize_code, parse_strict


def evaluate(spark, *expressions, **columns):
    df = (
        spark.range(1)
        .withColumns({name: lit(value) for name, value in columns.items()})
        .select(*expressions)
    )
    return tuple(df.first())


def time(text):
    return lit(text).cast("timestamp_ntz")


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        ("2022-10-03 08:00:47.9", "2022-10-03 08:00:49.1", 2),
        ("2022-10-03 08:00:47.1", "2022-10-03 08:00:47.9", 0),
        ("1969-12-31 23:59:59.5", "1970-01-01 00:00:00.1", 1),
        ("2022-10-02 01:59:59", "2022-10-02 03:00:00", 3601),
        ("2022-10-03 08:00:00", None, None),
    ],
    ids=[
        "across a second",
        "within a second",
        "across 1970",
        "across a clock change",
        "no end",
    ],
)
def test_seconds_between_floors_timestamps_before_subtracting(
    spark, start, end, expected
):
    assert evaluate(spark, clock.seconds_between(time(start), time(end))) == (expected,)


@pytest.mark.parametrize(
    "text",
    ["1901-02-03 04:05:06.000007", "2022-10-02 02:30:00", "9999-12-31 23:59:59.999999"],
)
def test_epoch_micros_round_trip(spark, text):
    assert evaluate(
        spark, clock.from_epoch_micros(clock.epoch_micros(time(text))) == time(text)
    ) == (True,)


def test_end_of_sunday_belongs_to_week_starting_previous_monday(spark):
    end_of_sunday = time("2022-10-02 23:59:59.999999")
    periods = evaluate(
        spark,
        clock.to_day(end_of_sunday),
        clock.week_start(end_of_sunday),
        clock.month_start(end_of_sunday),
    )
    assert periods == (date(2022, 10, 2), date(2022, 9, 26), date(2022, 10, 1))


def test_day_range_includes_start_and_excludes_end(spark):
    day_range = clock.DayRange(date(2022, 10, 1), date(2022, 10, 3))
    boundaries = [
        "2022-09-30 23:59:59.999999",
        "2022-10-01",
        "2022-10-02 23:59:59.999999",
        "2022-10-03",
    ]
    assert evaluate(
        spark, *[day_range.covers(time(boundary)) for boundary in boundaries]
    ) == (False, True, True, False)
    assert day_range.days() == [date(2022, 10, 1), date(2022, 10, 2)]


def test_day_range_cannot_be_empty():
    with pytest.raises(ValueError, match="must come after"):
        clock.DayRange(date(2022, 10, 1), date(2022, 10, 1))


@pytest.mark.parametrize(
    ("sender", "courier", "customer", "expected"),
    [
        (1, 1, 2, COURIER),
        (1, 1, 1, COURIER),
        (2, 1, 2, CUSTOMER),
        (2, None, 2, CUSTOMER),
        (3, 1, 2, UNIDENTIFIED),
        (None, None, None, UNIDENTIFIED),
    ],
)
def test_sender_type_classifies_by_id(spark, sender, courier, customer, expected):
    assert evaluate(
        spark, sender_type(), from_id=sender, courier_id=courier, customer_id=customer
    ) == (expected,)


@pytest.mark.parametrize(
    ("app", "expected"),
    [
        ("COURIER lite", COURIER),
        ("customer", CUSTOMER),
        (" Courier", UNIDENTIFIED),
        ("cuſtomer", UNIDENTIFIED),
    ],
)
def test_sender_type_by_app_ignores_only_ascii_case(spark, app, expected):
    assert evaluate(spark, sender_type_by_app(), sender_app_type=app) == (expected,)


@pytest.mark.parametrize(
    ("received", "expected"),
    [
        ("07:59:59.999999", (True, False, False)),
        ("08:00:00", (False, True, False)),
        ("09:00:00", (False, True, False)),
        ("09:00:00.000001", (False, False, True)),
    ],
)
def test_classifies_arrival_as_early_on_time_or_late(spark, received, expected):
    sent_at = time("2022-10-03 08:00:00")
    predicates = is_early(sent_at), is_on_time(sent_at), is_late(sent_at)
    assert (
        evaluate(spark, *predicates, received_at=time(f"2022-10-03 {received}"))
        == expected
    )


@pytest.mark.parametrize(
    ("code", "expected"), [(" aß ", "ASS"), ("\tab", "\tAB"), ("  ", None), ("", None)]
)
def test_normalize_code(spark, code, expected):
    assert evaluate(spark, normalize_code(lit(code))) == (expected,)


@pytest.mark.parametrize(
    ("data_type", "good", "value", "bad"),
    [
        (
            LongType(),
            "-9223372036854775808",
            -(2**63),
            [" 1", "1.0", "1\n", "9223372036854775808", "١"],
        ),
        (
            DateType(),
            "2024-02-29",
            date(2024, 2, 29),
            ["2023-02-29", "2022-1-01", "2022-01", "2022-01-01 00:00"],
        ),
        (
            TimestampNTZType(),
            "2022-10-02T02:30:00.5",
            datetime(2022, 10, 2, 2, 30, 0, 500_000),
            [
                "2022-10-02",
                "2022-10-02 24:00:00",
                "2022-10-02 23:59:60",
                "2022-10-02 02:30:00Z",
            ],
        ),
    ],
)
def test_parse_strict_accepts_only_canonical_format(spark, data_type, good, value, bad):
    parsed = evaluate(
        spark, *[parse_strict(lit(text), data_type) for text in (good, *bad)]
    )
    assert parsed == (value, *[None] * len(bad))


def test_parse_strict_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="no text form"):
        parse_strict(lit("[]"), ArrayType(LongType()))
