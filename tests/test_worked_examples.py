"""Edge-case tests for each exact report and audit, using small inputs and hand-computed expected results.

All orders and messages are synthetic. Times without a date default to Monday, 3 October 2022.
"""

from datetime import date, timedelta

import pytest

from doorstep.functions.senders import COURIER, CUSTOMER, UNIDENTIFIED
from doorstep.plans import queries as plans
from doorstep.quality import queries as quality
from doorstep.reports import queries as reports
from tests.messy_tables import write_tables
from tests.support import COURIER_ID, parse_timestamp, to_multiset, message, order

MONDAY = date(2022, 10, 3)
TUESDAY = date(2022, 10, 4)
SEPTEMBER = date(2022, 9, 1)
OCTOBER = date(2022, 10, 1)
NOVEMBER = date(2022, 11, 1)
UNKNOWN_SENDER_ID = 99


@pytest.fixture
def result(spark, tmp_path):
    return lambda query, **tables: to_multiset(
        query(spark, write_tables(tmp_path, tables))
    )


def make_answered_chat(order_id: int, delay_seconds: int) -> list[dict]:
    return [
        message(order_id, "08:00"),
        message(
            order_id,
            str(parse_timestamp("08:00") + timedelta(seconds=delay_seconds)),
            COURIER_ID,
        ),
    ]


def descriptors(*rows: tuple) -> list[dict]:
    return [
        {"order_id": order_id, "p_creation_month": month} for order_id, month in rows
    ]


def test_rolling_contact_rate_covers_current_and_previous_six_calendar_days(result):
    orders = [
        order(1, "08:00"),
        order(None, "2022-10-09 08:00"),
        order(3, "2022-10-10 08:00"),
        order(1, None),
    ]
    actual = result(
        reports.city_daily_contact_rate,
        delivery_orders=orders,
        chat_messages=[message(1, None, None)],
    )
    later_rows = [
        ("AAA", date(2022, 10, 9), 1, 0, 0.0, 0.5),
        ("AAA", date(2022, 10, 10), 1, 0, 0.0, 0.0),
    ]
    assert actual == to_multiset([("AAA", MONDAY, 1, 1, 1.0, 1.0), *later_rows])


def test_cube_distinguishes_null_city_from_subtotal(result):
    orders = [order(1, "08:00", None), order(1, "08:00", None), order(2, "08:00")]
    null_city_metrics = (2, 2, 2, 2, 30.0)
    known_city_metrics = (1, 0, 0, 0, None)
    total_metrics = (3, 2, 2, 2, 30.0)
    assert result(
        reports.contact_cube,
        delivery_orders=orders,
        chat_messages=make_answered_chat(1, 30),
    ) == to_multiset(
        [
            *[
                ("city_month", None, OCTOBER, *null_city_metrics),
                ("city_month", "AAA", OCTOBER, *known_city_metrics),
            ],
            *[
                ("city", None, None, *null_city_metrics),
                ("city", "AAA", None, *known_city_metrics),
            ],
            *[
                ("month", None, OCTOBER, *total_metrics),
                ("total", None, None, *total_metrics),
            ],
        ]
    )


def test_delay_percentiles_are_discrete_and_one_minute_threshold_is_inclusive(result):
    delays = [10, 60, 61, 500]
    orders = [order(n, "08:00") for n in delays]
    messages = [msg for n in delays for msg in make_answered_chat(n, n)]
    actual = result(
        reports.response_delay_percentiles,
        delivery_orders=orders,
        chat_messages=messages,
    )
    assert actual == to_multiset([("AAA", 4, 60, 500, 500, 0.5)])


def test_null_timestamp_sorts_first_and_last_stage_ignores_nulls(result):
    messages = [
        message(1, None, UNKNOWN_SENDER_ID, order_stage="A"),
        message(1, "08:00"),
        *make_answered_chat(2, 0),
    ]
    orders = [
        order(1, None),
        order(2, None),
        order(2, None),
        order(2, None),
        order(3, None),
    ]
    actual = result(
        reports.last_stage_by_first_sender,
        delivery_orders=orders,
        chat_messages=messages,
    )
    assert actual == to_multiset([("A", 0, 0, 1, 0.25), (None, 3, 0, 0, 0.75)])


def test_top_ten_slowest_breaks_ties_by_lowest_order_id(result):
    orders = [order(n, "08:00") for n in range(11)] * 2
    messages = [msg for n in range(11) for msg in make_answered_chat(n, n // 10)]
    expected = [
        ("AAA", OCTOBER, 1, 10, 1),
        *[("AAA", OCTOBER, n + 2, n, 0) for n in range(9)],
    ]
    assert result(
        reports.slowest_conversations_per_city,
        delivery_orders=orders,
        chat_messages=messages,
    ) == to_multiset(expected)


def test_growth_is_null_when_previous_month_has_no_orders(result):
    rows = descriptors(
        (1, date(2022, 8, 31)), (2, SEPTEMBER), (None, date(2022, 9, 30)), (3, NOVEMBER)
    )
    expected = [
        (SEPTEMBER, 2, 2, None, None),
        (OCTOBER, 0, 2, 2, -1.0),
        (NOVEMBER, 1, 3, 0, None),
    ]
    assert result(reports.monthly_order_growth, order_descriptors=rows) == to_multiset(
        expected
    )


def test_monthly_order_count_is_limited_to_earliest_500_dates(result):
    days = [SEPTEMBER + timedelta(offset) for offset in range(501)]
    rows = descriptors(*[(1, day) for day in reversed(days)])
    assert result(plans.monthly_order_count, order_descriptors=rows) == to_multiset(
        (day, 1) for day in days[:500]
    )


def test_messages_with_equal_timestamps_share_last_known_stage(result):
    messages = [message(1, "08:00", order_stage="B"), message(1, "08:00", COURIER_ID)]
    messages += [message(1, "09:00", order_stage="A")]
    assert result(reports.message_timeline, chat_messages=messages) == to_multiset(
        [
            (
                1,
                parse_timestamp("08:00"),
                COURIER,
                None,
                COURIER,
                parse_timestamp("08:00"),
                "B",
                "A",
            ),
            (
                1,
                parse_timestamp("08:00"),
                CUSTOMER,
                "B",
                COURIER,
                parse_timestamp("09:00"),
                "B",
                "A",
            ),
            (1, parse_timestamp("09:00"), CUSTOMER, "A", COURIER, None, "A", "A"),
        ]
    )


CROSSING_MESSAGES = [
    message(1, "07:00", UNKNOWN_SENDER_ID),
    message(1, "08:00:00.9"),
    message(1, "08:00:02.1"),
    message(1, "08:00:02.1", COURIER_ID),
]


def test_count_before_reply_excludes_messages_at_reply_timestamp(result):
    actual = result(reports.first_reply_by_other_side, chat_messages=CROSSING_MESSAGES)
    assert actual == to_multiset(
        [
            (
                1,
                CUSTOMER,
                parse_timestamp("08:00:00.9"),
                parse_timestamp("08:00:02.1"),
                2,
                1,
            )
        ]
    )


def test_courier_sorts_first_on_timestamp_tie_and_splits_customer_turn(result):
    start_ts = parse_timestamp("08:00:00.9")
    tied_ts = parse_timestamp("08:00:02.1")
    expected = [(1, 1, CUSTOMER, start_ts, start_ts, 1, None)]
    expected += [
        (1, 2, COURIER, tied_ts, tied_ts, 1, 2),
        (1, 3, CUSTOMER, tied_ts, tied_ts, 1, 0),
    ]
    assert result(
        reports.conversation_turns, chat_messages=CROSSING_MESSAGES
    ) == to_multiset(expected)


def test_gap_of_exactly_30_minutes_continues_session(result):
    messages = [
        message(1, "08:00"),
        message(1, "08:30", COURIER_ID),
        message(1, "09:00:00.000001", None),
    ]
    first_session = (
        1,
        1,
        parse_timestamp("08:00"),
        parse_timestamp("08:30"),
        2,
        CUSTOMER,
    )
    second_session = (
        1,
        2,
        parse_timestamp("09:00:00.000001"),
        parse_timestamp("09:00:00.000001"),
        1,
        UNIDENTIFIED,
    )
    assert result(reports.chat_sessions, chat_messages=messages) == to_multiset(
        [first_session, second_session]
    )


def test_stage_transitions_compare_normalized_names(result):
    stages = ["a", " A ", " ", "b", "a", "b", "a", "c"]
    messages = [
        message(1, f"08:0{minute}", order_stage=stage)
        for minute, stage in enumerate(stages)
    ]
    expected = [("A", "B", 2, 1, 2 / 3), ("A", "C", 1, 1, 1 / 3), ("B", "A", 2, 1, 1.0)]
    assert result(reports.stage_transitions, chat_messages=messages) == to_multiset(
        expected
    )


def test_hour_of_week_spans_start_of_monday_to_end_of_sunday(result):
    messages = [message(1, "00:00"), message(1, "2022-10-10 00:59", COURIER_ID)]
    messages += [message(None, "2022-10-09 23:59:59.999999", None)]
    actual = result(reports.hour_of_week_load, chat_messages=messages)
    assert len(actual) == 168 and {row for row in actual if any(row[2:])} == {
        (1, 0, 1, 1, 0, 1),
        (7, 23, 0, 0, 1, 0),
    }


NEXT_MORNING = "2022-10-04 08:00"
ADJACENT_CHATS = [
    message(1, "08:00"),
    message(1, NEXT_MORNING),
    message(2, NEXT_MORNING),
    message(3, f"{NEXT_MORNING}:01"),
]


def test_peak_open_conversations_treats_end_time_as_inclusive(result):
    expected = [
        (MONDAY, 1, 1, parse_timestamp("08:00")),
        (TUESDAY, 2, 2, parse_timestamp(NEXT_MORNING)),
    ]
    assert result(
        reports.peak_open_conversations, chat_messages=ADJACENT_CHATS
    ) == to_multiset(expected)


def test_chats_sharing_a_boundary_timestamp_overlap(result):
    expected = [
        (COURIER_ID, order_id, parse_timestamp(start), parse_timestamp(NEXT_MORNING), 1)
        for order_id, start in [(1, "08:00"), (2, NEXT_MORNING)]
    ]
    assert result(
        reports.courier_overlapping_chats, chat_messages=ADJACENT_CHATS
    ) == to_multiset(expected)


def test_messages_at_or_before_courier_reply_count_as_answered(result):
    messages = [
        *make_answered_chat(1, 60),
        message(1, "08:01"),
        message(1, "08:02"),
        message(2, "07:00"),
    ]
    assert result(reports.courier_scorecard, chat_messages=messages) == to_multiset(
        [(COURIER_ID, 2, 1, 4, 2, 0)]
    )


def test_cohorts_use_calendar_months(result):
    messages = [
        message(1, "2022-10-31 23:59"),
        message(None, "2022-11-01 00:00"),
        message(2, "08:00", 11, customer_id=11),
    ]
    expected = [(OCTOBER, 0, 2, 1.0), (OCTOBER, 1, 1, 0.5)]
    assert result(
        reports.repeat_contact_cohorts, chat_messages=messages
    ) == to_multiset(expected)


def test_duplicate_id_fails_once_and_null_id_passes_referential_integrity(result):
    actual = result(
        quality.source_test_suite,
        delivery_orders=[order(1, "08:00")] * 3 + [order(None, "08:00")] * 2,
        chat_messages=[
            message(None, "08:00", None),
            message(2, "08:00"),
            message(2, "08:00"),
        ],
        order_descriptors=descriptors((1, None), (2, MONDAY)),
    )
    assert {
        name: failures for name, failures, status in actual if status == "fail"
    } == {
        "orders_id_not_null": 2,
        "orders_id_unique": 1,
        "messages_id_not_null": 1,
        "messages_order_exists": 2,
        "messages_sender_known": 1,
        "descriptors_first_of_month": 1,
    }


def test_profile_treats_empty_string_as_non_null_and_measures_length_in_code_points(
    result,
):
    orders = [order(None, None, city) for city in ("", "", "é😀", None, None, None)]
    actual = result(quality.source_column_profile, delivery_orders=orders)
    assert (
        len(actual) == 12 and ("delivery_orders", "city_code", 6, 3, 2, 2, 2) in actual
    )
    assert ("delivery_orders", "order_id", 6, 6, 0, 0, None) in actual


def test_app_classification_ignores_case_but_not_leading_space(result):
    messages = [
        message(1, None, sender_app_type=app) for app in ("cUSTOMER iOS", " Customer")
    ]
    expected = [
        ("cUSTOMER iOS", CUSTOMER, CUSTOMER, True, 1),
        (" Customer", CUSTOMER, UNIDENTIFIED, False, 1),
    ]
    assert result(
        quality.classify_sender_by_app, chat_messages=messages
    ) == to_multiset(expected)


def test_first_stage_variant_does_not_skip_nulls(result):
    messages = [
        message(1, None),
        message(1, "08:00", order_stage="A"),
        message(2, "08:00"),
    ]
    actual = result(quality.last_stage_variant_diff, chat_messages=messages)
    assert actual == to_multiset([(None, "A", True, 1), (None, None, False, 1)])


def test_reconciliation_matches_null_months_but_not_untruncated_dates(result):
    orders = [order(1, None), order(2, "08:00"), order(3, None)]
    descriptor_rows = descriptors((1, None), (2, MONDAY), (4, None))
    actual = result(
        quality.orders_descriptors_reconciliation,
        delivery_orders=orders,
        order_descriptors=descriptor_rows,
    )
    null_month_rows = [
        (outcome, None, None, 1)
        for outcome in ("same", "orders_only", "descriptors_only")
    ]
    assert actual == to_multiset([("different", OCTOBER, MONDAY, 1), *null_month_rows])


def test_each_message_is_counted_once_despite_duplicate_order_ids(result):
    messages = [
        message(None, "08:00"),
        message(2, "08:00", None),
        message(1, "08:00"),
        message(1, "07:59", None),
    ]
    orders = [order(1, "08:00"), order(1, "09:00")]
    actual = result(
        quality.message_accounting, delivery_orders=orders, chat_messages=messages
    )
    assert actual == to_multiset([(MONDAY, 4, 1, 1, 1, 1, 1)])


def test_consistency_audit_deduplicates_opening_messages(result):
    send_times = [(1, None), (1, None), (2, None), (2, "08:00")]
    opening_messages = [
        message(order_id, sent_at, chat_started_by_message=True)
        for order_id, sent_at in send_times
    ]
    assert result(
        quality.conversation_consistency_audit, chat_messages=opening_messages
    ) == to_multiset([(2, 1, 1, 2, 0)])


def test_volume_of_exactly_twice_the_baseline_is_normal(result):
    daily_counts = {
        day: 1 for week in range(4) for day in (7 * week, 7 * week + 1, 7 * week + 2)
    } | {28: 2, 30: 3}
    orders = [
        order(1, str(MONDAY + timedelta(day)))
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    actual = [
        row[2:]
        for row in sorted(
            result(quality.daily_volume_anomalies, delivery_orders=orders)
        )
    ]
    assert actual[27:] == [
        (0, None, "unknown"),
        (2, 1.0, "normal"),
        (0, 1.0, "low"),
        (3, 1.0, "high"),
    ]


def test_lag_of_exactly_one_hour_is_on_time(result):
    arrivals = [
        ("08:00", "07:59"),
        ("08:00", "09:00"),
        ("07:59:59.999999", "09:00"),
        (None, "10:00"),
    ]
    feed = [
        {
            **message(1, sent_at),
            "feed_offset": offset,
            "received_at": parse_timestamp(received_at),
        }
        for offset, (sent_at, received_at) in enumerate(arrivals)
    ]
    assert result(quality.feed_lateness_report, message_feed=feed) == to_multiset(
        [(MONDAY, 4, 1, 1, 1, 1, 1, 1)]
    )
