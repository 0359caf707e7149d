"""Tests for joins, gap filling, percentiles, change events and connected components against known results."""

import random
import re
from datetime import date

import pytest
from pyspark.sql.functions import concat, lit, xxhash64

from doorstep.operators import joins
from doorstep.operators.calendar import fill_gaps
from doorstep.operators.changes import build_order_history, with_order_version
from doorstep.operators.components import connected_components
from doorstep.operators.percentiles import (
    nearest_rank_percentile,
    compute_cumulative_frequencies,
)
from doorstep.schemas import MESSAGE_SCHEMA, ORDER_FEED_SCHEMA
from doorstep.session import settings_applied
from tests.support import (
    parse_timestamp,
    to_multiset,
    change,
    find_components_by_search,
    get_physical_plan,
    create_df,
    message,
    table,
)


@pytest.fixture
def skewed(spark):
    keys = [7] * 50 + [8] * 50 + [None] * 50 + list(range(100))
    return table(
        spark,
        "key int, row_no long",
        [(key, index // 2) for index, key in enumerate(keys)],
    )


@pytest.fixture
def lookup(spark):
    return table(
        spark,
        "key long, label string",
        [(7, "hot"), (9, "cold"), (None, "none"), (2**40, "unused")],
    )


@pytest.mark.parametrize("how", ["left", "full"])
def test_lookup_join_matches_builtin_join(skewed, lookup, how):
    joined_df = joins.lookup_join(skewed, lookup, ["key"], keep_unused=how == "full")
    assert to_multiset(joined_df) == to_multiset(skewed.join(lookup, "key", how))


@pytest.mark.parametrize("max_broadcast_keys", [1, 100])
def test_split_by_keys_matches_semi_and_anti_joins(
    skewed, lookup, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    splits = joins.split_by_keys(skewed, lookup, "key")
    assert [to_multiset(split) for split in splits] == [
        to_multiset(skewed.join(lookup, "key", how)) for how in ("semi", "anti")
    ]


@pytest.mark.parametrize("max_broadcast_keys", [0, 1000])
def test_filter_by_keys_is_exact_for_sparse_keys_regardless_of_broadcast_limit(
    spark, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    df, keys_df = (
        spark.range(count).select("id", xxhash64("id").alias("key"))
        for count in (2000, 100)
    )
    assert to_multiset(
        joins.filter_by_keys(df, keys_df.union(keys_df), "key")
    ) == to_multiset(keys_df)


def test_find_new_rows_shuffles_only_hashes_of_existing_rows_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    existing_df = spark.range(2000).select(
        "id", concat(lit("wide "), "id").alias("text")
    )
    candidates_df = table(spark, "id long, text string", [(1, "wide 1"), (2, "other")])
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        new_df = joins.find_new_rows(candidates_df, existing_df, near_key=["id"])
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(new_df)
        )
        assert to_multiset(new_df) == to_multiset([(2, "other")])
    assert exchange_inputs and not any(
        "text#" in columns for columns in exchange_inputs
    )


def test_find_new_rows_distinguishes_microseconds_and_null_positions(spark):
    schema = "id long, a string, b string, time timestamp_ntz"
    existing_row = (1, "x", None, parse_timestamp("08:00:00.000001"))
    new_rows = [
        (1, None, "x", existing_row[3]),
        (1, "x", "", existing_row[3]),
        (1, "x", None, parse_timestamp("08:00:00.000002")),
    ]
    new_df = joins.find_new_rows(
        table(spark, schema, [existing_row, *new_rows]),
        table(spark, schema, [existing_row]),
        ["id"],
    )
    assert to_multiset(new_df) == to_multiset(new_rows)


def test_find_new_rows_deduplicates_and_uses_null_safe_equality(spark):
    candidates_df = table(
        spark, "a int, b long", [(1, None), (None, 1), (None, 1), (2, 2), (3, 4)]
    )
    existing_df = table(spark, "a long, b long", [(1, None), (2, 2), (2, 2), (3, 3)])
    assert to_multiset(
        joins.find_new_rows(candidates_df, existing_df, near_key=["a"])
    ) == to_multiset([(None, 1), (3, 4)])


def test_gaps_are_filled_within_each_series(spark):
    counts = [
        ("a", date(2022, 11, 1), 5),
        ("a", date(2023, 2, 1), 6),
        ("b", date(2022, 12, 1), 7),
    ]
    filled_df = fill_gaps(
        table(spark, "name string, month date, n long", counts),
        "month",
        "n",
        "month",
        ["name"],
    )
    assert to_multiset(filled_df) == to_multiset(
        [*counts, ("a", date(2022, 12, 1), 0), ("a", date(2023, 1, 1), 0)]
    )


def test_percentiles_round_rank_up_and_apply_weights(spark):
    df = table(
        spark,
        "key long, value long, weight long",
        [(1, 10, 5), (1, 20, 4), (1, 30, 1), (1, None, 9)],
    )
    frequencies_df = compute_cumulative_frequencies(df, ["key"], "value", "weight")
    assert frequencies_df.agg(
        *[nearest_rank_percentile("value", p) for p in (50, 51, 90, 91)]
    ).first() == (10, 20, 20, 30)


@pytest.fixture
def versions(spark):
    events = [
        change(1, "delete", "07:00"),
        change(2, "insert", "08:00", city="AAA"),
        change(3, "update", "08:30", city="AAA"),
        change(5, "update", "09:00", city="CCC"),
        change(4, "update", "09:00", city="BBB"),
        change(6, "delete", "10:00"),
        change(7, "insert", "11:00", city="CCC"),
        change(8, "Delete", "12:00"),
    ]
    return build_order_history(create_df(spark, events, ORDER_FEED_SCHEMA))


def test_order_version_is_valid_until_values_change_or_order_is_deleted(versions):
    assert to_multiset(
        versions.select("valid_from", "valid_to", "city_code", "is_current")
    ) == to_multiset(
        [
            (parse_timestamp("08:00"), parse_timestamp("09:00"), "AAA", False),
            (parse_timestamp("09:00"), parse_timestamp("10:00"), "CCC", False),
            (parse_timestamp("11:00"), None, "CCC", True),
        ]
    )


def test_as_of_join_matches_version_valid_at_event_time(spark, versions):
    cases = [
        ("07:59", None),
        ("08:00", "AAA"),
        ("09:00", "CCC"),
        ("09:00", "CCC"),
        ("10:00", None),
        ("23:00", "CCC"),
    ]
    messages_df = create_df(
        spark, [message(1, sent_at) for sent_at, _ in cases], MESSAGE_SCHEMA
    )
    joined_df = with_order_version(messages_df, "message_sent_time", versions).select(
        "message_sent_time", "city_code"
    )
    assert to_multiset(joined_df) == to_multiset(
        (parse_timestamp(sent_at), city) for sent_at, city in cases
    )


def test_as_of_join_keeps_rows_with_null_key_or_timestamp_unmatched(spark, versions):
    messages_df = create_df(
        spark,
        [message(None, "09:00"), message(1, None), message(None, None)],
        MESSAGE_SCHEMA,
    )
    joined_df = with_order_version(messages_df, "message_sent_time", versions)
    assert to_multiset(joined_df.select("order_id", "valid_from")) == to_multiset(
        [(None, None), (1, None), (None, None)]
    )


def test_connected_components_handles_chains_stars_and_isolated_nodes(spark):
    rng = random.Random(3)
    chain_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(1000, 1000 + offset) for offset in range(1, 200)] * 2
    random_edges = [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    edges = (
        chain_edges
        + star_edges
        + random_edges
        + [(-1, -1), (-2, None), (None, -3), (None, None), (5, None)]
    )
    assert to_multiset(
        connected_components(table(spark, "x long, y long", edges))
    ) == to_multiset(find_components_by_search(edges))
