"""Tests for data quality checks, freshness and reconciliation on tables with known defects."""

from datetime import date

import pytest

from doorstep.quality.data_tests import (
    DataTestsFailed,
    RelationshipTest,
    RowTest,
    UniqueTest,
    count_failures,
    not_null,
    require_passed,
    run_tests,
)
from doorstep.quality.freshness import FreshnessRule, check_freshness
from doorstep.quality.reconcile import compare_partitions
from tests.support import to_multiset, table


@pytest.fixture
def read(spark):
    items_df = table(
        spark,
        "id long, size long",
        [(1, 5), (1, -5), (2, None), (3, 1), (3, 1), (None, 0)],
    )
    return {
        "items": items_df,
        "parents": table(spark, "id long", [(1,), (1,), (None,)]),
    }.get


def test_run_tests_reports_every_test_type_despite_failures(read):
    tests = [
        not_null("has id", "items", "id"),
        not_null("large has id", "items", "id", scope="size > 0"),
        RowTest("not negative", "items", fails="size < 0"),
        RowTest("empty scope", "items", fails="true", scope="size > 9"),
        UniqueTest("unique", "items", "id"),
        RelationshipTest("has parent", "items", "id", parent="parents"),
    ]
    assert to_multiset(run_tests(read, tests)) == to_multiset(
        [
            ("has id", 6, 1, "fail"),
            ("large has id", 3, 0, "pass"),
            ("not negative", 6, 1, "fail"),
            ("empty scope", 0, 0, "pass"),
            ("unique", 5, 2, "fail"),
            ("has parent", 5, 3, "fail"),
        ]
    )


def test_require_passed_raises_on_failure(read):
    require_passed(
        count_failures(
            read, [not_null("large has id", "items", "id", scope="size > 0")]
        )
    )
    with pytest.raises(DataTestsFailed, match="has id: 1 failures"):
        require_passed(count_failures(read, [not_null("has id", "items", "id")]))


def test_future_dated_rows_do_not_count_toward_freshness(spark):
    dates_by_table = {
        "alive": [date(2022, 10, 2), None],
        "dead": [date(2022, 10, 1), date(2030, 1, 1)],
        "empty": [],
    }
    tables = {
        name: table(spark, "day date", [(day,) for day in dates])
        for name, dates in dates_by_table.items()
    }
    assert to_multiset(
        check_freshness(
            tables.get,
            [FreshnessRule(name, "day") for name in dates_by_table],
            date(2022, 10, 3),
        )
    ) == to_multiset(
        [
            ("alive", date(2022, 10, 2), 1, 0, "fresh"),
            ("dead", date(2022, 10, 1), 2, 1, "stale"),
            ("empty", None, None, 0, "stale"),
        ]
    )


def test_reconciliation_detects_all_mismatch_types(spark):
    cases = {
        "reordered": ([(1, 2), (3, 4)], [(3, 4), (1, 2)], "same"),
        None: ([(None, None)], [(None, None)], "same"),
        "altered": ([(1, 2)], [(1, 3)], "different"),
        "null moved": ([(1, None)], [(None, 1)], "different"),
        "other row doubled": (
            [(1, 2), (1, 2), (3, 4)],
            [(1, 2), (3, 4), (3, 4)],
            "different",
        ),
        "lost": ([(1, 2)], [], "missing"),
        "left over": ([], [(1, 2)], "unexpected"),
    }
    rows_by_side = [
        [(partition, *row) for partition, case in cases.items() for row in case[side]]
        for side in (0, 1)
    ]
    expected_df, actual_df = (
        table(spark, "part string, a long, b long", rows) for rows in rows_by_side
    )
    assert to_multiset(
        compare_partitions(expected_df, actual_df, "part")
    ) == to_multiset(
        (partition, len(expected_rows), len(actual_rows), status)
        for partition, (expected_rows, actual_rows, status) in cases.items()
    )
