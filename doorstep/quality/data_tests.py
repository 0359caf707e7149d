"""Declarative data tests: not-null, uniqueness, referential integrity and custom row-level conditions."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)


@dataclass(frozen=True)
class RowTest:
    """Counts the rows within ``scope`` that match the SQL condition ``fails``."""

    name: str
    table: str
    fails: str
    scope: str = "true"


@dataclass(frozen=True)
class UniqueTest:
    """Counts the distinct non-null values of ``column`` that have duplicates."""

    name: str
    table: str
    column: str


@dataclass(frozen=True)
class RelationshipTest:
    """Counts orphan rows, whose non-null ``column`` has no match in the same column of ``parent``."""

    name: str
    table: str
    column: str
    parent: str


DataTest = RowTest | UniqueTest | RelationshipTest
TableReader = Callable[[str], DataFrame]


class DataTestsFailed(RuntimeError):
    """Raised when at least one data test fails."""


def not_null(name: str, table: str, column: str, scope: str = "true") -> RowTest:
    """Build a test that ``column`` is not null in rows matching the SQL condition ``scope``."""
    return RowTest(name, table, f"`{column}` IS NULL", scope)


def _result_columns(
    test: DataTest, rows_checked: Column, failures: Column
) -> list[Column]:
    return [
        lit(test.name).alias("test_name"),
        zeroifnull(rows_checked).alias("rows_checked"),
        zeroifnull(failures).alias("failures"),
    ]


def _check_rows(df: DataFrame, tests: Sequence[RowTest]) -> DataFrame:
    """Evaluate all row tests for a table in a single scan, filtering out rows that match no test's scope."""
    results = [
        struct(
            *_result_columns(
                test,
                count_if(expr(test.scope)),
                count_if(expr(test.scope) & expr(test.fails)),
            )
        )
        for test in tests
    ]
    scoped_rows = df.filter(" OR ".join(f"({test.scope})" for test in tests))
    return scoped_rows.agg(array(*results).alias("results")).select(inline("results"))


def _check_key(
    read_table: TableReader, test: UniqueTest | RelationshipTest
) -> DataFrame:
    key_counts = (
        read_table(test.table)
        .filter(col(test.column).isNotNull())
        .groupBy(test.column)
        .count()
    )
    if isinstance(test, UniqueTest):
        return key_counts.agg(
            *_result_columns(test, F.sum("count"), count_if(col("count") > 1))
        )
    parent_keys = (
        read_table(test.parent)
        .select(test.column)
        .distinct()
        .withColumn("found", lit(True))
    )
    orphan_count = F.sum(when(col("found").isNull(), col("count")))
    return key_counts.join(parent_keys, test.column, "left").agg(
        *_result_columns(test, F.sum("count"), orphan_count)
    )


def run_tests(read_table: TableReader, tests: Sequence[DataTest]) -> DataFrame:
    """Return one row per test with ``test_name``, ``rows_checked``, ``failures`` and ``status`` ('pass' or 'fail').

    ``read_table`` loads a table by name. A failing test is reported in its row and does not stop the others.
    """
    row_tests: dict[str, list[RowTest]] = {}
    results = []
    for test in tests:
        if isinstance(test, RowTest):
            row_tests.setdefault(test.table, []).append(test)
        else:
            results.append(_check_key(read_table, test))
    results += [
        _check_rows(read_table(table), table_tests)
        for table, table_tests in row_tests.items()
    ]
    status = when(col("failures") > 0, "fail").otherwise("pass")
    return reduce(DataFrame.unionByName, results).withColumn("status", status)


def count_failures(
    read_table: TableReader, tests: Sequence[DataTest]
) -> dict[str, int]:
    """Run the tests eagerly and return failure counts keyed by test name."""
    return (
        dict(run_tests(read_table, tests).select("test_name", "failures").collect())
        if tests
        else {}
    )


def require_passed(failure_counts: Mapping[str, int]) -> None:
    """Raise ``DataTestsFailed`` if any count returned by :func:`count_failures` is nonzero."""
    errors = [
        f"{name}: {count} failures"
        for name, count in sorted(failure_counts.items())
        if count
    ]
    if errors:
        raise DataTestsFailed(", ".join(errors))
