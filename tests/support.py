"""Test helpers for building small inputs and comparing results with expected rows, DuckDB and stored files."""

import io
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout, suppress
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorstep.storage.warehouse import Warehouse

CUSTOMER_ID, COURIER_ID = 10, 20


def parse_timestamp(text: str | None) -> datetime | None:
    """Parse an ISO timestamp. The date defaults to 2022-10-03 if only a time is given."""
    return text and datetime.fromisoformat(
        text if "-" in text else f"2022-10-03 {text}"
    )


def order(order_id: int | None, created: str | None, city: str | None = "AAA") -> dict:
    return {
        "order_id": order_id,
        "city_code": city,
        "creation_time": parse_timestamp(created),
    }


def message(
    order_id: int | None,
    sent_at: str | None,
    sender: int | None = CUSTOMER_ID,
    **overrides: object,
) -> dict:
    """Build a synthetic chat message record."""
    participants = {
        "from_id": sender,
        "customer_id": CUSTOMER_ID,
        "courier_id": COURIER_ID,
    }
    return {
        "order_id": order_id,
        "message_sent_time": parse_timestamp(sent_at),
        **participants,
        **overrides,
    }


def change(
    offset: int,
    change_type: str,
    changed_at: str | None,
    order_id: int | None = 1,
    created: str | None = None,
    city: str = "AAA",
) -> dict:
    """Build a change record for the order feed with no arrival delay."""
    envelope = {
        "feed_offset": offset,
        "received_at": parse_timestamp(changed_at or "00:00"),
    }
    return {
        **envelope,
        "change_type": change_type,
        "changed_at": parse_timestamp(changed_at),
        **order(order_id, created, city),
    }


def create_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return create_df(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def inject_row_failure(df: DataFrame, column: str, value: object) -> DataFrame:
    """Return a DataFrame that raises an error when it evaluates a row where ``column`` equals ``value``."""
    failure = when(col(column) == value, raise_error("made-up failure"))
    return df.withColumn(column, failure.otherwise(col(column)))


@contextmanager
def fail_once(
    monkeypatch: pytest.MonkeyPatch, method: str, after: bool = False
) -> Iterator[None]:
    """Expect an injected failure on the block's first call to a warehouse ``method``, before or ``after`` it runs."""
    original = getattr(Warehouse, method)

    def raise_failure(*args: object, **kwargs: object) -> None:
        if after:
            original(*args, **kwargs)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(Warehouse, method, raise_failure)
        yield


def _patch_with_call_limit(
    monkeypatch: pytest.MonkeyPatch,
    target_class: type,
    method: str,
    calls: list,
    max_calls: int,
) -> None:
    original = getattr(target_class, method)

    def call_with_limit(
        instance: object, statement: str, *args: object, **kwargs: object
    ) -> object:
        if not statement.startswith(("SHOW", "DESCRIBE")):
            calls.append(statement)
            if len(calls) > max_calls:
                raise OSError("made-up failure")
        return original(instance, statement, *args, **kwargs)

    monkeypatch.setattr(target_class, method, call_with_limit)


def run_with_simulated_crash(
    monkeypatch: pytest.MonkeyPatch, max_statements: int, job: Callable[[], object]
) -> bool:
    """Run the job, simulating a crash after ``max_statements`` catalog or table writes. Return whether it crashed."""
    calls = []
    with monkeypatch.context() as patch, suppress(OSError):
        _patch_with_call_limit(patch, SparkSession, "sql", calls, max_statements)
        _patch_with_call_limit(
            patch, DataFrameWriter, "insertInto", calls, max_statements
        )
        job()
    return len(calls) > max_statements


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset for order-independent comparison, rounding floats to 9 decimal places."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    return list(
        zip(
            *[column.to_pylist() for column in run_sql(data_dir, query).columns],
            strict=True,
        )
    )


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``actual_df`` has the same column names, types and rows as the DuckDB query result."""
    expected = run_sql(data_dir, query)
    assert actual_df.columns == expected.column_names
    assert to_arrow_schema(actual_df.schema).types == expected.schema.types
    assert to_multiset(actual_df) == to_multiset(
        row.values() for row in expected.to_pylist()
    )


def list_files_by_partition(
    warehouse: Warehouse, table_name: str
) -> dict[str, set[str]]:
    """Return the table's file names grouped by partition value. Rewriting a partition changes its file names."""
    files: dict[str, set[str]] = {}
    for path in map(Path, warehouse.read(table_name).inputFiles()):
        files.setdefault(path.parent.name.partition("=")[2], set()).add(path.name)
    return files


def find_changed_partitions(
    before: dict[str, set[str]], after: dict[str, set[str]]
) -> set[str]:
    return {
        partition
        for partition in before | after
        if before.get(partition) != after.get(partition)
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def find_components_by_search(edges: Sequence[tuple]) -> list[tuple[int, int, int]]:
    """Return (node, smallest node in its connected component, component size) using breadth-first search."""
    neighbours = defaultdict(set)
    for edge in edges:
        for node in set(edge) - {None}:
            neighbours[node] |= set(edge) - {None}
    rows, unvisited = [], set(neighbours)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            discovered = neighbours[node] & unvisited
            unvisited -= discovered
            component += discovered
        component_id = min(component)
        rows += [(node, component_id, len(component)) for node in component]
    return rows
