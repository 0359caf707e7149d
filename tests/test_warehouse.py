"""Tests for catalog table writes and scratch directories."""

from dataclasses import replace
from datetime import date
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from doorstep.storage.compaction import compact, get_file_statistics
from doorstep.storage.partitions import partition_filter
from doorstep.storage.scratch import SCRATCH_DIR_ENV_VAR, ScratchDir, get_scratch_root
from tests.support import (
    to_multiset,
    find_changed_partitions,
    inject_row_failure,
    list_files_by_partition,
    run_with_simulated_crash,
    table,
)

TABLE = "trial.rows"
MONDAY = date(2022, 10, 3)
TUESDAY = date(2022, 10, 4)
WEDNESDAY = date(2022, 10, 5)
STORED_ROWS = [(1, MONDAY), (2, TUESDAY), (3, WEDNESDAY), (4, None)]


def days(spark, rows):
    return table(spark, "id long, day date", rows)


def list_table_names(warehouse):
    return {
        f"trial.{table_info.name}"
        for table_info in warehouse.spark.catalog.listTables(f"trial{warehouse.suffix}")
    }


@pytest.fixture
def filled(spark, warehouse):
    warehouse.overwrite(days(spark, STORED_ROWS), TABLE, "day")
    return warehouse


def test_overwrite_replaces_rows_columns_and_partitions(spark, filled):
    filled.overwrite(
        table(spark, "name string, day date", [("new", MONDAY)]), TABLE, "day"
    )
    assert to_multiset(filled.read(TABLE)) == to_multiset([("new", MONDAY)])
    assert filled.partitions(TABLE) == {MONDAY}


def test_overwrite_can_read_from_target_table(filled):
    filled.overwrite(filled.read(TABLE).filter("id > 2"), TABLE, "day")
    assert to_multiset(filled.read(TABLE)) == to_multiset(STORED_ROWS[2:])


def test_failed_overwrite_preserves_table_and_leaves_no_orphan_tables(spark, filled):
    with pytest.raises(Exception, match="made-up failure"):
        filled.overwrite(inject_row_failure(days(spark, STORED_ROWS), "id", 3), TABLE)
    assert to_multiset(filled.read(TABLE)) == to_multiset(STORED_ROWS)
    assert list_table_names(filled) == {TABLE, filled.version(TABLE)}


def test_overwrite_is_atomic_on_crash_and_does_not_move_directories(
    spark, filled, monkeypatch
):
    old_files = filled.read(TABLE).inputFiles()
    new_rows = [(9, MONDAY)]
    outcomes = []
    for num_statements in count():
        crashed = run_with_simulated_crash(
            monkeypatch,
            num_statements,
            lambda: filled.overwrite(days(spark, new_rows), TABLE, "day"),
        )
        outcomes.append(
            [to_multiset(STORED_ROWS), to_multiset(new_rows)].index(
                to_multiset(spark.table(filled.catalog_name(TABLE)))
            )
        )
        assert outcomes[-1] or sorted(filled.read(TABLE).inputFiles()) == sorted(
            old_files
        )
        if outcomes[-1] or not crashed:
            break
    assert outcomes[0] == 0 and outcomes[-1] == 1 and crashed
    [data_file] = filled.read(TABLE).inputFiles()
    assert filled.version(TABLE).split(".")[1] in Path(data_file).parts
    filled.overwrite(days(spark, new_rows), TABLE, "day")
    assert list_table_names(filled) == {TABLE, filled.version(TABLE)}
    assert len(list(Path(filled.root).rglob("*.parquet"))) == 1


def test_crashed_replace_where_is_rolled_back_or_completed_by_next_job(
    spark, filled, monkeypatch
):
    predicate = partition_filter("day", {MONDAY, None})
    expected = to_multiset([(4, MONDAY), *STORED_ROWS[1:3]])
    replacement_df = days(spark, [(4, MONDAY)])
    for num_statements in count():
        filled.overwrite(days(spark, STORED_ROWS), TABLE, "day")
        crashed = run_with_simulated_crash(
            monkeypatch,
            num_statements,
            lambda: filled.replace_where(replacement_df, TABLE, predicate),
        )
        assert to_multiset(filled.read_for_update(TABLE)) in (
            [to_multiset(STORED_ROWS), expected] if crashed else [expected]
        )
        if not crashed:
            break


def test_replace_where_evaluates_input_once(spark, filled):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    df = days(spark, [(5, MONDAY), (6, MONDAY)])
    filled.replace_where(
        df.mapInArrow(count_rows, df.schema), TABLE, partition_filter("day", {MONDAY})
    )
    assert rows_scanned.value == 2


def test_compaction_rewrites_only_fragmented_partitions_and_recovers_lost_partition(
    spark, filled, monkeypatch
):
    appended_rows = [(1, MONDAY), (None, None)]
    for _ in range(3):
        filled.append(days(spark, appended_rows), TABLE)
    files_before = list_files_by_partition(filled, TABLE)
    target_file_bytes = (
        get_file_statistics(filled, TABLE)
        .filter("day IS NOT NULL")
        .agg({"bytes": "max"})
        .first()[0]
        // 2
        + 1
    )
    assert compact(filled, TABLE, target_file_bytes) == {MONDAY, None}
    assert len(list_files_by_partition(filled, TABLE)[str(MONDAY)]) <= 2

    filled.append(days(spark, appended_rows), TABLE)
    assert run_with_simulated_crash(monkeypatch, 3, lambda: compact(filled, TABLE))
    filled.drop_partitions(TABLE, [MONDAY])
    compact(filled, TABLE)
    files_after = list_files_by_partition(filled, TABLE)
    assert to_multiset(filled.read(TABLE)) == to_multiset(
        STORED_ROWS + 4 * appended_rows
    )
    assert {len(files) for files in files_after.values()} == {1} and files_after[
        str(TUESDAY)
    ] == files_before[str(TUESDAY)]
    assert not compact(filled, TABLE)


def test_replace_where_rewrites_or_drops_only_matching_partitions(spark, filled):
    files_before = list_files_by_partition(filled, TABLE)
    predicate = partition_filter("day", {MONDAY, TUESDAY, None})
    filled.replace_where(days(spark, [(5, MONDAY), (6, WEDNESDAY)]), TABLE, predicate)
    assert to_multiset(filled.read(TABLE)) == to_multiset([(5, MONDAY), (3, WEDNESDAY)])
    assert str(WEDNESDAY) not in find_changed_partitions(
        files_before, list_files_by_partition(filled, TABLE)
    )


def test_overwrite_partition_preserves_write_parallelism(spark, filled):
    filled.overwrite_partition(spark.range(10, 14, numPartitions=4), TABLE, MONDAY)
    assert to_multiset(filled.read(TABLE)) == to_multiset(
        [*STORED_ROWS[1:], *[(row_id, MONDAY) for row_id in range(10, 14)]]
    )
    assert len(list_files_by_partition(filled, TABLE)[str(MONDAY)]) == 4


def test_replace_where_rejects_table_not_managed_by_warehouse(spark, warehouse):
    warehouse.create_database("trial")
    days(spark, STORED_ROWS).write.partitionBy("day").saveAsTable(
        warehouse.catalog_name(TABLE)
    )
    with pytest.raises(ValueError, match="not a partitioned table of this warehouse"):
        warehouse.replace_where(
            days(spark, [(5, MONDAY)]), TABLE, partition_filter("day", {MONDAY})
        )
    assert to_multiset(warehouse.read(TABLE)) == to_multiset(STORED_ROWS)


def test_append_matches_columns_by_name_and_preserves_existing_files(spark, filled):
    files_before = set(filled.read(TABLE).inputFiles())
    filled.append(days(spark, [(5, MONDAY)]).select("day", "id"), TABLE)
    assert to_multiset(filled.read(TABLE)) == to_multiset([*STORED_ROWS, (5, MONDAY)])
    assert files_before < set(filled.read(TABLE).inputFiles())


def test_table_format_and_root_are_configurable(spark, warehouse, tmp_path):
    orc_warehouse = replace(warehouse, root=str(tmp_path), table_format="orc")
    orc_warehouse.overwrite(days(spark, STORED_ROWS), TABLE, "day")
    assert to_multiset(orc_warehouse.read(TABLE)) == to_multiset(STORED_ROWS)
    assert len(list(tmp_path.rglob("*.orc"))) == len(STORED_ROWS)


def test_overwriting_registered_table_preserves_external_files(
    spark, warehouse, tmp_path
):
    path = str(tmp_path / "given")
    days(spark, STORED_ROWS).write.parquet(path)
    warehouse.register(TABLE, path)
    warehouse.overwrite(days(spark, []), TABLE)
    assert to_multiset(spark.read.parquet(path)) == to_multiset(STORED_ROWS)


def test_scratch_dir_uses_shared_root_and_deletes_only_its_own_files(spark):
    with ScratchDir(spark) as outer:
        outer_df = outer.store(spark.range(3))
        with ScratchDir(spark) as inner:
            inner_file = Path(
                urlparse(inner.store(spark.range(3)).inputFiles()[0]).path
            )
        assert (
            inner_file.is_relative_to(get_scratch_root(spark))
            and not inner_file.exists()
        )
        assert outer_df.count() == 3


@pytest.mark.parametrize(
    ("master", "expected"),
    [("yarn", "hdfs:///lake/scratch"), ("local[2]", "/local/disk")],
)
def test_scratch_root_falls_back_to_local_directory_only_in_local_mode(
    monkeypatch, master, expected
):
    monkeypatch.setenv(SCRATCH_DIR_ENV_VAR, "/local/disk")
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs:///lake"}
    )
    assert get_scratch_root(session) == expected
