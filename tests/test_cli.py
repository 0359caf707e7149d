"""CLI tests that run each job in the shared Spark session, and a sequence of jobs in separate subprocesses."""

import os
import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

import doorstep
from doorstep import cli
from doorstep.operators.conversations import join_orders_with_conversations
from doorstep.plans import sql
from doorstep.plans.bronze import BRONZE_MESSAGES, BRONZE_ORDERS
from doorstep.plans.gold import GOLD_TABLE
from doorstep.quality.data_tests import DataTestsFailed
from doorstep.sources.files import load_table
from doorstep.streaming.ingest import DISTINCT_MESSAGES
from doorstep.streaming.runner import BATCH_ID
from doorstep.streaming.sql import DISTINCT_ON_TIME_MESSAGES_SQL, FEED_SESSIONS_SQL
from doorstep.streaming.windows import SESSIONS
from tests.conftest import FAST_STARTUP_JVM_OPTIONS
from tests.support import (
    assert_matches_sql,
    to_multiset,
    list_files_by_partition,
    table,
)


def run(warehouse, *cli_args):
    args = cli.build_parser().parse_args([str(arg) for arg in cli_args])
    args.run(warehouse, args)


def test_daily_run_and_feed_merges_match_reference_sql(warehouse, messy_dir):
    run(warehouse, "daily-run", "--source-dir", messy_dir)
    run(warehouse, "merge-messages", f"{messy_dir}/message_feed.parquet")
    assert_matches_sql(
        warehouse.read(GOLD_TABLE), messy_dir, sql.GOLD_WITH_LATE_MESSAGES_SQL
    )
    run(warehouse, "merge-orders", f"{messy_dir}/order_feed.parquet")
    assert_matches_sql(
        warehouse.read(BRONZE_ORDERS), messy_dir, sql.UPSERTED_ORDERS_SQL
    )


def test_extract_gold_and_check_commands_for_one_month(warehouse, messy_dir, capsys):
    source_args = ("--source-dir", messy_dir)
    october_args = ("--days", "2022-10-01", "2022-11-01")
    run(
        warehouse,
        "extract",
        "delivery_orders",
        "--partition-column",
        "creation_time",
        *source_args,
        *october_args,
    )
    run(warehouse, "extract", "chat_messages", *source_args)
    run(
        warehouse,
        "extract",
        "order_descriptors",
        "--schema",
        "reporting",
        "--preview",
        *source_args,
    )
    assert "|-- p_creation_month: date" in capsys.readouterr().out
    run(warehouse, "gold", "--stage", "first", *october_args)
    expected_sql = (
        f"FROM ({sql.GOLD_WITH_FIRST_STAGE_SQL}) WHERE month(p_creation_date) = 10"
    )
    assert_matches_sql(warehouse.read(GOLD_TABLE), messy_dir, expected_sql)
    with pytest.raises(DataTestsFailed, match="messages_order_exists"):
        run(warehouse, "check", "--descriptors", "bronze.reporting_order_descriptors")


def test_deliver_erase_and_compact_commands_keep_tables_consistent(
    spark, warehouse, messy_dir, tmp_path
):
    [customer] = (
        load_table(spark, messy_dir, "chat_messages")
        .select("customer_id")
        .dropna()
        .head(1)
    )
    spark.createDataFrame([customer]).write.parquet(str(tmp_path / "customers"))
    run(warehouse, "daily-run", "--source-dir", messy_dir)
    run(
        warehouse,
        "deliver",
        f"{messy_dir}/order_feed.parquet",
        f"{messy_dir}/message_feed.parquet",
    )
    run(warehouse, "erase", tmp_path / "customers")
    run(warehouse, "compact", BRONZE_MESSAGES)
    messages_df = warehouse.read(BRONZE_MESSAGES)
    assert messages_df.filter(
        f"{customer.customer_id} IN (customer_id, from_id, to_id)"
    ).isEmpty()
    assert {
        len(files)
        for files in list_files_by_partition(warehouse, BRONZE_MESSAGES).values()
    } == {1}
    assert to_multiset(warehouse.read(GOLD_TABLE)) == to_multiset(
        join_orders_with_conversations(warehouse.read(BRONZE_ORDERS), messages_df)
    )


def test_build_with_missing_table_or_column_preserves_existing_output(spark, warehouse):
    warehouse.create_database("partner")
    descriptors_df = table(
        spark, "order_id long, p_creation_month date", [(1, date(2022, 10, 1))]
    )
    descriptors_df.write.saveAsTable(warehouse.catalog_name("partner.whole"))
    descriptors_df.union(descriptors_df).drop("order_id").write.saveAsTable(
        warehouse.catalog_name("partner.without_ids")
    )
    run(warehouse, "build", "--source-schema", "partner", "--source-table", "whole")
    for table_name in ("missing", "without_ids"):
        with pytest.raises(AnalysisException):
            run(
                warehouse,
                "build",
                "--source-schema",
                "partner",
                "--source-table",
                table_name,
            )
    assert warehouse.read("shared.monthly_orders").collect() == [(date(2022, 10, 1), 1)]


def test_stream_processes_available_data_and_stops(
    spark, warehouse, messy_dir, tmp_path
):
    load_table(spark, messy_dir, "message_feed").write.parquet(str(tmp_path / "feed"))
    run(
        warehouse,
        "stream",
        "dedup",
        tmp_path / "feed",
        "--checkpoints",
        tmp_path / "checkpoints",
    )
    assert_matches_sql(
        warehouse.read(DISTINCT_MESSAGES).drop(BATCH_ID),
        messy_dir,
        DISTINCT_ON_TIME_MESSAGES_SQL,
    )


def test_replay_flushes_final_sessions(warehouse, messy_dir):
    run(warehouse, "replay", "sessions", f"{messy_dir}/message_feed.parquet")
    assert_matches_sql(warehouse.read(SESSIONS), messy_dir, FEED_SESSIONS_SQL)


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("extract orders", "--source-dir"),
        (
            "extract orders --source-dir exports --days 2022-10-01 2022-10-02",
            "--partition-column",
        ),
        ("stream gold feed --checkpoints progress", "2 feed"),
    ],
)
def test_invalid_arguments_raise_descriptive_usage_error(
    warehouse, monkeypatch, command, complaint
):
    monkeypatch.delenv(cli.JDBC_URL, raising=False)
    with pytest.raises(cli.UsageError, match=complaint):
        run(warehouse, *command.split())


def test_tables_persist_across_processes_and_failed_data_test_fails_build(
    messy_dir, tmp_path
):
    fast_startup_conf = f"--conf spark.sql.shuffle.partitions=8 --conf 'spark.driver.extraJavaOptions={FAST_STARTUP_JVM_OPTIONS}'"

    def run_in_subprocess(*cli_args):
        environment = {
            **os.environ,
            "PYTHONPATH": str(Path(doorstep.__file__).parents[1]),
        }
        environment["PYSPARK_SUBMIT_ARGS"] = (
            f"--conf spark.ui.enabled=false {fast_startup_conf} pyspark-shell"
        )
        command = [
            sys.executable,
            "-m",
            "doorstep",
            "--root",
            str(tmp_path / "lake"),
            *cli_args,
        ]
        return subprocess.run(
            command,
            cwd=tmp_path,
            env=environment,
            capture_output=True,
            text=True,
            timeout=300,
        )

    (tmp_path / "export.csv").write_text("order_id,p_creation_month\n,2022-11-01\n")
    for cli_args in (
        ["daily-run", "--source-dir", messy_dir],
        ["merge-orders", f"{messy_dir}/order_feed.parquet"],
        ["extract", "delivery_orders", "--source-dir", messy_dir],
        ["seed", "export.csv", "--target", "local-setup"],
    ):
        result = run_in_subprocess(*cli_args)
        assert result.returncode == 0, result.stderr
    build_result = run_in_subprocess("build")
    assert build_result.returncode == 1 and "published: skipped" in build_result.stdout
