"""Tests for temporary Spark settings and concurrent step execution."""

import pytest

from doorstep.session import run_concurrently, settings_applied

UNSET = "doorstep.made_up_setting"
PARTITIONS = "spark.sql.shuffle.partitions"


def test_settings_are_restored_after_exception(spark):
    original_partitions = spark.conf.get(PARTITIONS)
    with pytest.raises(OSError), settings_applied(
        spark, {UNSET: "on", PARTITIONS: "3"}
    ):
        assert (spark.conf.get(UNSET), spark.conf.get(PARTITIONS)) == ("on", "3")
        raise OSError
    assert (spark.conf.get(UNSET, None), spark.conf.get(PARTITIONS)) == (
        None,
        original_partitions,
    )


def test_overlapping_contexts_do_not_leak_settings(spark):
    contexts = [settings_applied(spark, {UNSET: "on"}) for _ in range(2)]
    for context in contexts:
        context.__enter__()
    for context in contexts:
        context.__exit__(None, None, None)
    assert spark.conf.get(UNSET, None) is None


def test_failed_step_does_not_cancel_concurrent_steps(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
