"""Tests for model selection, schema resolution, data tests, builds and source seeding."""

from datetime import date

import pytest

from doorstep.plans.builds import Model, Project, build, resolve_schema
from doorstep.plans.monthly_orders import (
    DESCRIPTOR_LINES_QUARANTINE,
    SEED_TARGET,
    SOURCE_TABLE,
    load_seed,
    monthly_orders_project,
)
from doorstep.schemas import DESCRIPTOR_SCHEMA
from tests.support import to_multiset, table

AUGUST = date(2022, 8, 1)
OCTOBER = date(2022, 10, 1)
NOVEMBER = date(2022, 11, 1)
PROJECT = monthly_orders_project()
INTERNAL = PROJECT.table("internal")
PUBLISHED = PROJECT.table("published")


def write_source_table(warehouse, descriptors):
    warehouse.overwrite(
        table(warehouse.spark, DESCRIPTOR_SCHEMA.toDDL(), descriptors), SOURCE_TABLE
    )


@pytest.fixture
def built(warehouse):
    write_source_table(
        warehouse, [(1, AUGUST), (None, OCTOBER), (2, None), *[(3, NOVEMBER)] * 99]
    )
    assert build(warehouse, PROJECT).succeeded
    return warehouse


@pytest.mark.parametrize(
    ("target", "own_schema", "expected"),
    [
        ("production", " own ", "own"),
        ("production", None, "default"),
        ("production-sandbox", "own", "default"),
        ("development-sandbox", "own", "default"),
        ("local-setup", "own", "own"),
        ("Local", "own", "default"),
        ("staging", "own", "default"),
    ],
)
def test_resolves_schema_by_target(target, own_schema, expected):
    assert resolve_schema(target, own_schema, "default") == expected


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        ("", "abcd"),
        ("b", "b"),
        ("+b", "ab"),
        ("b+", "bd"),
        ("+b+", "abd"),
        ("d a", "ad"),
        ("+d", "abcd"),
    ],
)
def test_selects_models_in_dependency_order(selection, expected):
    from_clauses = {
        "a": "{raw}",
        "b": "{a}",
        "c": "{a}",
        "d": "{b} JOIN {c} USING (id)",
    }
    models = [
        Model.from_sql(name, name, f"SELECT * FROM {from_clause}")
        for name, from_clause in from_clauses.items()
    ]
    selected_models = Project({"raw": "some.table"}, [], models, "default").select(
        selection.split()
    )
    assert "".join(model.name for model in selected_models) == expected


def test_rejects_unknown_model_names():
    with pytest.raises(ValueError, match="unknown model"):
        PROJECT.select(["+nothing"])
    with pytest.raises(ValueError, match="declared before it"):
        Project(
            {}, [], [Model.from_sql("a", "a", "SELECT * FROM {nothing}")], "default"
        )


def test_build_materializes_models_as_managed_tables_with_descriptions(spark, built):
    for model in PROJECT.models:
        table_name = PROJECT.table(model.name)
        logical_table, physical_table = (
            spark.catalog.getTable(built.catalog_name(name))
            for name in (table_name, built.version(table_name))
        )
        assert (physical_table.tableType, logical_table.description) == (
            "MANAGED",
            model.description,
        )
    assert (
        to_multiset(built.read(PUBLISHED))
        == to_multiset(built.read(INTERNAL))
        == to_multiset([(OCTOBER, 1), (NOVEMBER, 99)])
    )


def test_sql_model_supports_chained_ctes(built):
    query = """
        WITH dated AS (SELECT * FROM {descriptors} WHERE p_creation_month IS NOT NULL),
             years AS (SELECT year(p_creation_month) AS year, count(*) AS num_orders FROM dated GROUP BY 1)
        SELECT * FROM years"""
    build(
        built,
        Project(
            {"descriptors": SOURCE_TABLE},
            [],
            [Model.from_sql("yearly", "years", query)],
            "trial",
        ),
    )
    assert to_multiset(built.read("trial.years")) == to_multiset([(2022, 101)])


def test_failed_data_test_skips_models_and_leaves_files_unchanged(built):
    files_before = [built.read(name).inputFiles() for name in (INTERNAL, PUBLISHED)]
    write_source_table(built, [(None, NOVEMBER)] * 2)
    report = build(built, PROJECT)
    assert not report.succeeded
    assert (report.failures, report.models) == (
        {"source_test": 2},
        {"internal": "skipped", "published": "skipped"},
    )
    assert [
        built.read(name).inputFiles() for name in (INTERNAL, PUBLISHED)
    ] == files_before


def test_incremental_build_preserves_earlier_months_and_unselected_models(built):
    published_files = built.read(PUBLISHED).inputFiles()
    write_source_table(built, [(1, NOVEMBER)])
    build(built, PROJECT, select=["internal"], recount_from=NOVEMBER)
    assert to_multiset(built.read(INTERNAL)) == to_multiset(
        [(OCTOBER, 1), (NOVEMBER, 1)]
    )
    build(built, PROJECT, select=["internal"], recount_from=NOVEMBER, full_refresh=True)
    assert to_multiset(built.read(INTERNAL)) == to_multiset([(NOVEMBER, 1)])
    assert built.read(PUBLISHED).inputFiles() == published_files


def test_sandbox_build_does_not_create_custom_schemas(spark, warehouse):
    write_source_table(warehouse, [(1, NOVEMBER)])
    build(warehouse, PROJECT, target="production-sandbox")
    assert to_multiset(warehouse.read("sandbox.monthly_orders")) == to_multiset(
        [(NOVEMBER, 1)]
    )
    assert not any(
        spark.catalog.databaseExists(name + warehouse.suffix)
        for name in ("refined", "shared")
    )


def test_loads_seeds_only_for_setup_target(warehouse, tmp_path):
    (tmp_path / "export.csv").write_text(
        '"order_id","p_creation_month"\r\n"1","2022-11-01"\r\n"x",""\r\n'
    )
    assert not load_seed(warehouse, str(tmp_path), "local")
    assert not warehouse.exists(SOURCE_TABLE)
    for _ in range(2):
        assert load_seed(warehouse, str(tmp_path), SEED_TARGET)
    assert to_multiset(warehouse.read(SOURCE_TABLE)) == to_multiset([(1, NOVEMBER)])
    assert to_multiset(
        warehouse.read(DESCRIPTOR_LINES_QUARANTINE).drop("file_path")
    ) == to_multiset([('"x",""', "bad order_id")])
