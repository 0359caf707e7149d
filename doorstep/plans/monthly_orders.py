"""Monthly order counts: source definition, seed loader, source test, and the internal and published models."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from doorstep.plans.builds import Model, Project
from doorstep.quality.data_tests import RowTest, not_null
from doorstep.schemas import DESCRIPTOR_SCHEMA
from doorstep.sources.csv_files import LINE_DETAILS, read_csv_files
from doorstep.storage.scratch import ScratchDir
from doorstep.storage.warehouse import Warehouse

MONTH = "p_creation_month"

# Start months for the counts and the not-null order id test, and the row limit for trial builds.
COUNT_START_DATE = date(2022, 9, 1)
TEST_START_DATE = date(2022, 11, 1)
TRIAL_ROW_LIMIT = 500

SOURCE = "order_descriptors"
SOURCE_TABLE = "descriptors.order_descriptors"
DESCRIPTOR_LINES_QUARANTINE = "quarantine.descriptor_lines"
SEED_TARGET = "local-setup"


def count_orders_by_month(
    descriptors: DataFrame,
    counted_from: date = COUNT_START_DATE,
    row_limit: int | None = None,
) -> DataFrame:
    """Count rows per ``p_creation_month`` as ``num_orders``. If ``row_limit`` is set, keep only the earliest months."""
    recent = descriptors.filter(col(MONTH) >= lit(counted_from))
    counts = recent.groupBy(MONTH).agg(count("*").alias("num_orders"))
    return counts if row_limit is None else counts.orderBy(MONTH).limit(row_limit)


def order_id_test(
    test_start_date: date = TEST_START_DATE, name: str = "source_test"
) -> RowTest:
    """Return a not-null test on ``order_id`` for descriptors from ``test_start_date`` onwards."""
    return not_null(
        name, SOURCE, "order_id", scope=f"{MONTH} >= DATE '{test_start_date}'"
    )


def monthly_orders_project(
    counted_from: date = COUNT_START_DATE,
    test_start_date: date = TEST_START_DATE,
    row_limit: int | None = None,
    internal_schema: str | None = "refined",
    published_schema: str | None = "shared",
    default_schema: str = "sandbox",
    source_table: str = SOURCE_TABLE,
) -> Project:
    """Define a project in which ``internal`` computes the counts and ``published`` copies them for other teams.

    ``source_table`` is ``schema.table`` or ``catalog.schema.table``. It is read in place and never modified.
    """
    internal = Model(
        name="internal",
        table="monthly_order_counts",
        inputs=[SOURCE],
        query=partial(
            count_orders_by_month, counted_from=counted_from, row_limit=row_limit
        ),
        schema=internal_schema,
        period_column=MONTH,
        description="Orders per creation month, for use within the team",
    )
    published = Model.from_sql(
        name="published",
        table="monthly_orders",
        statement="SELECT * FROM {internal}",
        schema=published_schema,
        description="Orders per creation month, as published to other teams",
    )
    return Project(
        {SOURCE: source_table},
        [order_id_test(test_start_date)],
        [internal, published],
        default_schema,
    )


def load_seed(
    warehouse: Warehouse, csv_path: str, target: str, line_sep: str | None = None
) -> bool:
    """Overwrite the source table with valid CSV rows and the quarantine table with rejected lines.

    Another team owns the source table, so it is seeded only for the local setup target.
    For any other target, write nothing and return ``False``.
    """
    if target != SEED_TARGET:
        return False
    is_loaded = col("outcome") == "loaded"
    is_rejected = col("outcome") == "rejected"
    lines = read_csv_files(warehouse.spark, csv_path, DESCRIPTOR_SCHEMA, line_sep)
    with ScratchDir(warehouse.spark) as scratch:
        parsed = scratch.store(
            lines.withColumn("line_text", when(is_rejected, col("line_text")))
        )
        warehouse.overwrite(
            parsed.filter(is_rejected).select(*LINE_DETAILS),
            DESCRIPTOR_LINES_QUARANTINE,
        )
        warehouse.overwrite(
            parsed.filter(is_loaded).select(DESCRIPTOR_SCHEMA.names), SOURCE_TABLE
        )
    return True
