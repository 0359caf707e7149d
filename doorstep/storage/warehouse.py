"""Catalog tables and their write operations.

Each table is exposed as a view over its current *version*, a managed table in the same database. An overwrite writes
a new version and atomically repoints the view. No directory is renamed or copied, and the table is always readable.
"""

import json
import logging
import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif, substring_index
from pyspark.sql.types import StructType

from doorstep.session import settings_applied
from doorstep.storage.partitions import rebalance_for_write, get_partition_values
from doorstep.storage.scratch import new_scratch_path, unique_token

_log = logging.getLogger(__name__)

_PARTITION_PROPERTY = "doorstep.partition_column"
_EMPTIED_PROPERTY = "doorstep.emptied_partitions"
_VERSION_SUFFIX_PATTERN = "_v[0-9a-f]{12}"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A small write to many partitions is dominated by opening files, so avoid coalescing it into a single task.
_USE_ALL_CORES = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}

LayoutTransform = Callable[[DataFrame], DataFrame]


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


@dataclass(frozen=True)
class Warehouse:
    """The databases of one deployment. Tables are named ``database.table``.

    Attributes:
        spark: The session whose catalog holds the tables.
        root: The parent directory of new databases; ``None`` uses the catalog's default location.
        table_format: The Spark data source that new tables use, such as ``parquet`` or ``orc``.
        suffix: Appended to every database name, so that several warehouses can share one catalog.
    """

    spark: SparkSession
    root: str | None = None
    table_format: str = "parquet"
    suffix: str = ""

    @classmethod
    def isolated(cls, spark: SparkSession) -> Self:
        """Return a new, empty warehouse under the scratch root, isolated from other runs."""
        return cls(
            spark,
            root=new_scratch_path(spark, "warehouse"),
            suffix=f"_{unique_token()}",
        )

    def catalog_name(self, table: str) -> str:
        """Return the table's quoted SQL identifier. Tables in another catalog are prefixed with the catalog name."""
        *catalog, database, name = table.split(".")
        return ".".join(
            map(_quote_identifier, [*catalog, database + self.suffix, name])
        )

    def version(self, table: str) -> str:
        """Return the name of the table's current version. A table not created by a warehouse resolves to itself."""
        if re.search(f"{_VERSION_SUFFIX_PATTERN}$", table):
            return table
        metadata = self.spark.sql(
            f"DESCRIBE EXTENDED {self.catalog_name(table)}"
        ).collect()
        view_text = next(
            (row.data_type for row in metadata if row.col_name == "View Text"), ""
        )
        match = re.search(f"({_VERSION_SUFFIX_PATTERN})`$", view_text)
        return table + match[1] if match else table

    def companion(self, table: str, label: str) -> str:
        """Return the name of a companion table for the current version. Overwriting the table drops its companions."""
        return f"{self.version(table)}_{label}"

    def exists(self, table: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.catalog_name(table))

    def read(self, table: str) -> DataFrame:
        """Refresh and read the table, picking up writes from streams and other sessions."""
        self.spark.catalog.refreshTable(self.catalog_name(table))
        return self.spark.table(self.catalog_name(table))

    def read_for_update(self, table: str) -> DataFrame:
        """Recover any interrupted :meth:`replace_where`, then read. For jobs that modify or derive from the table."""
        self._finish_replacement(self.version(table))
        return self.read(table)

    def preview(self, table: str) -> None:
        """Print the table's schema and five sample rows."""
        df = self.read(table)
        df.printSchema()
        df.show(5, truncate=False, vertical=True)

    def properties(self, table: str) -> dict[str, str]:
        """Return the table properties of the current version."""
        return dict(
            self.spark.sql(
                f"SHOW TBLPROPERTIES {self.catalog_name(self.version(table))}"
            ).collect()
        )

    def is_partitioned(self, table: str) -> bool:
        """Return whether the table has a :meth:`partition_column`."""
        return _PARTITION_PROPERTY in self.properties(table)

    def partition_column(self, table: str) -> str:
        """Return the partition column of a table created by a warehouse.

        Only these tables are configured for dynamic partition overwrite. Others raise ``ValueError``, because
        the same overwrite would truncate them.
        """
        column = self.properties(table).get(_PARTITION_PROPERTY)
        if column is None:
            raise ValueError(f"{table} is not a partitioned table of this warehouse")
        return column

    def partitions(self, table: str, predicate: Column | None = None) -> set:
        """Return the partition values matching ``predicate`` from the catalog, without scanning files."""
        name = self.catalog_name(self.version(table))
        column = self.partition_column(table)
        raw_value = nullif(substring_index("partition", "=", -1), lit(_NULL_PARTITION))
        value = raw_value.cast(self.spark.table(name).schema[column].dataType)
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {name}").select(
            value.alias(column)
        )
        return {
            row[0]
            for row in (
                partitions_df if predicate is None else partitions_df.filter(predicate)
            ).collect()
        }

    def create_database(self, database: str) -> None:
        """Create the database under the warehouse root if it does not exist."""
        name = database + self.suffix
        statement = f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)}"
        if self.root is None:
            self.spark.sql(statement)
        else:
            self.spark.sql(
                f"{statement} LOCATION :folder", args={"folder": f"{self.root}/{name}"}
            )

    def create(
        self, table: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create an empty table and its database if they do not exist."""
        if not self.exists(table):
            self.switch(table, self._new_version(table, schema, partition_by, {}))

    def create_view(self, view: str, query: str) -> None:
        """Create a view and its database if they do not exist."""
        self.create_database(view.split(".")[0])
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.catalog_name(view)} AS {query}"
        )

    def register(self, table: str, path: str, file_format: str = "parquet") -> None:
        """Register existing files as an external table. They are not copied, and dropping the table keeps them."""
        self.create_database(table.split(".")[0])
        self.spark.catalog.createTable(
            self.catalog_name(table), path=path, source=file_format
        )

    def overwrite(
        self,
        df: DataFrame,
        table: str,
        partition_by: str | None = None,
        properties: Mapping[str, str] | None = None,
        arrange: LayoutTransform | None = None,
    ) -> None:
        """Replace the table's data, schema and properties.

        After a failure, readers see either the old or the new data, never a partial write. A version that was written
        but not published remains until the next overwrite. ``df`` may read from the target table. ``arrange``
        distributes the rows across write tasks.
        """
        version = self._new_version(table, df.schema, partition_by, properties or {})
        try:
            if arrange:
                self._insert(arrange(df), version)
            else:
                self._insert(df, version, partition_by)
        except BaseException:
            self.spark.sql(f"DROP TABLE {self.catalog_name(version)}")
            raise
        self.switch(table, version)
        if comment := (properties or {}).get("comment"):
            self.spark.sql(
                f"ALTER VIEW {self.catalog_name(table)} SET TBLPROPERTIES ('comment' = ?)",
                args=[comment],
            )
        self.drop_other_versions(table)
        _log.info("replaced %s", table)

    def switch(self, table: str, version: str) -> None:
        """Point the table's view at ``version``. An unversioned table with the same name is dropped first."""
        name, action = self.catalog_name(table), "CREATE"
        if self.exists(table):
            if self.version(table) == table:
                self.spark.sql(f"DROP TABLE {name}")
            else:
                action = "ALTER"
        self.spark.sql(
            f"{action} VIEW {name} AS SELECT * FROM {self.catalog_name(version)}"
        )

    def drop_other_versions(self, table: str) -> None:
        """Drop the table's previous and orphaned versions, along with their companion tables."""
        database, name = table.split(".")
        current_version = self.version(table).split(".")[1].lower()
        for row in sorted(
            self.spark.sql(
                f"SHOW TABLES IN {_quote_identifier(database + self.suffix)}"
            ).collect()
        ):
            match = re.fullmatch(
                f"({re.escape(name.lower())}{_VERSION_SUFFIX_PATTERN})(_.+)?",
                row.tableName,
            )
            if match and match[1] != current_version:
                stale = f"{database}.{row.tableName}"
                self.spark.sql(
                    f"DROP {'TABLE' if self.version(stale) == stale else 'VIEW'} {self.catalog_name(stale)}"
                )

    def create_if_absent(
        self, df: DataFrame, table: str, partition_by: str | None = None
    ) -> bool:
        """Create the table from ``df`` if it does not exist, and return whether it was created."""
        if self.exists(table):
            return False
        self.overwrite(df, table, partition_by)
        return True

    def append(self, df: DataFrame, table: str) -> None:
        """Append ``df`` as new files without rewriting existing data."""
        version = self.version(table)
        self._finish_replacement(version)
        self._insert(df, version, self.properties(version).get(_PARTITION_PROPERTY))

    def overwrite_partition(self, df: DataFrame, table: str, value: object) -> None:
        """Overwrite partition ``value`` with ``df``, without a shuffle. An empty ``df`` leaves it unchanged."""
        version = self.version(table)
        self._insert(
            df.withColumn(self.partition_column(version), lit(value)),
            version,
            overwrite=True,
        )

    def replace_where(
        self,
        df: DataFrame,
        table: str,
        predicate: Column,
        arrange: LayoutTransform | None = None,
    ) -> None:
        """Replace all partitions matching ``predicate``, dropping those that have no rows in ``df``.

        ``df`` may read from the target table. It is computed once into a staging table that is kept until all
        partitions are written, so the next job can recover an interrupted replacement without data loss. ``arrange``
        distributes the rows across the tasks that write the final files.
        """
        version = self.version(table)
        column = self.partition_column(version)
        staging_table = self.companion(version, "pending")
        self._finish_replacement(version)
        self._create_table(staging_table, df.schema, None, {})
        self._insert(df.filter(predicate), staging_table)
        to_drop = self.partitions(version, predicate) - get_partition_values(
            self.read(staging_table), column
        )
        property_args = [_EMPTIED_PROPERTY, json.dumps(list(to_drop), default=str)]
        self.spark.sql(
            f"ALTER TABLE {self.catalog_name(staging_table)} SET TBLPROPERTIES (? = ?)",
            args=property_args,
        )
        self._finish_replacement(version, arrange)
        _log.info("replaced partitions of %s", table)

    def drop_partitions(self, table: str, values: Collection) -> None:
        """Drop the partitions with the given values; ``None`` refers to the null partition."""
        name = self.catalog_name(self.version(table))
        column = _quote_identifier(self.partition_column(table))
        for value in values:
            raw_value = _NULL_PARTITION if value is None else str(value)
            self.spark.sql(
                f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({column} = ?)",
                args=[raw_value],
            )

    def _finish_replacement(
        self, version: str, arrange: LayoutTransform | None = None
    ) -> None:
        """Commit the staging table if its emptied-partitions property marks it as complete, then drop it either way."""
        staging_table = self.companion(version, "pending")
        if not self.exists(staging_table):
            return
        if to_drop_json := self.properties(staging_table).get(_EMPTIED_PROPERTY):
            if arrange:
                self._insert(arrange(self.read(staging_table)), version, overwrite=True)
            else:
                self._insert(
                    self.read(staging_table),
                    version,
                    self.partition_column(version),
                    overwrite=True,
                )
            self.drop_partitions(version, json.loads(to_drop_json))
        self.spark.sql(f"DROP TABLE {self.catalog_name(staging_table)}")

    def _new_version(
        self,
        table: str,
        schema: StructType,
        partition_by: str | None,
        props: Mapping[str, str],
    ) -> str:
        version = f"{table}_v{unique_token()}"
        self.create_database(table.split(".")[0])
        self._create_table(version, schema, partition_by, props)
        return version

    def _create_table(
        self,
        table: str,
        schema: StructType,
        partition_by: str | None,
        props: Mapping[str, str],
    ) -> None:
        columns = schema.toNullable().toDDL()
        statement = f"CREATE TABLE {self.catalog_name(table)} ({columns}) USING {_quote_identifier(self.table_format)}"
        if partition_by:
            statement += f" OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({_quote_identifier(partition_by)})"
            props = {**props, _PARTITION_PROPERTY: partition_by}
        if props:
            statement += f" TBLPROPERTIES ({', '.join(['? = ?'] * len(props))})"
        self.spark.sql(statement, args=[arg for pair in props.items() for arg in pair])

    def _insert(
        self,
        df: DataFrame,
        version: str,
        rebalance_by: str | None = None,
        overwrite: bool = False,
    ) -> None:
        name = self.catalog_name(version)
        aligned_df = df.select(
            [_quote_identifier(column) for column in self.spark.table(name).columns]
        )
        with settings_applied(self.spark, _USE_ALL_CORES if rebalance_by else {}):
            rebalance_for_write(aligned_df, rebalance_by).write.insertInto(
                name, overwrite=overwrite
            )
