"""Catalog tables that can be overwritten atomically while they are being read.

Spark's built-in overwrite truncates a table before writing: concurrent reads fail, a crash loses
the data, and a table cannot be overwritten by a query that reads it. Here each version is an
immutable Parquet table stored in `<location>/<table>/v<number>_...`. The table's public name is a
view, which a single `ALTER VIEW` switches to the next version. Sessions cache file listings but not
view definitions, so readers never need to refresh.

Each table must have a single writer at a time.
"""

import dataclasses
import time
from collections import defaultdict
from collections.abc import Callable
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.runtime import session_defaults
from tillbook.schema import TableNames
from tillbook.sources.buckets import choose_key_join_hint
from tillbook.sources.folders import Folder
from tillbook.sources.scratch import WRITE_SETTINGS, OwnFolder, scratch_folder
from tillbook.sources.statements import (
    COMMIT,
    DELETED,
    buckets_clause,
    latest_state_sql,
    properties_clause,
    sql_name,
    sql_literal,
)
from tillbook.sources.versions import TableOptions, Version, Versions, number_of

RETENTION = timedelta(hours=1)

# Table property that marks a view as managed by this library.
_MANAGED_PROPERTY = "tillbook.managed"


class UnmanagedTableError(ValueError):
    """Raised when a job targets an existing table that this library does not manage."""

    def __init__(self, name: str) -> None:
        super().__init__(
            f"{name} was made by other means; it is left alone unless you adopt it"
        )


class Namespace:
    """A catalog schema, named `schema` or `catalog.schema`, and its tables.

    `location` is where `create` stores a new schema; by default, under the warehouse directory.
    `tables` holds the names of the five pipeline tables.

    A superseded version is kept for the `retention` period so that in-flight queries can finish.
    It is then deleted, but only if this instance wrote it. Files from previous runs are never
    deleted; `expire` lists them for a retention job.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        retention: timedelta = RETENTION,
        tables: TableNames = TableNames(),
    ) -> None:
        if len({table.lower() for table in tables}) < len(tables):
            raise ValueError(
                f"The tables need five different names, not {tuple(tables)}"
            )
        self.spark = spark
        self.name = name
        self.retention = retention
        self.tables = tables
        self._requested_location = location
        self._is_open = False
        # Table -> version folder -> publish time, for versions written by this instance.
        self._published: dict[str, dict[OwnFolder, float]] = defaultdict(dict)

    @cached_property
    def folder(self) -> Folder:
        return Folder(
            self.spark, self._describe(f"SCHEMA {self.qualified()}")["Location"]
        )

    def qualified(self, table: str = "") -> str:
        """Return the quoted, fully qualified name of a table, or of the schema if omitted."""
        return sql_name(*self.name.split("."), table)

    def create(self) -> "Namespace":
        """Create the schema if it does not exist."""
        statement = f"CREATE SCHEMA IF NOT EXISTS {self.qualified()}"
        if self._requested_location:
            location = Folder(self.spark, self._requested_location).qualified()
            statement += f" LOCATION {sql_literal(location)}"
        self.spark.sql(statement)
        return self

    def open(self) -> "Namespace":
        """Create the schema if needed and `recover` the tables written by previous runs."""
        if not self._is_open:
            self.create().recover()
            self._is_open = True
        return self

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        """Read the current version. The result stays pinned to it if the table is overwritten."""
        # A stream may have appended files since this session cached the file listing.
        self.spark.catalog.refreshTable(self.qualified(table))
        return self.spark.table(self.qualified(table))

    def properties(self, table: str) -> dict[str, str]:
        """Return the table properties from the catalog."""
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()
        )

    def details(self, table: str) -> dict[str, str]:
        """Return the table's catalog metadata, such as `Type` and `Num Buckets`."""
        return self._describe(f"TABLE EXTENDED {self.qualified(table)}")

    def versions(self, table: str) -> Versions:
        return Versions(table, self.folder / table)

    def work_folder(self) -> OwnFolder:
        """Return a new folder for intermediate data, next to the tables so it needs no config."""
        return OwnFolder.inside(self.folder, "work")

    def overwrite(
        self, table: str, df: DataFrame, options: TableOptions = TableOptions()
    ) -> Version:
        """Create the table or replace its data and schema. `df` may read from the table.

        The existing comment and properties are preserved unless `options` overrides them.
        """
        return self.publish(self.stage(table, df, options))

    def store(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back by name."""
        self.overwrite(table, df)
        return self.read(table)

    def stage(
        self, table: str, df: DataFrame, options: TableOptions = TableOptions()
    ) -> Version:
        """Write the table's next version without publishing it."""
        versions = self.versions(table)
        if latest := versions.newest():
            properties = {**latest.options.properties, **options.properties}
            comment = options.comment or latest.options.comment
            options = dataclasses.replace(
                options, comment=comment, properties=properties
            )
        elif not self.exists(table) and self.exists(_original_table_name(table)):
            raise UnmanagedTableError(self.qualified(table))
        else:
            for name in (table, *options.views):
                self._refuse_if_foreign(name)
        return self.write(versions, df, options)

    def write(
        self,
        versions: Versions,
        df: DataFrame,
        options: TableOptions,
        validate: Callable[[], None] = lambda: None,
    ) -> Version:
        """Write `df` as the next version. `validate` may raise to roll back the write."""
        folder = versions.next_folder()
        observation = Observation()
        writer = df.observe(observation, F.count("*").alias("rows")).write.format(
            "parquet"
        )
        try:
            with session_defaults(df.sparkSession, WRITE_SETTINGS):
                if options.bucket_by:
                    # Bucketed writes require a table. Dropping an external table keeps its files.
                    temp_table = self.qualified(f"{versions.table}_{folder.name}")
                    writer = writer.bucketBy(options.buckets, options.bucket_by)
                    writer.saveAsTable(temp_table, path=folder.path)
                    self.spark.sql(f"DROP TABLE {temp_table}")
                else:
                    writer.save(folder.path)
            validate()
        except Exception:
            folder.remove()
            raise
        schema_ddl = df.schema.toNullable().toDDL()
        return Version.complete(
            versions.table, folder, schema_ddl, options, observation.get["rows"]
        )

    def publish(self, version: Version) -> Version:
        """Atomically point the table at a staged version, including any changes on top of it."""
        table, options = version.table, version.options
        self._define_view(table, self._query_for(version), options)
        for view, query in options.views.items():
            self._define_view(view, query.format(table=self.qualified(table)), options)

        if isinstance(version.folder, OwnFolder):
            publish_times = self._published[table]
            now = time.time()
            publish_times.setdefault(version.folder, now)
            for folder, replaced_at in zip(
                list(publish_times), list(publish_times.values())[1:]
            ):
                if now - replaced_at >= self.retention.total_seconds():
                    self._retire(table, folder)
        return version

    def recover(self, *tables: str) -> None:
        """Point `tables` (default: all) at the latest complete version found in storage.

        This finishes an overwrite that failed after its data was written, ignores one that failed
        earlier, and re-registers the tables in a non-persistent catalog.
        """
        names = tables or self._stored_tables()
        view_sql = {
            name: self.details(name).get("View Text")
            for name in filter(self.exists, names)
        }
        latest_versions = list(
            filter(None, (self.versions(name).newest() for name in names))
        )
        # Don't restore stale data under a name that is now a view of another table.
        derived_views = {
            view for version in latest_versions for view in version.options.views
        }
        for version in (v for v in latest_versions if v.table not in derived_views):
            all_views_exist = all(map(self.exists, version.options.views))
            if (
                view_sql.get(version.table) != self._query_for(version)
                or not all_views_exist
            ):
                self.publish(version)

    def adopt(self, *tables: str) -> list[str]:
        """Take over management of tables created outside this library and return their names.

        Each is renamed to `<table>_original` and never written to. A view under the old name
        exposes its data, comment and properties until a job overwrites or upserts it. The table is
        briefly unavailable between the rename and the view creation. If adoption fails there, jobs
        reject the name until it is retried. Missing and already managed tables are skipped.
        """
        adopted = []
        for table in tables:
            original = _original_table_name(table)
            if self.exists(table) and _MANAGED_PROPERTY not in self.properties(table):
                rename_clause = (
                    f"{self.qualified(table)} RENAME TO {self.qualified(original)}"
                )
                self.spark.sql(f"ALTER TABLE {rename_clause}")
            if self.exists(original) and not self.exists(table):
                comment = self.details(original).get("Comment")
                options = TableOptions(comment, self.properties(original))
                self._define_view(
                    table, f"SELECT * FROM {self.qualified(original)}", options
                )
                adopted.append(table)
        return adopted

    def superseded(
        self, *tables: str, older_than: timedelta = timedelta()
    ) -> list[Folder]:
        """List version folders superseded at least `older_than` ago, oldest first per table.

        Covers all tables if none are given.
        """
        superseded_folders = []
        cutoff = time.time() - older_than.total_seconds()
        for versions in map(self.versions, tables or self._stored_tables()):
            folders = versions.folders()
            completed = filter(None, map(versions.read, reversed(folders)))
            if version_at_cutoff := next(
                (v for v in completed if v.written_at <= cutoff), None
            ):
                superseded_folders += folders[: folders.index(version_at_cutoff.folder)]
        return superseded_folders

    def expire(self, table: str, retention: timedelta | None = None) -> list[str]:
        """Expire versions that have been superseded for longer than the retention period.

        All are dropped from the catalog, and those written by this instance are deleted. Returns
        the paths of the rest, which are safe to delete.
        """
        self.recover(table)
        min_age = self.retention if retention is None else retention
        expired = self.superseded(table, older_than=min_age)
        return [folder.path for folder in expired if not self._retire(table, folder)]

    def _query_for(self, version: Version) -> str:
        """Register a version's backing tables in the catalog and return the SQL that reads it."""
        prefix = _version_table_prefix(version.table, version.folder)
        options = version.options
        last_commit = version.changes.newest() if options.bucket_by else None
        if not last_commit:
            return f"SELECT * FROM {self._enter(prefix, version.columns, version.folder, options)}"

        # Changes may add columns. Sessions cache schemas, so each schema gets its own table name.
        schema = StructType(
            [f for f in StructType.fromDDL(last_commit.columns) if f.name != DELETED]
        )
        base_table = self._enter(
            f"{prefix}_base{len(schema)}", schema.toDDL(), version.folder, options
        )
        partition_clause = f"PARTITIONED BY ({COMMIT} bigint)"
        name = f"{prefix}_changes{len(schema)}"
        folder = version.changes.parent
        changes_table = self._enter(
            name, last_commit.columns, folder, options, partition_clause
        )
        self._enter_partitions(changes_table, version.changes)
        commits = filter(None, map(version.changes.read, version.changes.folders()))
        changed_row_count = sum(commit.row_count for commit in commits)
        # With an empty base table, a sort-merge join skips reading the changed keys.
        join_hint = "merge"
        if version.row_count:
            join_hint = choose_key_join_hint(
                changed_row_count, folder.size_bytes(), options.buckets
            )
        max_commit = number_of(last_commit.folder)
        return latest_state_sql(
            base_table,
            changes_table,
            schema.names,
            options.bucket_by,
            max_commit,
            join_hint,
        )

    def _enter(
        self,
        table: str,
        schema_ddl: str,
        folder: Folder,
        options: TableOptions,
        partition_clause: str = "",
    ) -> str:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({schema_ddl}) USING parquet"
            f" {partition_clause} {buckets_clause(options)} LOCATION {sql_literal(folder.path)}"
        )
        return self.qualified(table)

    def _enter_partitions(self, table: str, changes: Versions) -> None:
        registered = {
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {table}").collect()
        }
        partition_folders = {
            f"{COMMIT}={number_of(folder)}": folder for folder in changes.folders()
        }
        new_partitions = [
            f"PARTITION ({partition}) LOCATION {sql_literal(folder.path)}"
            for partition, folder in partition_folders.items()
            if partition not in registered and changes.read(folder)
        ]
        if new_partitions:
            self.spark.sql(
                f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(new_partitions)}"
            )

    def _define_view(self, view: str, query: str, options: TableOptions) -> None:
        name = self.qualified(view)
        properties = dict(options.properties)
        if self.exists(view):
            self._refuse_if_foreign(view)
            self.spark.sql(f"ALTER VIEW {name} AS {query}")
        else:
            self.spark.sql(
                f"CREATE VIEW {name} {properties_clause({_MANAGED_PROPERTY: 'true'})} AS {query}"
            )
        if options.comment:
            properties["comment"] = options.comment
        if properties:
            self.spark.sql(f"ALTER VIEW {name} SET {properties_clause(properties)}")

    def _refuse_if_foreign(self, table: str) -> None:
        if self.exists(table) and _MANAGED_PROPERTY not in self.properties(table):
            raise UnmanagedTableError(self.qualified(table))

    def _retire(self, table: str, folder: Folder) -> bool:
        """Drop a version from the catalog and delete its files if this instance wrote them.

        Returns whether the files were deleted.
        """
        pattern = sql_literal(f"{_version_table_prefix(table, folder)}*")
        for row in self.spark.sql(
            f"SHOW TABLES IN {self.qualified()} LIKE {pattern}"
        ).collect():
            self.spark.sql(f"DROP TABLE {self.qualified(row.tableName)}")
        owned_folder = next(
            (f for f in self._published[table] if f.name == folder.name), None
        )
        if owned_folder:
            owned_folder.remove()
            del self._published[table][owned_folder]
        return owned_folder is not None

    def _stored_tables(self) -> list[str]:
        names = (folder.name for folder in self.folder.subfolders())
        return [name for name in names if self.versions(name).folders()]

    def _describe(self, target: str) -> dict[str, str]:
        return {
            row[0]: row[1] for row in self.spark.sql(f"DESCRIBE {target}").collect()
        }


def scratch_namespace(
    spark: SparkSession, tables: TableNames = TableNames()
) -> Namespace:
    """Create an empty namespace in scratch space, for dry runs that must not touch real tables."""
    folder = scratch_folder(spark, "tables")
    return Namespace(spark, folder.name, folder.path, timedelta.max, tables).create()


def _original_table_name(table: str) -> str:
    return f"{table}_original"


def _version_table_prefix(table: str, folder: Folder) -> str:
    """Return the name prefix of a version's backing tables."""
    return f"{table}_v{number_of(folder)}_{folder.name[-8:]}"
