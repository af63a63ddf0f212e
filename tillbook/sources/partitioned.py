"""Tables partitioned by a single column and loaded by partition overwrite."""

import json
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillbook.runtime import session_defaults
from tillbook.sources.namespace import Namespace
from tillbook.sources.scratch import WRITE_SETTINGS
from tillbook.sources.statements import buckets_clause, sql_name, sql_literal
from tillbook.sources.versions import TableOptions

PartitionValue = int | str | date | None

_OPTIONS_FILE = "_options.json"


@dataclass(frozen=True)
class PartitionedTable:
    """A table whose loads are idempotent because each overwrites its own partitions.

    The cost of a load depends on the data written, not the table size. However, loads are not
    atomic: readers may see partial results, and a failed load must be rerun.
    """

    namespace: Namespace
    name: str
    column: str
    column_type: str

    def read(self) -> DataFrame:
        return self.namespace.read(self.name)

    def buckets(self) -> int:
        return int(self.namespace.details(self.name)["Num Buckets"])

    def create_if_absent(
        self, like: DataFrame, options: TableOptions = TableOptions()
    ) -> None:
        """Create the table with the schema of `like` and recover any partitions in storage.

        If the table was stored before, its original bucketing takes precedence over `options`.
        """
        if self.namespace.exists(self.name):
            return
        spark = self.namespace.spark
        folder = self.namespace.folder / self.name
        if stored_options := folder.read_note(_OPTIONS_FILE):
            options = TableOptions(**json.loads(stored_options))
        else:
            folder.write_note(_OPTIONS_FILE, json.dumps(asdict(options)))
        schema_ddl = like.drop(self.column).schema.toNullable().toDDL()
        spark.sql(
            f"CREATE TABLE {self._qualified} ({schema_ddl}) USING parquet"
            " OPTIONS (partitionOverwriteMode 'DYNAMIC')"
            f" PARTITIONED BY ({sql_name(self.column)} {self.column_type})"
            f" LOCATION {sql_literal(folder.path)} {buckets_clause(options)}"
        )
        if stored_options:
            spark.catalog.recoverPartitions(self._qualified)

    def replace_partition(self, value: PartitionValue, df: DataFrame) -> None:
        """Overwrite the partition `value` with `df`, which may be empty."""
        self.create_if_absent(df)
        data_columns = [name for name in self.read().columns if name != self.column]
        with session_defaults(df.sparkSession, WRITE_SETTINGS):
            df.sparkSession.sql(
                f"INSERT OVERWRITE {self._qualified} {self._partition(value)} TABLE {{rows}}",
                rows=df.select(*data_columns),
            )

    def replace_partitions(self, df: DataFrame) -> None:
        """Dynamically overwrite the partitions present in `df`, which may read from this table.

        Each task writes one file per partition and bucket for which it has rows.
        """
        self.create_if_absent(df)
        with session_defaults(df.sparkSession, WRITE_SETTINGS):
            df.select(*self.read().columns).write.insertInto(
                self._qualified, overwrite=True
            )

    def drop_partition(self, value: PartitionValue) -> None:
        """Truncate a partition and drop it from the catalog."""
        spark = self.namespace.spark
        self.replace_partition(
            value, spark.createDataFrame([], self.read().schema).limit(0)
        )
        spark.sql(
            f"ALTER TABLE {self._qualified} DROP IF EXISTS {self._partition(value)}"
        )

    @property
    def _qualified(self) -> str:
        return self.namespace.qualified(self.name)

    def _partition(self, value: PartitionValue) -> str:
        literal = "NULL" if value is None else sql_literal(value)
        return f"PARTITION ({sql_name(self.column)} = {literal})"
