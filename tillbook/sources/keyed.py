"""A stored table with one row per key, maintained by upsert."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.dedup import hash_prefixed_keys
from tillbook.operators.merge import compute_merge_changes, get_rows_to_upsert
from tillbook.runtime import input_bytes
from tillbook.sources.buckets import BucketSize, align_to_buckets
from tillbook.sources.namespace import Namespace
from tillbook.sources.statements import DELETED, sql_name
from tillbook.sources.versions import TableOptions, Version


class MissingColumnError(ValueError):
    """The upsert source is missing a table column and would erase its stored values."""


class DuplicateKeyError(ValueError):
    """The upsert source has multiple rows for the same key."""


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: a view over a base table and a change table, both bucketed by key.

    An upsert writes only its own rows, as a new partition of the change table, and the view returns
    the latest state of each key. Reads slow down as changes accumulate, until `compact` merges them
    into a new base. Compaction and rebucketing never run automatically.

    A new base uses the given number of `buckets`, or a count derived from its size. `optional`
    lists the columns that a source may omit; they are filled with nulls.
    """

    namespace: Namespace
    name: str
    key: str
    buckets: int | BucketSize = BucketSize()
    optional: tuple[str, ...] = ()

    def read(self) -> DataFrame:
        return self.namespace.spark.table(self.namespace.qualified(self.name))

    def overwrite(self, rows: DataFrame) -> Version:
        """Create or replace the table with `rows`, without validating them."""
        return self._new_base(rows, input_bytes(rows))

    def create_if_absent(self, like: DataFrame) -> None:
        """Create an empty table with a schema and buckets to suit `like`, unless it already exists.

        A table missing only from the catalog is recovered, as recreating it would lose its rows.
        """
        if not self.namespace.exists(self.name):
            self.namespace.recover(self.name)
            if not self.namespace.exists(self.name):
                self._new_base(like.limit(0), input_bytes(like) or None)

    def upsert(self, rows: DataFrame, precedence: Sequence[str] = ()) -> int:
        """Insert rows with new keys and replace existing ones, creating the table if needed.

        With `precedence`, a stored row is replaced only by one that is greater in those columns.
        The upsert is idempotent. Returns the number of rows written.

        Columns are matched by name, ignoring order and case, and cast to the table's types. New
        columns are added to the schema and are null in the table's other rows. A source that is
        missing a column, or would write duplicate keys, is rejected and leaves the table unchanged.
        """
        self.create_if_absent(like=rows)
        return self._commit(self.upserted(rows, precedence))

    def upserted(self, rows: DataFrame, precedence: Sequence[str] = ()) -> DataFrame:
        """Return the change rows that `upsert` would write."""
        target_df, source_df = self._aligned(rows)
        if precedence:
            source_df = get_rows_to_upsert(target_df, source_df, self.key, precedence)
        return source_df.withColumn(DELETED, F.lit(False))

    def changes(self, rows: DataFrame, precedence: Sequence[str] = ()) -> DataFrame:
        """Preview an `upsert` with this `precedence`, as `old` and `new` structs per changed key."""
        return compute_merge_changes(*self._aligned(rows), self.key, precedence)

    def replace(self, keys_df: DataFrame, rows: DataFrame) -> int:
        """Delete the keys in `keys_df` and upsert `rows` in a single commit."""
        upserts_df = self.upserted(rows)
        deletes_df = (
            keys_df.select(self.key).distinct().join(upserts_df, self.key, "left_anti")
        )
        changes_df = upserts_df.unionByName(
            deletes_df.withColumn(DELETED, F.lit(True)), True
        )
        return self._commit(
            changes_df.repartition(self._base().options.buckets, self.key)
        )

    def stage(self, changes_df: DataFrame) -> Version:
        """Write the result of `upserted` without publishing it to readers."""
        base = self._base()
        key_col = F.col(sql_name(self.key))
        observation = Observation()
        # The rows are already partitioned by bucket, so finding duplicates needs a sort but no shuffle.
        key_window = Window.partitionBy(
            *hash_prefixed_keys(sql_name(self.key))
        ).orderBy(key_col)
        is_duplicate = F.row_number().over(key_window) > 1
        min_duplicate_key = F.min(F.when(F.col("_is_repeat"), key_col)).alias("key")
        observed_df = changes_df.withColumn("_is_repeat", is_duplicate).observe(
            observation, min_duplicate_key
        )

        def validate_unique_keys() -> None:
            if (duplicate_key := observation.get["key"]) is not None:
                raise DuplicateKeyError(
                    f"The source has several rows for {self.key} {duplicate_key!r}"
                )

        return self.namespace.write(
            base.changes,
            observed_df.drop("_is_repeat"),
            base.options,
            validate_unique_keys,
        )

    def compact(self, retention: timedelta | None = None) -> list[str]:
        """Merge all changes into a new base, and `expire` superseded versions.

        The data is unchanged, and the table stays readable throughout. Returns `expire`'s paths.
        """
        base = self._base()
        if base.changes.folders():
            self._new_base(self.read(), base.folder.size_bytes())
        return self.namespace.expire(self.name, retention)

    def _commit(self, changes_df: DataFrame) -> int:
        staged_version = self.stage(changes_df)
        self.namespace.publish(self._base())
        return staged_version.row_count

    def _base(self) -> Version:
        """Return the latest base. An adopted or unbucketed table is first copied to a new base."""
        latest_version = self.namespace.versions(self.name).newest()
        is_bucketed_by_key = (
            latest_version and latest_version.options.bucket_by == self.key
        )
        return latest_version if is_bucketed_by_key else self.overwrite(self.read())

    def _new_base(self, rows: DataFrame, size: int | None) -> Version:
        num_buckets = (
            self.buckets
            if isinstance(self.buckets, int)
            else self.buckets.count(rows, size)
        )
        options = TableOptions(bucket_by=self.key, buckets=num_buckets)
        return self.namespace.overwrite(
            self.name, rows.repartition(num_buckets, self.key), options
        )

    def _aligned(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the target and source rows, aligned to the same schema and bucketing."""
        target_schema = self.read().schema
        source_or_optional_names = {
            name.lower() for name in (*rows.columns, *self.optional)
        }
        if missing_names := [
            name
            for name in target_schema.names
            if name.lower() not in source_or_optional_names
        ]:
            raise MissingColumnError(
                f"The source lacks {', '.join(missing_names)} of {self.name}"
            )
        target_names = {name.lower() for name in target_schema.names}
        new_fields = [
            field for field in rows.schema if field.name.lower() not in target_names
        ]
        merged_schema = StructType([*target_schema, *new_fields]).toNullable()
        num_buckets = self._base().options.buckets
        return self.read().to(merged_schema), align_to_buckets(
            rows.to(merged_schema), self.key, num_buckets
        )
