"""Test helpers for comparing query results."""

import math
from collections import Counter
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests.datasets import SCHEMAS
from tillbook.catalog import get_builtin_queries
from tillbook.definitions import prepend_shared_ctes

QUERIES = get_builtin_queries()


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None) - value.utcoffset() if value.tzinfo else value
    if isinstance(value, list):
        return tuple(value)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def collect_rows(result, *columns):
    """Collect a DataFrame or Arrow table as normalized tuples (UTC timestamps, NaN as a string)."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(
            *(result[name].to_pylist() for name in columns or result.column_names)
        )
    return [tuple(map(_normalize_value, row)) for row in result]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual_counts = Counter(collect_rows(actual))
    expected_counts = Counter(collect_rows(expected))
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())

    def is_close(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
        return left == right

    if len(unexpected) == len(missing):
        for row in list(unexpected):
            matching_row = next(
                (
                    candidate
                    for candidate in missing
                    if all(map(is_close, row, candidate))
                ),
                None,
            )
            if matching_row is None:
                break
            unexpected.remove(row)
            missing.remove(matching_row)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected: {sorted(unexpected, key=repr)[:3]!r:.900}\n"
        f"{len(missing)} missing: {sorted(missing, key=repr)[:3]!r:.900}"
    )


def run_sql(statement, data_dir, **table_overrides):
    """Run SQL on a dataset in DuckDB, optionally overriding its tables with Arrow tables."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            stored_table = conn.read_parquet(f"{data_dir}/{name}.parquet")
            conn.register(name, table_overrides.get(name, stored_table))
        return conn.sql(statement).to_arrow_table()


def run_sql_with_ctes(statement, data_dir, **table_overrides):
    """Call `run_sql` with the library's shared CTEs prepended to the statement."""
    return run_sql(prepend_shared_ctes(statement), data_dir, **table_overrides)


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def local(path):
    return Path(urlparse(path).path)


def get_file_row_counts(directory):
    """Return the row count of each Parquet file under a directory."""
    files = local(directory.path).rglob("*.parquet")
    return {path: pq.read_metadata(path).num_rows for path in files}


def fail_first_task_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after its last batch."""

    def fail_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a lost task, made up for the test")

    return df.mapInArrow(fail_after_last_batch, df.schema)
