"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import queries as models
from tillbook.operators import queries as steps
from tillbook.plans import run_queries, upsert_queries
from tillbook.quality import queries as quality
from tillbook.reports import queries as reports
from tillbook.sketches import queries as sketches
from tillbook.sources import queries as files
from tillbook.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    steps,
    files,
    run_queries,
    upsert_queries,
    quality,
    reports,
    streams,
    sketches,
    models,
)


def get_builtin_queries() -> dict[str, Query]:
    """Return every `(spark, data_dir) -> DataFrame` function defined in the query modules."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_query(member)
    }


def _is_query(func: Callable) -> bool:
    signature = inspect.signature(func)
    has_query_params = list(signature.parameters) == ["spark", "data_dir"]
    return has_query_params and signature.return_annotation is DataFrame
