"""Catalog of the named jobs and reports that run on a dataset, and their reference SQL.

A *query* is a public function whose first parameters are ``(spark, data_dir)``. If its result can
be specified exactly, ``sql/<name>.sql`` next to its module holds a reference implementation in
plain DuckDB SQL, which is not meant to scale. The tests compare each query with its reference SQL.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "streaming", "audits", "reports", "models")
_ROOT = Path(__file__).parent


def discover_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    queries = {}
    for package in _PACKAGES:
        for module_info in pkgutil.iter_modules([str(_ROOT / package)]):
            module = importlib.import_module(
                f"{__package__}.{package}.{module_info.name}"
            )
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and _is_query(function):
                    queries[name] = function
    return queries


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    is_public = not function.__name__.startswith("_")
    return is_public and has_query_params and signature.return_annotation == "DataFrame"


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference DuckDB SQL over the dataset's tables, or None if it has none."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_shared_views(sql_path.read_text()) if sql_path.exists() else None


def with_shared_views(statement: str) -> str:
    """Prepend the views in ``shared_views.sql`` to a DuckDB statement so it can reference them."""
    return f"{(_ROOT / 'shared_views.sql').read_text()}\nSELECT * FROM (\n{statement})"
