"""Registry of named queries and the reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pickwise.plans import (
    catalog,
    champions,
    dump,
    exports,
    history,
    models,
    players,
    recommendations,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    dump,
    catalog,
    history,
    players,
    champions,
    recommendations,
    models,
    streams,
    exports,
    steps,
)
_SQL_FOLDER = Path(__file__).with_name("sql")
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def get_named_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by function name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


@cache
def sql_files() -> dict[str, Path]:
    """Return SQL file paths keyed by name: one per query expressible in SQL, plus shared fragments."""
    return {path.stem: path for path in sorted(_SQL_FOLDER.rglob("*.sql"))}


def load_sql(name: str) -> str:
    """Load the named DuckDB query over the input tables, with its includes expanded."""
    return expand_sql(sql_files()[name].read_text(encoding="utf-8"))


def expand_sql(sql: str) -> str:
    """Recursively replace each `{{name}}` placeholder with the named SQL statement as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_sql(match[1])})", sql)
