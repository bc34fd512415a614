"""Registry of named queries and the reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tillscope.plans import patterns, predictions, purchases, sales, streams, users

_USES_PATTERN = re.compile(r"^-- uses: (.+)\n", re.MULTILINE)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all named queries, keyed by name."""
    return {
        name: query
        for module in (users, purchases, sales, patterns, predictions, streams)
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_expected_sql(name: str) -> str:
    """Load ``sql/<name>.sql`` as a DuckDB statement that depends only on views of the raw tables.

    Dependencies on its ``-- uses:`` line are resolved recursively and prepended as common table expressions.
    Each CTE is named after its file unless aliased with ``file AS name``.
    """
    ctes: dict[str, str] = {}

    def add_cte(file: str, alias: str) -> None:
        sql = (resources.files(__package__) / "sql" / f"{file}.sql").read_text(
            encoding="utf-8"
        )
        for dependency in (
            spec.split()
            for line in _USES_PATTERN.findall(sql)
            for spec in line.split(",")
        ):
            if dependency[-1] not in ctes:
                add_cte(dependency[0], dependency[-1])
        ctes[alias] = _USES_PATTERN.sub("", sql)

    add_cte(name, name)
    return (
        "WITH "
        + ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
