"""Discovery of the named queries and their SQL definitions."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PLANS_DIR = Path(__file__).parent


def named_queries() -> dict[str, Query]:
    """Return the queries from all domain packages, keyed by name."""
    domains = (
        module_info.name
        for module_info in pkgutil.iter_modules([str(_PLANS_DIR)])
        if module_info.ispkg
    )
    modules = [import_module(f"{__package__}.{domain}.queries") for domain in domains]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_definitions(**overrides: str) -> dict[str, str]:
    """Return self-contained DuckDB SQL over the feed views for each query that has a SQL definition.

    Each file declares its dependencies in a ``-- uses:`` line. ``overrides`` replace definitions
    by name, for example to run the analyses on stored rows instead of the feeds.
    """
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for path in _PLANS_DIR.glob("*/*.sql")
    } | overrides

    def resolve_dependencies(name: str) -> list[str]:
        dependencies = " ".join(
            re.findall(r"^-- uses: (.+)$", sql_by_name[name], re.MULTILINE)
        ).split()
        return [
            *(
                cte_name
                for dependency in dependencies
                for cte_name in resolve_dependencies(dependency)
            ),
            name,
        ]

    def build_sql(name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql_by_name[cte_name]})"
            for cte_name in dict.fromkeys(resolve_dependencies(name))
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_sql(name) for name in named_queries() if name in sql_by_name}
