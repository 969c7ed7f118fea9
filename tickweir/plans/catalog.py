"""Look up jobs and their reference SQL by name.

Most jobs have an accompanying ``NAME.sql``, an equivalent DuckDB query written for clarity rather
than scale. The tests compare the results of the two.
"""

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

AREAS = ("feed", "topic", "history", "quality", "monitoring", "market")

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in ``AREAS`` order."""
    modules = (importlib.import_module(f"{__package__}.{area}.jobs") for area in AREAS)
    return {
        name: job
        for module in modules
        for name, job in get_public_functions(module).items()
    }


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return a module's public functions in definition order, excluding imported ones."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql(name: str) -> str | None:
    """Load ``NAME.sql`` with its ``-- uses:`` dependencies as CTEs, or return None if the file does not exist."""
    path = next(Path(__file__).parent.glob(f"*/{name}.sql"), None)
    if path is None:
        return None
    sql = path.read_text()
    if not (uses_match := _USES_PATTERN.search(sql)):
        return sql
    ctes = ", ".join(
        f"{dependency} AS MATERIALIZED (\n{load_sql(dependency)})"
        for dependency in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"
