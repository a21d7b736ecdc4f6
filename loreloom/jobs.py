"""Registry of the jobs exposed by the CLI."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function taking ``(spark, ...)`` as a CLI job under its own name and return it unchanged."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package in map(
        importlib.import_module, ("loreloom.plans", "loreloom.streaming")
    ):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


def equivalent_sql(function: Job) -> str | None:
    """Return the job's equivalent DuckDB query over the raw tables, or None if it has none.

    The query is read from ``sql/NAME.sql`` next to the job's module. It may begin with ``WITH {name},`` to include the
    CTEs defined in ``sql/_name.sql``.
    """
    sql_dir = Path(inspect.getfile(function)).with_name("sql")
    path = sql_dir / f"{function.__name__}.sql"
    if not path.exists():
        return None
    statement = path.read_text("utf-8")
    for cte_path in sql_dir.glob("_*.sql"):
        statement = statement.replace(
            f"{{{cte_path.stem[1:]}}}", cte_path.read_text("utf-8").strip()
        )
    return statement
