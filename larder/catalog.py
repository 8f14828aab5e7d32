"""Look up jobs and their equivalent SQL queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

from larder import plans, streaming

_USES = "-- uses:"


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover jobs: public functions that take `spark` and `data_dir` and return a DataFrame."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs.update(
                inspect.getmembers(importlib.import_module(module.name), _is_job)
            )
    return dict(sorted(jobs.items()))


@cache
def sql_files() -> dict[str, Path]:
    """Return the `.sql` file path of each job that has one, keyed by name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def build_job_sql(name: str) -> str:
    """Build a single DuckDB query that computes a job's result from the input tables.

    A SQL file can declare dependencies on a `-- uses:` line; these are prepended as CTEs.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files()[cte_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES):
                for dependency in line.removeprefix(_USES).split(","):
                    add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        member.__module__.startswith((plans.__name__, streaming.__name__))
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )
