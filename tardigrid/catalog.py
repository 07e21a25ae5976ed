"""Registry of named jobs and their reference SQL.

A job is a function ``NAME_job(spark, data_dir)``. Most have a ``sql/NAME.sql`` file next to their
module that computes the same result in plain DuckDB SQL, written for clarity rather than scale.
The tests compare each job's output with its reference query.
"""

import importlib
import pkgutil
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("tardigrid.plans", "tardigrid.streaming")
_JOB_SUFFIX = "_job"

# Queries may depend on each other and on the raw table views in sources/sql.
_SQL_PACKAGES = ("tardigrid.sources", *_JOB_PACKAGES)
_USES_PATTERN = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)


def jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by name."""
    jobs_by_name = {}
    for package in _JOB_PACKAGES:
        for module_info in pkgutil.iter_modules(
            importlib.import_module(package).__path__, f"{package}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if name.endswith(_JOB_SUFFIX):
                    jobs_by_name[name.removesuffix(_JOB_SUFFIX)] = member
    return dict(sorted(jobs_by_name.items()))


def _read_sql_file(name: str) -> str | None:
    for package in _SQL_PACKAGES:
        path = files(package) / "sql" / f"{name}.sql"
        if path.is_file():
            return path.read_text(encoding="utf-8")
    return None


def _resolve_sql_dependencies(name: str) -> dict[str, str]:
    """Return SQL by name for a query and its ``-- Uses:`` dependencies, in dependency order."""
    sql = _read_sql_file(name)
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            dependencies |= _resolve_sql_dependencies(dependency)
    return dependencies | {name: sql}


def get_job_sql(name: str) -> str:
    """Build a self-contained query over the three raw tables. The job must have reference SQL."""
    ctes = ",\n".join(
        f"{view} AS (\n{sql})" for view, sql in _resolve_sql_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def get_all_job_sql() -> dict[str, str]:
    """Return the reference query for every job that has one, keyed by job name."""
    return {name: get_job_sql(name) for name in jobs() if _read_sql_file(name)}
