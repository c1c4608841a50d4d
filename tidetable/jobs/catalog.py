"""Job discovery and reference SQL lookup."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

from tidetable import jobs

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all jobs by name: public functions taking ``(spark, data_dir)`` and returning a DataFrame."""
    jobs_by_name = {}
    for module_info in pkgutil.walk_packages(jobs.__path__, f"{jobs.__name__}."):
        for name, func in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            signature = inspect.signature(func)
            has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
            if (
                has_job_params
                and signature.return_annotation == "DataFrame"
                and name[0] != "_"
            ):
                jobs_by_name[name] = func
    return dict(sorted(jobs_by_name.items()))


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring as Markdown."""
    return inspect.getdoc(job).partition("\n")[0].replace("``", "`")


def get_reference_sql(job: Job) -> str | None:
    """Return the job's DuckDB reference query for default parameters, over views named after its datasets.

    Return None if the result is approximate, or depends on wall-clock time or file layout.
    """
    sql_file = (
        resources.files(job.__module__.rpartition(".")[0])
        / "sql"
        / f"{job.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
