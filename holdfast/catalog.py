"""Discover the library's jobs and their reference SQL queries, keyed by job name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from holdfast import plans, streaming

_JOB_PACKAGES = (plans, streaming)

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return public functions defined in `module` whose first parameters are (spark, data_dir)."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def discover_jobs() -> dict[str, Job]:
    """Return the jobs from all modules in `plans` and `streaming`, keyed by name."""
    jobs = {}
    for package in _JOB_PACKAGES:
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_reference_queries(
    packages: Sequence[ModuleType] = _JOB_PACKAGES,
) -> dict[str, str]:
    """Return the DuckDB reference query for each job whose result can be expressed in SQL."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in packages
        for file in sorted(
            (resources.files(package) / "sql").iterdir(), key=lambda f: f.name
        )
    }
