"""Dealer job discovery. A job is a public function whose first parameters are ``(spark, input_dir)``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

_JOB_PACKAGES = (
    "alerts",
    "analysis",
    "briefs",
    "estimates",
    "kpis",
    "models",
    "peers",
    "plans",
    "profiles",
    "quality",
    "sources",
    "summaries",
    "visits",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in module order."""
    jobs = {}
    for module in _iter_job_modules():
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_in_module = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            parameters = list(inspect.signature(function).parameters)
            if is_public_in_module and parameters[:2] == ["spark", "input_dir"]:
                jobs[name] = function
    return jobs


def _iter_job_modules() -> Iterator[ModuleType]:
    for name in _JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)
