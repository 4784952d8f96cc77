"""Catalog of the jobs and reports that can be run by name against a data directory."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from postpulse import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in ``plans`` and ``streaming`` that take ``(spark, data_dir, ...)``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                leading_params = list(inspect.signature(function).parameters)[:2]
                if leading_params == ["spark", "data_dir"] and not name.startswith("_"):
                    jobs[name] = function
    return jobs
