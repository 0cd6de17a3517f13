"""Job discovery, used by the CLI to look up jobs by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hourledger.streaming.job import StreamJob

Job = Callable[[SparkSession, str], DataFrame]

JOB_PACKAGES = (
    "plans",
    "reports",
    "audits",
    "history",
    "streaming",
    "estimates",
    "models",
)


def all_jobs() -> dict[str, Job]:
    """Return all public functions whose parameters start with ``(spark, data_dir)``, by name."""
    return {
        function.__name__: function
        for package in JOB_PACKAGES
        for function in _iter_package_members(package, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def all_streams() -> dict[str, type[StreamJob]]:
    """Return all concrete streaming job classes, by name."""
    return {
        job_class.__name__: job_class
        for job_class in _iter_package_members("streaming", inspect.isclass)
        if issubclass(job_class, StreamJob) and not inspect.isabstract(job_class)
    }


def _iter_package_members(
    package_name: str, predicate: Callable[[Any], bool]
) -> Iterator[Any]:
    package = importlib.import_module(f"{__package__}.{package_name}")
    for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        for name, member in vars(importlib.import_module(module.name)).items():
            if (
                predicate(member)
                and member.__module__ == module.name
                and not name.startswith("_")
            ):
                yield member
