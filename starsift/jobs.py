"""Discover runnable jobs and index them by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from starsift import plans

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Collect the public functions that take ``spark`` first from each ``starsift.plans`` module."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_") and _takes_session(member)
    }


def _takes_session(function: Callable) -> bool:
    return next(iter(inspect.signature(function).parameters), None) == "spark"
