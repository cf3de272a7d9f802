"""Registry of jobs by name, discovered from public entry points in ``plans`` and ``streaming``."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame

from garrigue import plans, streaming


def _find_jobs() -> Iterator[tuple[str, Callable[..., DataFrame]]]:
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, func in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                parameters = list(inspect.signature(func).parameters)
                has_job_signature = parameters[:2] == ["spark", "data_dir"]
                is_excluded = (
                    name.startswith(("_", "read_")) or func.__module__ != module.name
                )
                if has_job_signature and not is_excluded:
                    yield name, func


JOBS = dict(_find_jobs())
