"""Job registration and discovery."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from hazecast import plans, streaming

type Job = Callable[..., DataFrame]

_JOB_REGISTRY: dict[str, Job] = {}


def job[F: Job](function: F) -> F:
    """Register a function with the signature ``(spark, data_dir, ...)`` as a CLI job."""
    _JOB_REGISTRY[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Discover all batch and streaming jobs and return them keyed by name."""
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOB_REGISTRY.items()))
