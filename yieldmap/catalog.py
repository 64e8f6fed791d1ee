"""Discover the jobs that run on a data directory by their ``(spark, data_dir, ...)`` signature."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from yieldmap import plans
from yieldmap.streaming import replays

Job = Callable[..., DataFrame]

_EXCLUDED_MODULE = "inputs"


def discover_jobs() -> dict[str, Job]:
    """Return all job functions, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if module.name != _EXCLUDED_MODULE
    ]
    modules = [
        *(import_module(f"{plans.__name__}.{name}") for name in module_names),
        replays,
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
