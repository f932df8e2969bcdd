"""Discovery of built-in jobs."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

_JOB_MODULES = (
    "plans.workbooks",
    "plans.upkeep",
    "plans.features",
    "plans.baselines",
    "plans.preparation",
    "plans.fitting",
    "plans.training",
    "plans.scoring",
    "plans.tasks",
    "plans.releases",
    "plans.machine_models",
    "plans.evaluation",
    "plans.model_checks",
    "plans.classifiers",
    "plans.failures",
    "plans.alerts",
    "plans.profiles",
    "plans.estimates",
    "streaming.scoring",
    "streaming.labels",
    "streaming.episodes",
    "streaming.learning",
    "streaming.monitors",
    "streaming.uploads",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public ``(spark, data_dir, ...)`` functions, keyed by name."""
    jobs = {}
    for module in (
        importlib.import_module(f"wearcast.{name}") for name in _JOB_MODULES
    ):
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if (
                is_module_function
                and not name.startswith("_")
                and _takes_data_dir(member)
            ):
                jobs[name] = member
    return jobs


def _takes_data_dir(func: Callable) -> bool:
    return list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
