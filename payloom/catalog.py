"""Discover jobs that run on a feed directory by their ``(spark, data_dir, ...)`` signature."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from payloom import plans, streaming

Job = Callable[..., DataFrame]


def get_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, member in vars(import_module(module.name)).items():
                if inspect.isfunction(member) and member.__module__ == module.name:
                    if list(inspect.signature(member).parameters)[:2] == [
                        "spark",
                        "data_dir",
                    ]:
                        jobs[name] = member
    return jobs


def get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters after ``spark`` and ``data_dir``."""
    return list(inspect.signature(job).parameters.values())[2:]
