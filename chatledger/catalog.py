"""Job discovery. A job is a public function that requires only ``(spark, data_dir)``."""

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from chatledger import plans, streaming

Job = Callable[[SparkSession, str], DataFrame]


@cache
def jobs() -> dict[str, Job]:
    """Return all jobs in `plans` and `streaming`, keyed by name."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                if member.__module__ == module_info.name and _is_job(member):
                    jobs_by_name[name] = member
    return dict(sorted(jobs_by_name.items()))


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def parameters(job: Job) -> dict[str, inspect.Parameter]:
    """Return a job's optional parameters, such as its dates, keys and folders."""
    params = inspect.signature(job).parameters
    return {
        name: param
        for name, param in params.items()
        if param.default is not param.empty
    }


def _is_job(function: Callable) -> bool:
    optional = parameters(function)
    required = [
        name for name in inspect.signature(function).parameters if name not in optional
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")
