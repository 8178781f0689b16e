"""Job registry for the CLI."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart import jobs

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return this package's public functions whose first parameters are ``spark, data_dir``."""
    modules = [
        importlib.import_module(module.name)
        for module in pkgutil.iter_modules(jobs.__path__, prefix=f"{jobs.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
