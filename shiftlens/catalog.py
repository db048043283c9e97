"""Discovery of the library's queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from shiftlens import models, plans, profiling, streaming

_PREFIX = "run_"


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all `run_*` functions, keyed by name without the prefix.

    Each takes a SparkSession and a data folder; any additional parameters have defaults.
    """
    modules = (
        importlib.import_module(module.name)
        for package in (plans, profiling, models, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name.removeprefix(_PREFIX): function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if name.startswith(_PREFIX)
    }
