"""Discover the built-in queries by name."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction, signature
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from panelkeeper import queries


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's functions whose first parameters are ``spark, data_dir``, by name."""
    modules = iter_modules(queries.__path__, prefix=f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in getmembers(import_module(module.name), isfunction)
        if list(signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
