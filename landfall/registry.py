"""Registry for looking up the library's queries by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = ("plans", "audits", "marts", "estimates", "streaming")


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2]
        in (["spark", "source"], ["spark", "data_dir"])
        and signature.return_annotation == "DataFrame"
    )


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover all public functions that take a session and data source and return a DataFrame."""
    registry = {}
    for name in PACKAGES:
        package = import_module(f"{__package__}.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for member in vars(import_module(module.name)).values():
                is_module_function = (
                    inspect.isfunction(member) and member.__module__ == module.name
                )
                if is_module_function and _is_query(member):
                    registry[member.__name__] = member
    return registry
