"""Discovery of the library's analyses and jobs by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from tallyhouse import plans, streaming


def discover_analyses() -> dict[str, Callable]:
    """Return the public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        func.__name__: func
        for func in _iter_public_functions()
        if list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def discover_jobs() -> dict[str, Callable]:
    """Return the ``run_*`` functions, keyed by name. Each takes its sources and an output directory."""
    return {
        func.__name__: func
        for func in _iter_public_functions()
        if func.__name__.startswith("run_")
    }


def _iter_public_functions() -> Iterator[Callable]:
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    yield member
