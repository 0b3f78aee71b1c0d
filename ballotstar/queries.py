"""Discovery of the library's built-in queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from ballotstar import analytics, identity, models, plans, quality

Query = Callable[..., DataFrame]


def all_queries() -> dict[str, Query]:
    """Return public functions whose first parameters are ``(spark, data_dir)``, in module order."""
    queries = {}
    for package in (plans, quality, analytics, identity, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if _is_query(member) and member.__module__ == module_info.name:
                    queries[name] = member
    return queries


def _is_query(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )
