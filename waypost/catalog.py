"""Discovery of built-in reports: public job functions that take ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from waypost import plans, streaming


def reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the report functions keyed by name, in alphabetical order."""
    reports_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            reports_by_name.update(inspect.getmembers(module, _is_report))
    return dict(sorted(reports_by_name.items()))


def _is_report(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and inspect.getfullargspec(member).args == ["spark", "data_dir"]
    )
