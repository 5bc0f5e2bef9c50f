"""Discovery of `(spark, data_dir)` report functions, so the CLI and notebooks can look them up by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Report = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("railtempo.jobs", "railtempo.plans", "railtempo.streaming")


def _is_report(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters) == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def discover_reports() -> dict[str, Report]:
    """Find every public function that takes `(spark, data_dir)` and returns a DataFrame, keyed by name."""
    reports = {}
    for package in map(importlib.import_module, _PACKAGES):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            reports.update(
                {
                    name: member
                    for name, member in members.items()
                    if _is_report(name, member)
                }
            )
    return dict(sorted(reports.items()))
