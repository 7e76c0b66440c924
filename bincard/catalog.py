"""Report registry and the reference SQL that defines each report's expected output."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

Report = Callable[..., DataFrame]

REPORT_PACKAGES = (
    "bincard.plans.parts",
    "bincard.plans.goods",
    "bincard.plans.audits",
    "bincard.plans.history",
    "bincard.plans.planning",
    "bincard.plans.materials",
    "bincard.plans.estimates",
    "bincard.plans.extracts",
    "bincard.jobs",
)


def reports() -> dict[str, Report]:
    """Return all ``(spark, source, run)`` functions in the packages' ``reports`` modules, keyed by name."""
    modules = [import_module(f"{package}.reports") for package in REPORT_PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters) == ["spark", "source", "run"]
    }


def read_reference_sql(report: Report, name: str | None = None) -> str | None:
    """Return the report's reference DuckDB SQL for the standard run, or None if it has none.

    Reads the query over the source tables from the ``sql`` folder in the report's package and prepends
    the shared views. ``name`` defaults to the report's name. The queries favour readability over speed.
    """
    query_file = (
        files(report.__module__.rpartition(".")[0])
        / "sql"
        / f"{name or report.__name__}.sql"
    )
    if not query_file.is_file():
        return None
    views_file = files("bincard.plans") / "shared_views.sql"
    return f"{views_file.read_text('utf-8')}\nSELECT * FROM (\n{query_file.read_text('utf-8')})"
