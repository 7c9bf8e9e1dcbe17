"""Job discovery for the CLI and tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from placegrid.plans import (
    audits,
    containment,
    learning,
    lookups,
    maps,
    nearby,
    outlines,
    releases,
    reports,
    stages,
    store,
    streams,
)

_MODULES = (
    store,
    lookups,
    stages,
    containment,
    outlines,
    audits,
    reports,
    nearby,
    maps,
    releases,
    streams,
    learning,
)


def _is_job(func: Callable[..., object]) -> bool:
    signature = inspect.signature(func)
    has_job_params = list(signature.parameters)[:2] == ["spark", "tables"]
    return (
        has_job_params
        and signature.return_annotation == "DataFrame"
        and not func.__name__.startswith("_")
    )


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the plan modules' public ``(spark, tables, ...) -> DataFrame`` functions, keyed by name."""
    return {
        name: func
        for module in _MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and _is_job(func)
    }
