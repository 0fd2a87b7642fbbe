"""Registry of plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shopwire.plans import (
    activity,
    archive,
    ingestion,
    live,
    messages,
    models,
    orders,
    quality,
    stages,
    stock,
    tables,
)

_PLAN_MODULES = (
    ingestion,
    stages,
    messages,
    tables,
    archive,
    quality,
    orders,
    stock,
    activity,
    live,
    models,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in _PLAN_MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
