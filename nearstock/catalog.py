"""Catalog of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from nearstock.jobs import loss_comparisons, reports, weekly_loss
from nearstock.models import queries as models
from nearstock.plans.audits import queries as audits
from nearstock.plans.estimates import queries as estimates
from nearstock.plans.planning import queries as planning
from nearstock.plans.returns import queries as returns
from nearstock.plans.sales import queries as sales
from nearstock.plans.supply import queries as supply
from nearstock.plans.waterfall import queries as waterfall
from nearstock.streaming import queries as streaming

JOB_MODULES = (weekly_loss, loss_comparisons, reports)
MODULES = (
    *JOB_MODULES,
    waterfall,
    sales,
    returns,
    supply,
    planning,
    audits,
    estimates,
    streaming,
    models,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions defined in ``MODULES`` whose first two parameters are ``spark`` and ``location``."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if list(inspect.signature(function).parameters)[:2] == ["spark", "location"]
    }
