"""Registry of plans by name, used by the CLI and other tools."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from deskwatch.plans import (
    accounts,
    learning,
    live,
    maintenance,
    monitor,
    positions,
    records,
    topic,
    trading,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: function
    for module in (
        monitor,
        topic,
        records,
        maintenance,
        accounts,
        trading,
        positions,
        live,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
