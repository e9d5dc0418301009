"""Registry of named queries that run against a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tallyhaul.audit import queries as audit
from tallyhaul.ledgers import queries as ledgers
from tallyhaul.models import queries as models
from tallyhaul.plans import queries as plans
from tallyhaul.quality import queries as quality
from tallyhaul.reports import queries as reports
from tallyhaul.shipping import queries as shipping
from tallyhaul.sources import queries as sources

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a ``queries`` module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = {
    name: query
    for module in (shipping, sources, plans, quality, reports, ledgers, audit, models)
    for name, query in discover_queries(module).items()
}
