"""Registry of all built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedgate.plans.cdc import queries as cdc
from feedgate.plans.inbox import queries as inbox
from feedgate.plans.lake import queries as lake
from feedgate.plans.partner import queries as partner
from feedgate.plans.warehouse import queries as warehouse
from feedgate.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (partner, inbox, lake, warehouse, cdc, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
