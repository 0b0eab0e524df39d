"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from milepost.plans import (
    fuel,
    history,
    live,
    places,
    predictions,
    quality,
    risk,
    safety,
    summaries,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        quality,
        summaries,
        safety,
        places,
        history,
        fuel,
        risk,
        predictions,
        live,
    )
    for name, member in vars(module).items()
    if inspect.getmodule(member) is module and not name.startswith("_")
}
