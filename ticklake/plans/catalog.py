"""Registry of named queries, used by the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ticklake.plans import (
    dashboard,
    exchange_rates,
    gold,
    history,
    ingest,
    learned,
    live,
    microstructure,
    operations,
    risk,
    silver,
    whole_lake,
)

AREAS = (
    ingest,
    exchange_rates,
    silver,
    gold,
    whole_lake,
    history,
    dashboard,
    microstructure,
    risk,
    operations,
    live,
    learned,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in AREAS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
