"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gapfolio.plans import (
    analysis,
    curation,
    estimates,
    harvest,
    network,
    portfolio,
    streams,
    upkeep,
)
from gapfolio.plans.steps import harvest as harvest_steps
from gapfolio.plans.steps import models as model_steps

QUERY_MODULES = (
    harvest,
    portfolio,
    upkeep,
    curation,
    analysis,
    network,
    estimates,
    streams,
    harvest_steps,
    model_steps,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
