"""Registry of named queries. Each takes a SparkSession and a source table directory or ``Sources`` instance."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fibrescout.history import queries as history
from fibrescout.jobs import queries as jobs
from fibrescout.models import queries as models
from fibrescout.network import queries as network
from fibrescout.plans import queries as plans
from fibrescout.plans import step_queries as steps
from fibrescout.quality import queries as quality
from fibrescout.sales import queries as sales
from fibrescout.sources import queries as sources
from fibrescout.streaming import queries as streaming

_QUERY_MODULES = (
    plans,
    jobs,
    quality,
    sales,
    network,
    history,
    streaming,
    models,
    sources,
    steps,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
