"""Registry of the built-in queries, used by the CLI to look them up by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stakewatch.plans import (
    anomalies,
    behaviour,
    detectors,
    estimates,
    learning,
    loads,
    logins,
    quality,
    reports,
    streams,
)

MODULES = (
    anomalies,
    behaviour,
    detectors,
    estimates,
    learning,
    loads,
    logins,
    quality,
    reports,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in ``MODULES``, keyed by name."""
    return {
        name: value
        for module in MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }
