"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wireloom.plans import (
    end_to_end,
    files,
    history,
    ingestion,
    learning,
    monitoring,
    network,
    patterns,
    reports,
    steps,
    totals,
    warehouse,
)

AREAS = (
    end_to_end,
    files,
    ingestion,
    warehouse,
    totals,
    history,
    reports,
    patterns,
    monitoring,
    network,
    learning,
    steps,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in AREAS
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
