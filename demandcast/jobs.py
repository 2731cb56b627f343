"""Registry of jobs by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from demandcast.plans import (
    backtests,
    end_to_end,
    exports,
    forecasts,
    ingest,
    insights,
    learning,
    panels,
    profiles,
    releases,
    scorecards,
    trends,
    upkeep,
)
from demandcast.streaming import jobs as streams

Job = Callable[..., DataFrame]

MODULES = (
    end_to_end,
    releases,
    ingest,
    panels,
    profiles,
    insights,
    backtests,
    forecasts,
    trends,
    learning,
    exports,
    scorecards,
    upkeep,
    streams,
)

# A job is a public function defined in these modules whose first parameters are (spark, data_dir).
JOBS: dict[str, Job] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
}


def writes_output(job: Job) -> bool:
    """Check whether a job takes ``out_dir``, meaning it writes its own tables or reports."""
    return "out_dir" in inspect.signature(job).parameters
