"""Registry of the built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardflow.plans import (
    audits,
    authorization,
    cycle,
    estimates,
    fraud,
    learning,
    messaging,
    monitoring,
    quality,
    reports,
    scenarios,
    serving,
    settlement,
)

Job = Callable[[SparkSession, str], DataFrame]

_CORE = (cycle, serving, quality, messaging, authorization, settlement, monitoring)
_ANALYSIS = (reports, audits, fraud, scenarios, estimates, learning)


def all_jobs() -> dict[str, Job]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: job
        for module in (*_CORE, *_ANALYSIS)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
