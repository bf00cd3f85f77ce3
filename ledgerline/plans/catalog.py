"""Every runnable job by name, for the command line and for batch schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import exploration_jobs, ingest_jobs, quality_jobs, warehouse_jobs

Job = Callable[[SparkSession, str], DataFrame]


def _public(module) -> dict[str, Job]:
    return {
        name: fn
        for name, fn in vars(module).items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
    }


JOBS: dict[str, Job] = {
    **_public(quality_jobs),
    **_public(warehouse_jobs),
    **_public(exploration_jobs),
    **_public(ingest_jobs),
}
