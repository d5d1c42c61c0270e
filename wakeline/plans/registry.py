"""Every ready job by name, for running jobs from the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wakeline.plans import archive, areas, layers, preparation, receivers, tracks
from wakeline.streaming import jobs as stream_jobs

JOB_MODULES = (preparation, archive, tracks, layers, areas, receivers, stream_jobs)


def _is_job(fn) -> bool:
    if not inspect.isfunction(fn) or fn.__name__.startswith("_"):
        return False
    signature = inspect.signature(fn)
    # Helpers that name a folder take the same two parameters, but return no table.
    return list(signature.parameters)[:2] == ["spark", "tables_dir"] and signature.return_annotation in (DataFrame, "DataFrame")


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Job name to the function of ``(spark, tables_dir, **params)`` that runs it."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if _is_job(fn) and fn.__module__ == module.__name__:
                found[name] = fn
    return found
