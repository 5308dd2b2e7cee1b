"""Every named job of the library, by name: functions of (session, folder of source tables)."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strata.plans import catalog_jobs, jobs

# Input helpers that take the same arguments but are building blocks, not jobs.
HELPERS = {"readings", "decoded_readings", "bronze_rows", "silver_rows", "reading_files", "z_rows",
           "latest_deliveries", "plausible_measures", "refinery"}


def _public_jobs(module) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    out = {}
    for name, fn in inspect.getmembers(module, inspect.isfunction):
        if fn.__module__ != module.__name__ or name.startswith("_") or name in HELPERS:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            out[name] = fn
    return out


JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {**_public_jobs(jobs), **_public_jobs(catalog_jobs)}
