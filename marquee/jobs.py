"""The catalog of runnable jobs, by name, each a function ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import approx_jobs, catalog_jobs, ingest_jobs, request_jobs, store_jobs, stream_jobs

_MODULES = (catalog_jobs, ingest_jobs, store_jobs, request_jobs, stream_jobs, approx_jobs)


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job function of the plan modules, by its name."""
    jobs: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in _MODULES:
        for name, value in vars(module).items():
            if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == module.__name__:
                params = list(getattr(value, "__annotations__", {}))
                if params[:2] == ["spark", "tables_dir"]:
                    jobs[name] = value
    return jobs


def reference_sql() -> dict[str, str]:
    """The SQL statement of each job whose result SQL states, by job name. Estimating jobs only
    have SQL for the exact value they approximate (``*_EXACT_SQL``), which is not listed here."""
    out = {}
    for module in _MODULES:
        for name, value in vars(module).items():
            if name.endswith("_EXACT_SQL"):
                continue
            if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str):
                out[name[: -len("_SQL")].lower()] = value
    return out
