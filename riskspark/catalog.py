"""Job discovery and dispatch by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from dataclasses import fields, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskspark.learning.settings import Settings
from riskspark.plans import (
    audits,
    curves,
    features,
    inputs,
    loading,
    publishing,
    rating,
    scoring,
    screening,
    short_runs,
    training,
)
from riskspark.streaming import jobs as streams

_MODULES = (
    loading,
    audits,
    features,
    screening,
    inputs,
    training,
    scoring,
    rating,
    curves,
    publishing,
    short_runs,
    streams,
)


def _is_job(function: Callable[..., Any]) -> bool:
    signature = inspect.signature(function)
    required = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    has_job_params = required == ["spark", "input_dir"]
    is_public = not function.__name__.startswith("_")
    return is_public and has_job_params and signature.return_annotation == "DataFrame"


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public ``(spark, input_dir) -> DataFrame`` functions, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


def run_job(
    spark: SparkSession, name: str, input_dir: str, options: Mapping[str, Any]
) -> DataFrame:
    """Run a job by name. Each option sets a job parameter or a field of its ``settings``."""
    job = all_jobs()[name]
    parameters = inspect.signature(job).parameters
    kwargs = dict(options)
    if "settings" in parameters:
        overrides = {
            f.name: kwargs.pop(f.name) for f in fields(Settings) if f.name in kwargs
        }
        kwargs["settings"] = replace(parameters["settings"].default, **overrides)
    if unknown := sorted(set(kwargs) - set(parameters)):
        raise ValueError(f"{name} has no option {', '.join(unknown)}")
    return job(spark, input_dir, **kwargs)
