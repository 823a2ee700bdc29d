"""Discover the built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lendwatch.queries import (
    cleaning,
    drift,
    exploration,
    features,
    labels,
    monitoring,
    runs,
    scoring,
    selection,
    training,
)

Job = Callable[[SparkSession, str], DataFrame]

_DATA_MODULES = (cleaning, labels, features, exploration)
_MODEL_MODULES = (selection, training, scoring, drift, monitoring, runs)


def discover_jobs() -> dict[str, Job]:
    """Collect the job modules' public functions that return a DataFrame, in pipeline order."""
    return {
        name: member
        for module in (*_DATA_MODULES, *_MODEL_MODULES)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(member).return_annotation is DataFrame
    }
