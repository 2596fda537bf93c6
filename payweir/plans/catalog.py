"""Look up the built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from payweir.plans import (
    analysis,
    anomalies,
    evaluation,
    exploration,
    features,
    ledger,
    merges,
    models,
    mules,
    operations,
    risk_reports,
    scoring,
    stream_alerts,
    streams,
)

_JOB_MODULES = (
    analysis,
    ledger,
    features,
    exploration,
    models,
    anomalies,
    mules,
    scoring,
    risk_reports,
    evaluation,
    operations,
    merges,
    streams,
    stream_alerts,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
