"""Built-in jobs. Each takes a Spark session and the directory of the shop's Parquet tables, and returns a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a new directory under the checkpoint directory.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwatch.plans import (
    abuse,
    models,
    orders,
    quality,
    reports,
    rings,
    scores,
    streams,
    updates,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name."""
    return {
        name: function
        for module in (
            orders,
            scores,
            reports,
            quality,
            abuse,
            rings,
            models,
            updates,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
