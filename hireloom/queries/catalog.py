"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hireloom.queries import (
    embeddings,
    exports,
    ingest,
    market,
    matching,
    model,
    resumes,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions that are annotated to return a DataFrame, keyed by name."""
    return {
        name: function
        for module in (ingest, exports, market, resumes, embeddings, matching, model)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
