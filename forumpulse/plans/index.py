"""Registry of named queries, built from the public functions of the modules below."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from forumpulse.plans import (
    audits,
    community,
    estimates,
    exploration,
    ingest,
    models,
    sentiment,
    series,
    streams,
    text,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        ingest,
        sentiment,
        series,
        text,
        exploration,
        audits,
        community,
        estimates,
        models,
        streams,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
