"""Registry of all queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rosterloom.queries import (
    crawl,
    enrichment,
    explore,
    files,
    learning,
    repairs,
    roster,
    scoring,
    streams,
    web,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        files,
        roster,
        repairs,
        explore,
        crawl,
        web,
        scoring,
        enrichment,
        streams,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}
