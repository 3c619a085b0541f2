"""Registry of named queries and the reference SQL that defines their expected results."""

import inspect
from collections.abc import Callable
from functools import cache
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession

from meterline.plans.analytics import queries as analytics
from meterline.plans.cleaning import queries as cleaning
from meterline.plans.maintenance import queries as maintenance
from meterline.plans.messages import queries as messages
from meterline.plans.models import queries as models
from meterline.plans.profiling import queries as profiling
from meterline.plans.quality import queries as quality
from meterline.plans.reconciliation import queries as reconciliation
from meterline.plans.replay import queries as replay
from meterline.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: func
    for module in (
        replay,
        messages,
        streaming,
        profiling,
        cleaning,
        maintenance,
        reconciliation,
        quality,
        analytics,
        models,
    )
    for name, func in vars(module).items()
    if inspect.isfunction(func)
    and func.__module__ == module.__name__
    and name[0] != "_"
}


@cache
def sql_files() -> dict[str, Path]:
    """Map names to paths for the queries and shared subqueries in all ``sql`` directories."""
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def expected_sql(name: str) -> str:
    """Return the DuckDB reference SQL for query ``name``, over views named after the tables.

    The SQL favours clarity over scalability. A ``$other`` placeholder expands to the SQL file of
    that name as a subquery.
    """
    template = Template(sql_files()[name].read_text(encoding="utf-8"))
    subqueries = {ref: f"(\n{expected_sql(ref)})" for ref in template.get_identifiers()}
    return template.safe_substitute(subqueries)
