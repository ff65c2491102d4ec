"""DuckDB reference SQL for each exact query, run against the tables in the data directory.

Statements live in the ``sql`` directory next to the corresponding code. They are written for clarity
rather than scale and are independent of the Spark code, so the tests compare the two. A statement
may reference the shared CTEs defined in ``sources/sql``, such as ``archive_records``, as tables.
"""

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

# In dependency order: each CTE may reference earlier ones.
_SHARED_CTES = (
    "archive_records",
    "csv_fields",
    "json_fields",
    "csv_records",
    "json_records",
    "mixed_records",
    "rejections",
    "committed_lines",
    "metric_records",
    "verdicts",
)
_EVENT_TIME_PLACEHOLDER = "$event_time"


def _sql_file(package: str, name: str) -> Traversable:
    return files(package).joinpath("sql", f"{name}.sql")


def _read_shared_sql(name: str) -> str:
    return _sql_file("logtally.sources", name).read_text(encoding="utf-8")


def with_shared_ctes(statement: str) -> str:
    """Make ``statement`` self-contained by prepending the shared CTEs it depends on."""
    definitions: list[str] = []
    for cte_name in reversed(_SHARED_CTES):
        if any(re.search(rf"\b{cte_name}\b", sql) for sql in (statement, *definitions)):
            definitions.insert(0, f"{cte_name} AS (\n{_read_shared_sql(cte_name)})")
    if definitions:
        statement = (
            "WITH " + ",\n".join(definitions) + f"\nSELECT * FROM (\n{statement}\n)"
        )
    return statement.replace(_EVENT_TIME_PLACEHOLDER, _read_shared_sql("event_time"))


def load_query_sql(query: Callable) -> str | None:
    """Load the SQL named after the ``query`` function, or return None if its package has none."""
    package = query.__module__.rpartition(".")[0]
    if not package or not (sql_path := _sql_file(package, query.__name__)).is_file():
        return None
    return with_shared_ctes(sql_path.read_text(encoding="utf-8"))
