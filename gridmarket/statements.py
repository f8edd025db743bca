"""Reference SQL statements that define the expected result of each query.

Each package has one DuckDB statement per query in its ``sql`` directory. The statements are written for clarity rather
than scale, and the tests compare the output of the Spark jobs against them.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent

# CTEs available to every statement, each defined in the SQL file of the same name. Listed in dependency order.
_SHARED_RELATIONS = (
    "dispatch_prices",
    "dispatch_demand",
    "published_rows",
    "readings",
    "paired_readings",
    "usable_forecasts",
    "scored_forecasts",
    "requested_regions",
    "split_lines",
    "bound_lines",
    "dispatch_lines",
)


def build_statement(name: str) -> str:
    """Build the self-contained SQL statement for the named query."""
    return with_shared_relations(_read_sql(name))


def with_shared_relations(query: str) -> str:
    """Prepend the shared CTEs that ``query`` depends on."""
    ctes: list[str] = []
    for name in reversed(_SHARED_RELATIONS):
        if any(name in sql for sql in (query, *ctes)):
            ctes.insert(0, f"{name} AS (\n{_read_sql(name)})")
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})"


def _read_sql(name: str) -> str:
    path = next(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"No SQL statement is called {name!r}")
    return path.read_text(encoding="utf-8")
