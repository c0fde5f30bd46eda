"""Reference SQL (DuckDB dialect) kept beside the jobs it describes.

Each ``<name>.sql`` file in this folder states what one job returns over the
raw ``order_lines``, ``order_returns`` and ``region_managers`` tables. Files
that read the star schema start with a comment line ``-- uses: star_schema``
and are appended to ``star_schema.sql``, which defines the schema as CTEs;
``-- uses: star_schema, customer_history`` also appends the customer
satellite CTEs of ``customer_history.sql``. Tests run them in DuckDB and
compare with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
USES_MARK = "-- uses:"
# Statement prefixes that other files build on; they are not jobs themselves.
PREFIXES = ("star_schema", "customer_history")


def reference_sql(name: str) -> str:
    """The full DuckDB statement for the job ``name``."""
    body = (HERE / f"{name}.sql").read_text()
    first = body.lstrip().splitlines()[0]
    if not first.startswith(USES_MARK):
        return body
    parts = [part.strip() for part in first[len(USES_MARK):].split(",")]
    return "\n".join([*((HERE / f"{part}.sql").read_text() for part in parts), body])


def reference_sql_names() -> list[str]:
    """Names of all jobs with reference SQL."""
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem not in PREFIXES)
