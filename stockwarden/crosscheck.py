"""Reference SQL defining the expected output of reports and jobs, not optimized for scale.

Each `.sql` file sits next to the code it validates. The queries target DuckDB in the UTC time zone,
read views named after the tables, and use the default parameters. A `${name}` placeholder expands
to another file's query.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_reference_sql(name: str) -> bool:
    """Return whether a reference query exists for `name`."""
    return name in _files()


def get_reference_sql(name: str) -> str:
    """Return the reference query for `name`, recursively expanding placeholders to subqueries."""
    template = Template(_files()[name].read_text(encoding="utf-8"))
    subqueries = {
        ref: f"(\n{get_reference_sql(ref)})" for ref in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)
