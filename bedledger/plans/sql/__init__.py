"""Independent DuckDB SQL implementations of the queries, used as a reference in tests.

Each file is named after its query and favors readability over performance. It reads from views
named after the exported tables. It may use the CTEs in `typed_feeds.sql` and include another
query's SQL through a `$name` placeholder.
"""

from importlib import resources
from string import Template


def load_sql(name: str, package: str = __name__) -> str | None:
    """Return the expanded SQL for the named query, or None if the package has no file for it."""
    if not (resources.files(package) / f"{name}.sql").is_file():
        return None
    return f"{_read_sql_file('typed_feeds')}SELECT * FROM (\n{_expand_template(name, package)})"


def _expand_template(name: str, package: str = __name__) -> str:
    template = Template(_read_sql_file(name, package))
    return template.substitute(
        {ref: _expand_template(ref) for ref in template.get_identifiers()}
    )


def _read_sql_file(name: str, package: str = __name__) -> str:
    return (resources.files(package) / f"{name}.sql").read_text()
