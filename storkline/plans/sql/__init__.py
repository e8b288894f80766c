"""DuckDB SQL reference implementations of the exact queries. Tests compare both versions on the same tables.

The macro `{{name}}` or `{{name argument}}` expands to `shared/name.sql`, with `$1` replaced by the argument.
"""

import re
from importlib.resources import files

_MACRO_PATTERN = re.compile(r"\{\{(\w+) ?((?:(?!\{\{).)*?)\}\}", re.DOTALL)


def query_names() -> list[str]:
    """Return the names of the queries that have a reference SQL file."""
    return sorted(
        item.name.removesuffix(".sql")
        for item in files(__name__).iterdir()
        if item.name.endswith(".sql")
    )


def load_sql(name: str) -> str:
    """Load a query's SQL statement with all macros expanded."""

    def expand_macro(match: re.Match) -> str:
        return (
            (files(__name__) / "shared" / f"{match[1]}.sql")
            .read_text("utf-8")
            .strip()
            .replace("$1", match[2])
        )

    statement = (files(__name__) / f"{name}.sql").read_text("utf-8")
    while _MACRO_PATTERN.search(statement):
        statement = _MACRO_PATTERN.sub(expand_macro, statement)
    return statement
