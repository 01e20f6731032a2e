"""Reference SQL implementations of the named queries.

Each package keeps them in its ``sql`` folder, in DuckDB's dialect. They are written for clarity
rather than for scale, and the tests check the Spark queries against them. A ``{{name}}``
placeholder expands to another statement as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_statement_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _find_statement_files()


def load_statement(name: str) -> str:
    """Return the fully expanded SQL for ``name``, which reads views named after the input tables."""
    return expand_placeholders(
        _find_statement_files()[name].read_text(encoding="utf-8")
    )


def expand_placeholders(sql: str) -> str:
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
