"""DuckDB reference SQL for the queries, written against views named after the input tables."""

from __future__ import annotations

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load ``<name>.sql``, recursively replacing each ``{{part}}`` placeholder with ``parts/<part>.sql``."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: load_statement(f"parts/{match[1]}"), template
    )


def list_statements() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
