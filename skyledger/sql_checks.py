"""DuckDB reference SQL for validating query results independently.

Each package stores its statements in a `sql` directory, one file per query. They favour clarity
over speed. `{{name}}` includes another file's statement as a subquery, so that shared logic such as
the definition of a valid API response is written only once.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_sql(*extra_dirs: Path) -> dict[str, str]:
    """Load SQL from the library and `extra_dirs`, keyed by file stem, with includes expanded."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    files = (file for directory in search_dirs for file in directory.rglob("*.sql"))
    templates = {file.stem: file.read_text("utf-8") for file in files}

    def expand(name: str) -> str:
        return _INCLUDE_PATTERN.sub(
            lambda match: f"(\n{expand(match[1])})", templates[name]
        )

    return {name: expand(name) for name in sorted(templates)}
