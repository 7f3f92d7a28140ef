"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file computes the same result as the query of that name
over views named after the stored tables. Tests run both and compare. Shared
pieces (UTC-normalised facts, de-duplicated events, sessions) live in files
starting with ``_`` and are spliced in where a file says ``{{name}}``.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _expand(text: str) -> str:
    while _PLACEHOLDER.search(text):
        text = _PLACEHOLDER.sub(lambda m: _read(f"_{m.group(1)}").strip(), text)
    return text


def reference_sql(query: str) -> str:
    """The reference SQL of one query, with shared pieces expanded."""
    return _expand(_read(query))


def all_reference_sql() -> dict[str, str]:
    names = sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                   if p.name.endswith(".sql") and not p.name.startswith("_"))
    return {name: reference_sql(name) for name in names}
