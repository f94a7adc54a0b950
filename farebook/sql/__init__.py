"""Reference SQL for the jobs, written for DuckDB over views named after the input tables.

Each file states what one job returns using plain joins and groupings, independent of the
Spark plans, and the tests compare the two. `{{name}}` inside a file includes another file as a
parenthesised subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent


def load(name: str) -> str:
    text = (_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda m: "(" + load(m.group(1)) + ")", text)


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))
