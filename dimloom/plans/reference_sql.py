"""Reference SQL for the jobs, used by the test suite as an independent check.

Each ``<name>.sql`` file beside this module states one result in plain SQL
over the raw feeds (registered as views under their feed names).  A file may
start with ``-- with: a, b`` to reuse the shared views ``views/a.sql`` and
``views/b.sql``; they are emitted as a ``WITH`` chain in dependency order.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)
_VIEWS = os.path.join(_HERE, "views")
_WITH = re.compile(r"^--\s*with:\s*(.*)$", re.MULTILINE)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def _deps(text: str) -> list[str]:
    m = _WITH.search(text)
    if not m:
        return []
    return [d.strip() for d in m.group(1).split(",") if d.strip()]


def _strip(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _order(names: list[str], seen: list[str]) -> None:
    for n in names:
        if n in seen:
            continue
        _order(_deps(_read(os.path.join(_VIEWS, f"{n}.sql"))), seen)
        seen.append(n)


def available() -> list[str]:
    """Names that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The complete SQL statement for ``name``."""
    text = _read(os.path.join(_HERE, f"{name}.sql"))
    views: list[str] = []
    _order(_deps(text), views)
    body = _strip(text)
    if not views:
        return body
    ctes = ",\n".join(f"{v} AS (\n{_strip(_read(os.path.join(_VIEWS, v + '.sql')))}\n)" for v in views)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
