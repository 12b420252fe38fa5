"""Jobs: each takes a session and the folder holding the input tables.

The ``.sql`` files beside these modules state, in DuckDB SQL over the same
tables, what several jobs return; the tests compare the jobs with them.
Files starting with ``_`` are shared common table expressions, included
where another file says ``{{name}}``.
"""

from __future__ import annotations

from pathlib import Path


def expected_sql() -> dict[str, str]:
    """SQL text by job name, from the ``.sql`` files in this folder."""
    here = Path(__file__).parent
    parts = {p.stem[1:]: p.read_text() for p in here.glob("_*.sql")}
    out = {}
    for p in sorted(here.glob("[!_]*.sql")):
        text = p.read_text()
        for name, part in parts.items():
            text = text.replace("{{" + name + "}}", part)
        out[p.stem] = text
    return out
