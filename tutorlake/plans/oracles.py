"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each ``sql/<query>.sql`` file computes one query's expected rows from the
landed tables, registered as views under their own names.  Tests run both
and compare.  ``{name}`` in a file stands for the SQL of another one.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    texts = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    names = re.compile(r"\{(" + "|".join(texts) + r")\}")

    def whole(text: str) -> str:
        return names.sub(lambda m: "\n" + whole(texts[m[1]]), text)

    return {name: whole(text) for name, text in texts.items()}
