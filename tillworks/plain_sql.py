"""Reference DuckDB SQL that defines each job's expected output over the tables in a data directory.

The statements are stored in a ``sql`` directory next to each package's jobs. They favour readability
over performance, and the tests validate job output against them. ``$name`` in a statement expands to
the contents of the SQL file with that name.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: load_statement(match[1]), sql)
