"""Quote and escape identifiers and string literals for Spark SQL expressions."""

from __future__ import annotations


def quoted(name: str) -> str:
    """Quote a column or table identifier. External names may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
