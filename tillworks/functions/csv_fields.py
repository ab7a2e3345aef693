"""Strict CSV field splitting for single lines.

Spark's ``from_csv`` tolerates malformed quoting and needs the field count up front. Here a field
must either be enclosed in double quotes, with inner quotes doubled, or contain no quotes. The
quantifiers are possessive, so matching runs in linear time and is safe for lines of any length.

Like the functions in ``cells``, these take and return SQL expression strings.
"""

from __future__ import annotations

from tillworks.functions.sql_text import literal

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_FIELD_AND_COMMA_PATTERN = literal(f"({_FIELD_PATTERN}),")
_VALID_QUOTING_PATTERN = literal(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def split_fields(line: str) -> str:
    """Split a line into fields, preserving their quotes; return null if the quoting is malformed."""
    return f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
                    WHEN {line} RLIKE {_VALID_QUOTING_PATTERN}
                    THEN regexp_extract_all({line} || ',', {_FIELD_AND_COMMA_PATTERN}) END"""


def unquote(field: str) -> str:
    """Remove the enclosing quotes from a ``split_fields`` field and unescape its inner quotes."""
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"""if(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""
