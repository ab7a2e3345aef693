"""Parse CSV cells into typed values. Malformed cells become null and never fail a job.

Spark's casts are too permissive for extracts (they accept ``1d``, ``Infinity`` and ``2025-03``), so
each cast is guarded by a regex that validates the format.

Every function takes and returns a SQL expression string, as used in ``selectExpr``. This lets a
wide projection be passed to Spark in a single call instead of thousands, one per operation.
"""

from __future__ import annotations

from collections.abc import Sequence

from tillworks.functions.sql_text import literal

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\N{NO-BREAK SPACE}\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(ord("\N{EN QUAD}"), ord("\N{HAIR SPACE}") + 1)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)

# Missing-value markers written by spreadsheets and export tools.
MISSING_MARKERS = (
    "nan",
    "NaN",
    "-nan",
    "-NaN",
    "null",
    "NULL",
    "None",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER_PATTERN = literal(rf"\A{_DECIMAL_PATTERN}\z")
_NUMBER_PATTERN = literal(rf"\A{_DECIMAL_PATTERN}(?:[eE][+-]?\d++)?\z")
_INTEGER_PATTERN = literal(r"\A[+-]?\d++\z")
_WHOLE_NUMBER_PATTERN = literal(r"\A[+-]?\d++(?:\.0++)?\z")
_FLOAT_ID_PATTERN = literal(r"\A\d++\.0++\z")

_YEAR_PATTERN = r"((?!0000)\d{4})"
_DAY_FIRST_PATTERN = rf"(\d\d?)([/-])(\d\d?)\2{_YEAR_PATTERN}"
_YEAR_FIRST_PATTERN = rf"{_YEAR_PATTERN}-(\d\d?)-(\d\d?)"
_TIME_PATTERN = r"[ T](?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?"
_DATE_OR_ANY_PATTERN = literal(
    rf"(?s)\A(?:(?:{_DAY_FIRST_PATTERN}|{_YEAR_FIRST_PATTERN})(?:{_TIME_PATTERN})?\z|.*)"
)


def strip(cell: str) -> str:
    """Strip leading and trailing Unicode whitespace; ``trim`` alone removes only spaces.

    Trimming a character set is slow, so it is skipped for cells with visible ASCII at both ends.
    """
    is_trimmed = (
        f"{cell} >= '!' AND {cell} < '~' AND right({cell}, 1) BETWEEN '!' AND '~'"
    )
    return f"if({is_trimmed}, {cell}, btrim({cell}, {literal(WHITE_SPACE)}))"


def is_missing(text: str, markers: Sequence[str] = MISSING_MARKERS) -> str:
    """Check whether already stripped text is null, empty or exactly one of ``markers``."""
    return f"({text} IS NULL OR {text} IN ({', '.join(map(literal, ('', *markers)))}))"


def null_if_missing(text: str, markers: Sequence[str] = MISSING_MARKERS) -> str:
    return f"if({is_missing(text, markers)}, NULL, {text})"


def is_integer(text: str) -> str:
    return f"({text} RLIKE {_INTEGER_PATTERN})"


def is_number(text: str) -> str:
    """Check whether the text is ASCII digits with an optional sign, decimal point and exponent."""
    return f"({text} RLIKE {_NUMBER_PATTERN})"


def parse_id(text: str) -> str:
    """Normalize float-formatted IDs: ``12.0`` becomes ``12``; ``007`` and ``A1.0`` are unchanged."""
    is_float_formatted = f"endswith({text}, '0') AND {text} RLIKE {_FLOAT_ID_PATTERN}"
    return f"if({is_float_formatted}, substring_index({text}, '.', 1), {text})"


def parse_date(text: str) -> str:
    """Parse a d/M/yyyy, d-M-yyyy or yyyy-M-d date, discarding a valid trailing time.

    Day and month are never swapped to make a date valid. A single regex pass rewrites all three
    formats as year-month-day and any other text as ``--``; the cast then rejects invalid dates.
    """
    return f"try_cast(regexp_replace({text}, {_DATE_OR_ANY_PATTERN}, '$4$5-$3$6-$1$7') AS date)"


def parse_money(text: str) -> str:
    """Parse a decimal, rounding half away from zero to four places; return null on overflow."""
    decimal_value = f"try_cast({text} AS decimal(18,4))"
    # Rescaling a decimal such as 1e-999999999 takes minutes, so check the magnitude first.
    magnitude = f"abs(try_cast({text} AS double))"
    return f"""CASE WHEN {text} RLIKE {_PLAIN_NUMBER_PATTERN} THEN {decimal_value}
                    WHEN NOT {is_number(text)} THEN NULL
                    WHEN {magnitude} < 1e-5 THEN 0
                    WHEN {magnitude} < 1e15 THEN {decimal_value} END"""


def parse_quantity(text: str) -> str:
    """Parse a 32-bit integer formatted like ``2``, ``+2`` or ``2.0``."""
    int_value = f"try_cast(substring_index({text}, '.', 1) AS int)"
    return f"if({text} RLIKE {_WHOLE_NUMBER_PATTERN}, {int_value}, NULL)"


def parse_rating(text: str) -> str:
    """Parse any finite number as a double, without validating it against the rating scale."""
    number = f"try_cast({text} AS double)"
    return f"if({is_number(text)}, {finite_or_null(number)}, NULL)"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if(abs({number}) < double('inf'), {number}, NULL)"


def mailbox(email: str) -> str:
    """Return the local part before the first ``@``, or the whole string if there is no ``@``."""
    return f"substring_index({email}, '@', 1)"
