"""Test column expressions. The malformed cells are synthetic test data."""

import csv
import io
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tillworks.functions import cells, csv_fields, dates, money
from tillworks.session import create_small_dataframe


def apply_to_texts(spark, function, texts):
    df = create_small_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(df.selectExpr("text", function("text")).collect())


CASES = {
    cells.strip: {
        "\t a  b \u00a0\u3000": "a  b",
        "\u2028\u0085x\r\n": "x",
        "\u200bx\ufeff": "\u200bx\ufeff",
        "~é": "~é",
        " ": "",
        None: None,
    },
    cells.null_if_missing: {
        "": None,
        "NA": None,
        "#N/A N/A": None,
        "na": "na",
        "Null": "Null",
    },
    cells.parse_id: {
        "12.0": "12",
        "012.000": "012",
        **{text: text for text in ("007", "120", "12.", "12.50")},
        **{text: text for text in ("A1.0", "-1.0", "1.0.0", "\u0661.0")},
    },
    cells.parse_date: {
        **dict.fromkeys(
            (
                "05/03/2025",
                "5-3-2025",
                "2025-3-05",
                "5/3/2025 7:05",
                "2025-03-05T23:59:59",
            ),
            date(2025, 3, 5),
        ),
        "29/2/2024": date(2024, 2, 29),
        **dict.fromkeys(
            ("29/2/2023", "12/31/2024", "5/3/25", "5/3-2025", "2025/03/05", "2025-03")
        ),
        **dict.fromkeys(
            ("5/3/2025 24:00", "5/3/2025 7:5", "5/3/2025\n", "0/1/2025", "soon", "")
        ),
    },
    cells.parse_money: {
        **dict.fromkeys(
            ("12.5", "+12.50", "1250e-2", "1.25E1", "0012.5"), Decimal("12.5")
        ),
        "0.00005": Decimal("0.0001"),
        "-5e-5": Decimal("-0.0001"),
        "1e-999999999": Decimal(0),
        "99999999999999.9999": Decimal("99999999999999.9999"),
        **dict.fromkeys(("99999999999999.99995", "1e14", "1e999999999")),
        **dict.fromkeys(("$5", "1,5", "1d", ".", "-")),
    },
    cells.parse_quantity: {
        **dict.fromkeys(("2", "+2", "2.0", "002.00"), 2),
        "-2147483648": -(2**31),
        **dict.fromkeys(("2147483648", "2.5", "1e1", "two")),
    },
    cells.parse_rating: {
        "4.5": 4.5,
        "1e1": 10.0,
        **dict.fromkeys(("1d", "Infinity", "1e999", "4/5", "0x1p1")),
    },
    cells.mailbox: {"a@b@c": "a", "@b": "", "noat": "noat", None: None},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_cell_function(spark, function):
    assert apply_to_texts(spark, function, CASES[function]) == CASES[function]


def test_csv_fields_round_trip(spark):
    rng = random.Random(0)
    records = [
        ["".join(rng.choices('a," \\', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(200)
    ]
    records.append(['long "quoted", text ' * 20_000, *["x"] * 20_000])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()

    def parse_fields(line):
        return f"transform({csv_fields.split_fields(line)}, f -> {csv_fields.unquote('f')})"

    assert apply_to_texts(spark, parse_fields, lines) == dict(zip(lines, records))


def test_split_fields_returns_null_for_malformed_quoting(spark):
    lines = ['a"b', '"a"b', '"open', 'a, "b"', '"a""']
    assert apply_to_texts(spark, csv_fields.split_fields, lines) == dict.fromkeys(lines)


def test_ratios_are_rounded_once_half_away_from_zero(spark):
    pairs = [
        (1, 200),
        (-1, 200),
        (1, -200),
        (49_999_999, 10**10),
        (2, 3),
        (10**25 + 1, 8),
    ]
    df = create_small_dataframe(
        spark, [*pairs, (1, 0)], "a decimal(38,4), b decimal(38,4)"
    )
    expected = [
        (Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, b in pairs
    ]
    assert [
        ratio for (ratio,) in df.select(money.rounded_ratio("a", "b")).collect()
    ] == [
        *expected,
        None,
    ]


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    days = [(date(2023, 2, 28),), (date(2023, 3, 1),), (date(2024, 2, 29),)]
    age = dates.age_in_years(F.lit(date(2004, 2, 29)), "day")
    assert [
        years
        for (years,) in create_small_dataframe(spark, days, "day date")
        .select(age)
        .collect()
    ] == [
        18,
        19,
        20,
    ]


def test_month_shifts_handle_month_end_dates():
    assert dates.shift_months(date(2024, 5, 31), -3) == date(2024, 2, 29)
    assert dates.shift_months(date(2024, 9, 30), 3) == date(2024, 12, 30)
    assert dates.shift_months_preserving_month_end(date(2024, 9, 30), 3) == date(
        2024, 12, 31
    )
