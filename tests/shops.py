"""Small shop datasets for tests. All names, addresses and corrupted cells are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillworks.schema import (
    FILE_LINES,
    ORDER_CHANGES,
    ORDERS,
    TABLES,
    build_string_schema,
)

SCHEMAS = {
    **{f"shop_{name}": table.schema for name, table in TABLES.items()},
    **{
        f"raw_{name}": build_string_schema(table.columns)
        for name, table in TABLES.items()
    },
    "order_changes": ORDER_CHANGES,
    "order_file_lines": FILE_LINES,
}

EDGE_CASE_IDS = [
    "",
    "007",
    "7 ",
    "a",
    "A",
    "\uff5e",
    "\U0001f600",
    "x" * 51,
    "\U0001f600" * 50,
]
EDGE_CASE_DATES = [
    date(1, 1, 1),
    date(1970, 1, 1),
    date(2024, 2, 29),
    date(2024, 9, 29),
]
EDGE_CASE_DATES += [
    date(2024, 9, 30),
    date(2024, 12, 31),
    date(2099, 12, 31),
    date(9999, 12, 31),
]
EDGE_CASE_AMOUNTS = [
    Decimal(text) for text in ("0", "-12.345", "0.005", "0.0001", "1234567.8999")
]
EDGE_CASE_TEXTS = [
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    "two\nlines",
    "cr\rlf\r\nend",
    "#no",
]
EDGE_CASE_CELLS = [
    *(None, "", " ", "\u3000", "nan", " NULL\t", "Null", "#N/A N/A", "<NA>"),
    *("12.0", "012.00", "12.", "12.01", "TMP12.0", "\u0661\u0662", "+2", "-2.0", "2.5"),
    *(
        "1250e-2",
        "0.00005",
        "-0.00005",
        "1e400",
        "1e-400",
        "99999999999999.99995",
        "2147483648",
    ),
    *("1e1", ".5", "$5", "12,50", "1d", "Infinity", "0x10", "4/5", "1 2"),
    *(
        "31/02/2025",
        "12/31/2024",
        "29/2/2024",
        "29/2/2023",
        "5-3-2025T7:05",
        "2025-3-5 23:59:59",
    ),
    *(
        "5/3/2025 24:00",
        "5/3-2025",
        "5/3/25",
        "2025/03/05",
        "05.03.2025",
        "2025-03",
        "1/1/0001",
    ),
    *("Unknown", "COD", "Shipped"),
    *EDGE_CASE_IDS,
    *EDGE_CASE_TEXTS,
]
DATE_FORMATS = ["{2}/{1}/{0:04}", "{2:02}-{1:02}-{0:04}", "{0:04}-{1}-{2}"]
PADDING = ["", "", "", " ", "\t", "\u00a0", "\u3000 ", "\n", "\u2009"]


def write_shop(
    folder: Path, datasets: Mapping[str, Sequence[tuple]], files: int = 1
) -> str:
    """Write the datasets to a data folder and return its path. Omitted datasets are empty."""
    for name in SCHEMAS:
        for part in range(files):
            append_dataset_file(folder, name, datasets.get(name, [])[part::files])
    return str(folder)


def append_dataset_file(folder: Path, name: str, rows: Sequence[tuple]) -> None:
    """Append a Parquet part file to a dataset in a data folder."""
    schema = to_arrow_schema(SCHEMAS[name])
    dataset_dir = Path(folder) / f"{name}.parquet"
    dataset_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, schema)
    pq.write_table(
        table, dataset_dir / f"part-{len(list(dataset_dir.iterdir()))}.parquet"
    )


class EdgeCaseShop:
    """Generate rows with nulls, duplicates, orphans, edge values and hot keys (a third of rows)."""

    def __init__(self, seed: int, orders: int):
        self.random = random.Random(seed)
        self.sizes = {
            "customers": orders // 20,
            "products": max(orders // 10, 200),
            "orders": orders,
            "order_items": 2 * orders,
            "reviews": orders // 4,
        }

    def datasets(self) -> dict[str, list[tuple]]:
        tables = {f"shop_{name}": self._table(name) for name in TABLES}
        extracts = {f"raw_{name}": self._extract(name) for name in TABLES}
        feeds = {
            "order_changes": self._changes(),
            "order_file_lines": self._file_lines(),
        }
        return tables | extracts | feeds

    def _table(self, name: str) -> list[tuple]:
        make_attributes = getattr(self, f"_{name}")
        keys = [str(number) for number in range(1, self.sizes[name])] + EDGE_CASE_IDS
        keys += [None, None, "1", "1", *self.random.sample(keys, len(keys) // 10)]
        return self._with_repeats([(key, *make_attributes()) for key in keys])

    def _extract(self, name: str) -> list[tuple]:
        return self._with_repeats(
            [tuple(map(self._cell, row)) for row in self._table(name)]
        )

    def _with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + rows[:1] + self.random.choices(rows, k=len(rows) // 10)
        return self.random.sample(rows, len(rows))

    def _usually(self, value, edge_cases: Sequence = ()):
        draw = self.random.random()
        return (
            None
            if draw < 0.06
            else self.random.choice(edge_cases) if edge_cases and draw < 0.12 else value
        )

    def _one_of(self, *values):
        return self._usually(self.random.choice(values))

    def _id(self, table: str, hot_key_fraction: float = 1 / 3) -> str | None:
        if self.random.random() < hot_key_fraction:
            return "1"
        return self._usually(
            str(self.random.randint(1, self.sizes[table] + 3)), EDGE_CASE_IDS
        )

    def _date(self) -> date | None:
        return self._usually(
            date(2021, 6, 1) + timedelta(self.random.randrange(1350)), EDGE_CASE_DATES
        )

    def _amount(self) -> Decimal | None:
        return self._usually(
            Decimal(self.random.randrange(80)) * Decimal("1.255"), EDGE_CASE_AMOUNTS
        )

    def _customers(self) -> tuple:
        person_id = self.random.randrange(self.sizes["customers"])
        return (
            self._one_of(
                "Ann Lee", "ANN LEE", "Éva", "éva", "", " ", f"Person {person_id}"
            ),
            self._usually(
                f"P{person_id}@example.com", ["", "@x", "noat", "a@b@c", "É@x", "é@x"]
            ),
            self._date(),
            self._one_of("Ashby", "Brill"),
            self._one_of("North", "South"),
            self._one_of("Aria", "ARIA", "Borea"),
            self._one_of(
                *EDGE_CASE_DATES, date(1900, 1, 1), date(2004, 2, 29), date(1913, 7, 1)
            ),
            self._one_of("Female", "Male", "Unknown", "Prefer not to say"),
        )

    def _products(self) -> tuple:
        name = self._one_of("Pen", "Cup", "long " * 300, *EDGE_CASE_TEXTS)
        return (
            name,
            self._one_of("Home", "home", "Toys", ""),
            self._amount(),
            self._amount(),
        )

    def _orders(self) -> tuple:
        customer_id = self._id("customers")
        order_date = self._date()
        if order_date and customer_id and customer_id.endswith("3"):
            order_date = min(order_date, date(2022, 12, 31))
        payment_method = self.random.choice(["COD", "cod", "UPI", "Unknown"])
        status = self.random.choice(["Shipped", "shipped", "Pending", "Delivered"])
        return order_date, customer_id, self._amount(), payment_method, status

    def _order_items(self) -> tuple:
        quantity = self._usually(self.random.randint(1, 3), [0, -2, 50])
        return self._id("orders"), self._id("products"), quantity, self._amount()

    def _reviews(self) -> tuple:
        rating = self._usually(
            self.random.randint(2, 10) / 2, [math.nan, math.inf, -0.0, 0]
        )
        text = self.random.choice(
            ["", " ", "Great!", "GREAT!", "not great \U0001f641", *EDGE_CASE_TEXTS]
        )
        return self._id("orders"), self._id("customers"), rating, text, self._date()

    def _cell(self, value) -> str | None:
        if value is None or self.random.random() < 0.15:
            return self.random.choice(EDGE_CASE_CELLS)
        if isinstance(value, date):
            date_format = self.random.choice(DATE_FORMATS)
            value = date_format.format(value.year, value.month, value.day)
        return f"{self.random.choice(PADDING)}{value}{self.random.choice(PADDING)}"

    def _changes(self) -> list[tuple]:
        changes = []
        for change_id in range(self.sizes["orders"] // 2):
            operation = self.random.choice(["insert", "insert", "update", "delete"])
            event_time = datetime(2025, 1, 1, tzinfo=UTC) + timedelta(
                hours=self.random.randrange(90) / 3
            )
            delay = self.random.choice(
                [timedelta(0), timedelta(1), timedelta(1, microseconds=1)]
            )
            order = (
                [None] * 5
                if operation == "delete"
                else map(self._usually, self._orders())
            )
            changes.append(
                (
                    change_id,
                    self._id("orders") or "new",
                    operation,
                    event_time,
                    event_time + delay,
                    *order,
                )
            )
        return self._with_repeats(changes)

    def _file_lines(self) -> list[tuple]:
        standard_header = ",".join(ORDERS.columns)
        headers = [
            standard_header,
            f"\ufeff{standard_header}\r",
            '"order_status",note,"order_id",order_id',
        ]
        headers += [" order_id", "", "\ufeff\r", 'order_id,"order_date', None]
        fields = [
            "",
            "1",
            " 2 ",
            '""',
            '"a,b"',
            '"say ""hi"""',
            "a\\",
            '"x\\"',
            "\U0001f600",
        ]
        lines = []
        for file_index, header in enumerate(headers):
            texts = [
                header,
                "",
                "\r",
                "1,2\r\r",
                'a"b,c',
                '"a"b',
                '"open',
                ",,,,,",
                ",,,,,,",
            ]
            for _ in range(self.sizes["orders"] // (2 if file_index == 0 else 30)):
                texts.append(
                    ",".join(self.random.choices(fields, k=self.random.randint(1, 7)))
                )
            numbered = enumerate(texts, 1)
            lines += [
                (f"{file_index}.csv", line_number, text)
                for line_number, text in numbered
                if text is not None
            ]
        return lines
