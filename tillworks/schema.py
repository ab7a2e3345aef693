"""Schemas and declared keys of the shop's tables.

Keys are declared but not enforced by the source. Any key may be null or duplicated, and any foreign
key may reference a missing parent, so every job documents how it handles such rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DATE = DateType()
MONEY = DecimalType(18, 4)
QUANTITY = IntegerType()
RATING = DoubleType()

MAX_ID_LENGTH = 50
MAX_GENDER_LENGTH = 10


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def build_string_schema(columns: Iterable[str]) -> StructType:
    """Build an all-string schema, which preserves raw values."""
    return StructType([StructField(name, TEXT) for name in columns])


@dataclass(frozen=True)
class Table:
    """A table definition.

    The first column is the primary key. ``parents`` maps foreign keys to the tables they reference.
    """

    name: str
    schema: StructType
    parents: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def id_columns(self) -> list[str]:
        return [column for column in self.columns if column.endswith("_id")]


CUSTOMERS = Table(
    "customers",
    build_schema(
        customer_id=TEXT,
        name=TEXT,
        email=TEXT,
        signup_date=DATE,
        city=TEXT,
        state=TEXT,
        country=TEXT,
        dob=DATE,
        gender=TEXT,
    ),
)
PRODUCTS = Table(
    "products",
    build_schema(
        product_id=TEXT, product_name=TEXT, category=TEXT, price=MONEY, cost=MONEY
    ),
)
ORDERS = Table(
    "orders",
    build_schema(
        order_id=TEXT,
        order_date=DATE,
        customer_id=TEXT,
        order_amount=MONEY,
        payment_method=TEXT,
        order_status=TEXT,
    ),
    parents={"customer_id": "customers"},
)
ORDER_ITEMS = Table(
    "order_items",
    build_schema(
        order_item_id=TEXT,
        order_id=TEXT,
        product_id=TEXT,
        quantity=QUANTITY,
        unit_price=MONEY,
    ),
    parents={"order_id": "orders", "product_id": "products"},
)
REVIEWS = Table(
    "reviews",
    build_schema(
        review_id=TEXT,
        order_id=TEXT,
        customer_id=TEXT,
        rating=RATING,
        review_text=TEXT,
        review_date=DATE,
    ),
    parents={"order_id": "orders", "customer_id": "customers"},
)

# In dependency order: parent tables come before the tables that reference them.
TABLES = {
    table.name: table for table in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, REVIEWS)
}

# The order system's change log (CDC). Each record holds the full order as it is after the change.
ORDER_CHANGES = build_schema(
    change_id=LongType(),
    order_id=TEXT,
    change_type=TEXT,
    changed_at=TimestampType(),
    logged_at=TimestampType(),
    **{column: ORDERS.schema[column].dataType for column in ORDERS.attributes},
)

# Raw text files, one row per line; the header is line 1.
FILE_LINES = build_schema(file_name=TEXT, line_no=LongType(), line=TEXT)


class ShopTables:
    """Storage-agnostic access to the five loaded tables. Each is opened lazily on first use."""

    def __init__(self, spark: SparkSession, read: Callable[[str], DataFrame]):
        self.spark = spark
        self._read = read
        self._opened: dict[str, DataFrame] = {}

    @staticmethod
    def of(**tables: DataFrame) -> ShopTables:
        """Create an instance from DataFrames keyed by table name."""
        return ShopTables(next(iter(tables.values())).sparkSession, tables.__getitem__)

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    def register(self, prefix: str = "") -> list[str]:
        """Register the tables as temp views and return the view names."""
        for name in TABLES:
            self.table(name).createOrReplaceTempView(prefix + name)
        return [prefix + name for name in TABLES]

    @property
    def customers(self) -> DataFrame:
        return self.table(CUSTOMERS.name)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS.name)

    @property
    def orders(self) -> DataFrame:
        return self.table(ORDERS.name)

    @property
    def order_items(self) -> DataFrame:
        return self.table(ORDER_ITEMS.name)

    @property
    def reviews(self) -> DataFrame:
        return self.table(REVIEWS.name)
