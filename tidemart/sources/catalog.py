"""Source systems and the raw tables they deliver.

Two operational databases feed the star schema.  ``media`` is a digital music
store (customers buy tracks on invoices); ``trade`` is a food distributor
(customers order products from suppliers).  Both number their ids from 1, so
every conformed key carries the source's prefix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class SourceSystem:
    """One operational source: its id in the star, names and key prefix."""

    source_id: int
    name: str
    description: str
    db_name: str
    prefix: str
    letter: str
    tables: tuple[str, ...]


# The two source systems: id, name, description, audit database name, key
# prefix, archived key letter.
MEDIA = SourceSystem(
    1, "Chinook", "Digital Media Store", "chinook", "CH_", "C",
    ("media_customer", "media_employee", "media_genre", "media_track",
     "media_invoice", "media_invoice_line"),
)
TRADE = SourceSystem(
    2, "Northwind", "Food and Beverage", "northwind", "NW_", "N",
    ("trade_customers", "trade_employees", "trade_suppliers", "trade_products",
     "trade_orders", "trade_order_details"),
)
SOURCES = (MEDIA, TRADE)

ALL_TABLES: tuple[str, ...] = MEDIA.tables + TRADE.tables

# Tables that no star builder reads but that analyses do.
CATALOG_TABLES = ("media_artist", "media_album", "trade_categories")
SOURCE_TABLES: tuple[str, ...] = ALL_TABLES + CATALOG_TABLES


def source_of(table_name: str) -> SourceSystem:
    """The source system that owns a raw table."""
    for source in SOURCES:
        if table_name in source.tables:
            return source
    raise KeyError(f"unknown source table {table_name!r}")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the raw tables of a folder, each read at most once per plan."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return self[name]
