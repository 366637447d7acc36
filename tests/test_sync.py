"""Deletions and corrections at the source reach the stored fact."""

from __future__ import annotations

import pytest

from tidemart.plans.star import fact_from_tables
from tidemart.storage import mart, snapshots

SCHEMAS = {
    "media_invoice": "InvoiceId long, CustomerId long, InvoiceDate string",
    "media_invoice_line": "InvoiceLineId long, InvoiceId long, TrackId long, UnitPrice double, Quantity int",
    "media_customer": "CustomerId long, SupportRepId long",
    "trade_orders": "OrderID long, CustomerID string, EmployeeID long, OrderDate string",
    "trade_order_details": "LineId long, OrderID long, ProductID long, UnitPrice double, Quantity int, Discount double",
}
BEFORE = {
    "media_invoice": [(1, 1, "2024-01-01"), (2, 2, "2024-01-02"), (3, 1, "2024-01-03"), (50, 2, "2024-01-04")],
    "media_invoice_line": [(1, 1, 7, 1.0, 1), (2, 1, 7, 2.0, 1), (3, 2, 8, 1.0, 1), (4, 3, 9, 1.0, 1), (5, 50, 9, 1.0, 1)],
    "media_customer": [(1, 3), (2, 4)],
    "trade_orders": [(1, "A", 1, "2024-01-01"), (90, "B", 1, "2024-01-02")],
    "trade_order_details": [(1, 1, 5, 1.0, 2, 0.0), (2, 1, 6, 1.0, 2, 0.5), (3, 90, 6, 1.0, 2, 0.5)],
}


def store(spark, root, date, tables):
    for name, rows in tables.items():
        snapshots.write_snapshot(spark.createDataFrame(rows, SCHEMAS[name]), root, name, date)


def rows(spark, target):
    return sorted(map(tuple, mart.read_contract(spark, target, "fact_orders").collect()))


def test_replaced_orders_hold_each_key_once_and_others_stay(spark, work_dir):
    def fact(*lines):
        return spark.createDataFrame([(0, 20240101, "C", "E", product, 2, order, price, 1, 0.0, price, line)
                                      for order, product, price, line in lines],
                                     "sales_key long, date_key int, customer_id string, employee_id string, product_id string, "
                                     "source_system_id int, source_order_id string, unit_price double, quantity int, "
                                     "discount double, sales_amount double, line_id long")

    # A full refresh may store copies of a key and rows without one.
    mart.full_refresh(spark, work_dir, "fact_orders", fact(
        ("NW_1", "a", 1.0, 1), ("NW_1", "a", 2.0, 2), ("NW_1", None, 3.0, 3), ("NW_2", "a", 4.0, 4), ("NW_2", "a", 4.0, 4)))
    orders = spark.createDataFrame([(2, "NW_1"), (2, "NW_1")], "source_system_id int, source_order_id string")
    batch = fact(("NW_1", "a", 5.0, 5), ("NW_1", "a", 6.0, 6), ("NW_1", None, 7.0, 7))
    assert mart.replace_orders(spark, work_dir, orders, batch, "line_id", "one") == 1
    found = mart.read_contract(spark, work_dir, "fact_orders").select("source_order_id", "product_id", "unit_price")
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("NW_1", "a", 6.0), ("NW_1", None, 3.0), ("NW_2", "a", 4.0), ("NW_2", "a", 4.0)]
