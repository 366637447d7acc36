"""The configured quality rules of the twelve source tables.

Rules run left to right per column.  Ids and names must not be missing, money
and durations must not be negative, and three descriptive columns are filled
with ``UNKNOWN`` when missing.  Columns without rules pass through unchanged.
"""

from __future__ import annotations

from tidemart.operators.quality import (TableRules, fallback, fill_unknown, fill_zero,
                                        non_negative, not_null, email_shape)
from tidemart.sources.catalog import MEDIA, TRADE

N = not_null
P = non_negative
U = fill_unknown


def _media(table: str, chains: dict) -> TableRules:
    return TableRules(table, MEDIA.db_name, chains)


def _trade(table: str, chains: dict) -> TableRules:
    return TableRules(table, TRADE.db_name, chains)


RULES: dict[str, TableRules] = {
    "media_customer": _media("media_customer", {
        "CustomerId": [N()], "FirstName": [N()], "LastName": [N()], "Company": [U()]}),
    "media_employee": _media("media_employee", {
        "EmployeeId": [N()], "FirstName": [N()], "LastName": [N()], "Title": [U()]}),
    "media_genre": _media("media_genre", {"GenreId": [N()], "Name": [N()]}),
    "media_track": _media("media_track", {
        "TrackId": [N()], "Name": [N()], "Milliseconds": [P()]}),
    "media_invoice": _media("media_invoice", {
        "InvoiceId": [N()], "CustomerId": [N()], "Total": [N(), P()]}),
    "media_invoice_line": _media("media_invoice_line", {
        "InvoiceLineId": [N()], "InvoiceId": [N()], "TrackId": [N()],
        "UnitPrice": [N(), P()]}),
    "trade_customers": _trade("trade_customers", {
        "CustomerID": [N()], "CompanyName": [N()], "ContactName": [U()]}),
    "trade_employees": _trade("trade_employees", {
        "EmployeeID": [N()], "LastName": [N()], "FirstName": [N()]}),
    "trade_orders": _trade("trade_orders", {
        "OrderID": [N()], "CustomerID": [N()], "EmployeeID": [N()]}),
    "trade_order_details": _trade("trade_order_details", {
        "OrderID": [N()], "ProductID": [N()], "UnitPrice": [N(), P()],
        "Quantity": [N(), P()]}),
    "trade_products": _trade("trade_products", {
        "ProductID": [N()], "ProductName": [N()], "UnitPrice": [P()]}),
    "trade_suppliers": _trade("trade_suppliers", {
        "SupplierID": [N()], "CompanyName": [N()]}),
}

# Replace missing order-line discounts by zero.
DISCOUNT_FILL = _trade("trade_order_details", {"Discount": [fill_zero()]})

# Order-line prices: checked, then recovered to 0.0 after a failure.
PRICE_FALLBACK = _trade("trade_order_details", {
    "UnitPrice": [N(), P(), fallback(0.0)]})

# Customer e-mails: present, then of valid shape (normalised on success).
EMAIL_RULES = _media("media_customer", {"Email": [N(), email_shape()]})
