"""Older star layouts kept for compatibility with earlier reports: a
numbered customer dimension from raw tables, a fact with a dense sequential
key and employee keys padded with zeros."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.keys import padded_key
from tidemart.functions.text import join_names
from tidemart.operators.keys import dense_keys
from tidemart.plans.star import FACT_LINES_SQL
from tidemart.sources.catalog import MEDIA, TRADE

NUMBERED_CUSTOMER_COLUMNS = (
    "customer_key", "source_system", "source_customer_id", "company_name", "contact_name",
    "contact_title", "address", "city", "region", "postal_code", "country", "phone", "fax",
    "email", "support_rep_id")


def dim_customers_numbered(media_customer: DataFrame, trade_customers: DataFrame) -> DataFrame:
    """Customers of both sources from the raw tables, NULLs kept, with a dense
    ``customer_key`` ordered by source, then media ids numerically and trade
    ids as text."""
    def col(df, name):
        return F.col(name) if name in df.columns else F.lit(None).cast("string")

    media = media_customer.select(
        F.lit(MEDIA.name).alias("source_system"),
        F.col("CustomerId").cast("string").alias("source_customer_id"),
        col(media_customer, "Company").alias("company_name"),
        join_names(col(media_customer, "FirstName"), col(media_customer, "LastName")).alias("contact_name"),
        F.lit(None).cast("string").alias("contact_title"),
        col(media_customer, "Address").alias("address"), col(media_customer, "City").alias("city"),
        col(media_customer, "State").alias("region"),
        col(media_customer, "PostalCode").alias("postal_code"),
        col(media_customer, "Country").alias("country"), col(media_customer, "Phone").alias("phone"),
        col(media_customer, "Fax").alias("fax"), col(media_customer, "Email").alias("email"),
        F.col("SupportRepId").cast("string").alias("support_rep_id"),
        F.col("CustomerId").cast("long").alias("_num"),
        F.lit(None).cast("string").alias("_text"))
    trade = trade_customers.select(
        F.lit(TRADE.name).alias("source_system"),
        F.col("CustomerID").cast("string").alias("source_customer_id"),
        col(trade_customers, "CompanyName").alias("company_name"),
        col(trade_customers, "ContactName").alias("contact_name"),
        col(trade_customers, "ContactTitle").alias("contact_title"),
        col(trade_customers, "Address").alias("address"), col(trade_customers, "City").alias("city"),
        col(trade_customers, "Region").alias("region"),
        col(trade_customers, "PostalCode").alias("postal_code"),
        col(trade_customers, "Country").alias("country"), col(trade_customers, "Phone").alias("phone"),
        col(trade_customers, "Fax").alias("fax"),
        F.lit(None).cast("string").alias("email"),
        F.lit(None).cast("string").alias("support_rep_id"),
        F.lit(None).cast("long").alias("_num"),
        F.col("CustomerID").cast("string").alias("_text"))
    both = media.unionByName(trade)
    keyed = dense_keys(both, ["source_system", "_num", "_text"], key_name="customer_key")
    return keyed.select(*NUMBERED_CUSTOMER_COLUMNS)


SEQUENTIAL_FACT_COLUMNS = (
    "fact_key", "line_id", "date_key", "customer_id", "employee_id", "product_id",
    "source_system_id", "source_order_id", "unit_price", "quantity", "discount", "sales_amount")


def fact_orders_sequential(fact_with_lines: DataFrame, start: int = 10001) -> DataFrame:
    """The fact with a dense ``fact_key`` from ``start``: media rows first,
    each source in line id order; no hash key."""
    keyed = dense_keys(fact_with_lines, ["source_system_id", "line_id"], key_name="fact_key",
                       start=start)
    return keyed.select(*SEQUENTIAL_FACT_COLUMNS)


def dim_employees_padded(media_employee: DataFrame, trade_employees: DataFrame) -> DataFrame:
    """Employees keyed by source letter plus the id padded to four digits,
    managers keyed the same way (N/A when missing)."""
    media = media_employee.select(
        padded_key(MEDIA.letter, F.col("EmployeeId")).alias("employee_key"),
        "FirstName", "LastName",
        padded_key(MEDIA.letter, F.col("ReportsTo"), sentinel="N/A").alias("reports_to_key"),
        F.lit(MEDIA.name).alias("source_system"))
    trade = trade_employees.select(
        padded_key(TRADE.letter, F.col("EmployeeID")).alias("employee_key"),
        "FirstName", "LastName",
        padded_key(TRADE.letter, F.col("ReportsTo"), sentinel="N/A").alias("reports_to_key"),
        F.lit(TRADE.name).alias("source_system"))
    return media.unionByName(trade).select(
        "employee_key", F.col("FirstName").alias("first_name"),
        F.col("LastName").alias("last_name"), "reports_to_key", "source_system")


# --- reference SQL (DuckDB) ------------------------------------------------------

DIM_CUSTOMERS_NUMBERED_SQL = """
SELECT row_number() OVER (ORDER BY source_system, num, txt) AS customer_key,
       source_system, source_customer_id, company_name, contact_name, contact_title, address,
       city, region, postal_code, country, phone, fax, email, support_rep_id
FROM (
  SELECT 'Chinook' AS source_system, CAST(CustomerId AS VARCHAR) AS source_customer_id,
         Company AS company_name, trim(concat_ws(' ', FirstName, LastName), ' ') AS contact_name,
         NULL::VARCHAR AS contact_title, Address AS address, City AS city, State AS region,
         PostalCode AS postal_code, Country AS country, Phone AS phone, Fax AS fax,
         Email AS email, CAST(SupportRepId AS VARCHAR) AS support_rep_id,
         CustomerId AS num, NULL::VARCHAR AS txt
  FROM media_customer
  UNION ALL
  SELECT 'Northwind', CustomerID, CompanyName, ContactName, ContactTitle, Address, City, Region,
         PostalCode, Country, Phone, Fax, NULL, NULL, NULL, CustomerID
  FROM trade_customers)
"""

FACT_ORDERS_SEQUENTIAL_SQL = f"""
SELECT 10000 + row_number() OVER (ORDER BY source_system_id, line_id) AS fact_key, line_id,
       date_key, customer_id, employee_id, product_id, source_system_id, source_order_id,
       unit_price, quantity, discount, sales_amount
FROM ({FACT_LINES_SQL})
"""

DIM_EMPLOYEES_PADDED_SQL = """
SELECT printf('C%04d', EmployeeId) AS employee_key, FirstName AS first_name,
       LastName AS last_name, COALESCE(printf('C%04d', ReportsTo), 'N/A') AS reports_to_key,
       'Chinook' AS source_system
FROM media_employee
UNION ALL
SELECT printf('N%04d', EmployeeID), FirstName, LastName, COALESCE(printf('N%04d', ReportsTo), 'N/A'),
       'Northwind'
FROM trade_employees
"""
