"""Builders of the conformed star schema: five dimensions and one sales fact.

Both sources are mapped column by column onto one layout, stacked with
``unionByName`` and keyed with source prefixes (``CH_`` media, ``NW_`` trade),
so equal ids of the two sources never collide.  Each builder is a pure
DataFrame plan: the dimension builders are projections and lookup joins, the
fact is two line-to-header joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from tidemart.functions.dates import month_name, parse_date, weekday_name
from tidemart.functions.keys import date_key, hash_key, prefixed_key
from tidemart.functions.text import SPACE_CLASS, split_first_space
from tidemart.operators.joins import left_join_on_key
from tidemart.operators.quality import apply_rules
from tidemart.operators.spread import spread, task_count
from tidemart.plans.rulesets import RULES
from tidemart.sources.catalog import MEDIA, SOURCES, TRADE

NA = "N/A"
UNKNOWN = "UNKNOWN"
CALENDAR_START = dt.date(2000, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

DIM_SOURCE_SYSTEM_COLUMNS = ("source_system_id", "source_system_name", "description")
DIM_DATE_COLUMNS = ("date_key", "full_date", "day_of_month", "day_of_week", "month",
                    "month_name", "quarter", "year")
DIM_CUSTOMERS_COLUMNS = ("customer_id", "company_name", "contact_first_name",
                         "contact_last_name", "contact_title", "address", "city",
                         "state_region", "postal_code", "country", "phone", "email",
                         "support_rep_id", "source_system")
DIM_EMPLOYEES_COLUMNS = ("employee_id", "first_name", "last_name", "title",
                         "title_of_courtesy", "birth_date", "hire_date", "address", "city",
                         "state_region", "postal_code", "country", "phone", "extension",
                         "email", "reports_to", "source_system")
DIM_PRODUCTS_COLUMNS = ("product_id", "product_name", "product_type", "category_name",
                        "genre_name", "composer_supplier", "unit_price")
FACT_COLUMNS = ("sales_key", "date_key", "customer_id", "employee_id", "product_id",
                "source_system_id", "source_order_id", "unit_price", "quantity", "discount",
                "sales_amount")


def column_or(df: DataFrame, name: str, default=None, dtype: str = "string") -> Column:
    """A column of ``df``, or a typed constant when the table lacks it."""
    if name in df.columns:
        return F.col(name)
    return F.lit(default).cast(dtype)


def _dtype(df: DataFrame, name: str) -> DataType:
    return df.schema[name].dataType if name in df.columns else StringType()


def clean(df: DataFrame, table_name: str) -> DataFrame:
    """The table after its configured rule chains, without the check column."""
    return apply_rules(df, RULES[table_name], checks_column=None)


# --- fixed dimensions --------------------------------------------------------

def build_dim_source_system(spark: SparkSession) -> DataFrame:
    """One fixed row per source system."""
    rows = [(s.source_id, s.name, s.description) for s in SOURCES]
    return spark.createDataFrame(
        rows, "source_system_id int, source_system_name string, description string")


def build_dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
                   end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    The days are generated on executors from a range over day offsets, so a
    long calendar is spread over partitions rather than built on the driver.
    """
    if start > end:
        raise ValueError(f"calendar start {start} is after its end {end}")
    days = (end - start).days + 1
    full_date = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (spark.range(0, days, 1, days // 50_000 + 1)
            .select(full_date.alias("full_date"))
            .select(
                date_key(F.col("full_date")).alias("date_key"),
                "full_date",
                F.dayofmonth("full_date").alias("day_of_month"),
                weekday_name(F.col("full_date")).alias("day_of_week"),
                F.month("full_date").alias("month"),
                month_name(F.col("full_date")).alias("month_name"),
                F.quarter("full_date").alias("quarter"),
                F.year("full_date").alias("year"),
            ))


# --- customers ---------------------------------------------------------------

def _fill_text(df: DataFrame) -> DataFrame:
    """Every NULL text becomes N/A; dates and numbers keep their NULLs."""
    return df.fillna(NA)


def media_customers(customer: DataFrame) -> DataFrame:
    c = clean(customer, "media_customer")
    return c.select(
        prefixed_key(MEDIA.prefix, F.col("CustomerId"), _dtype(c, "CustomerId")).alias("customer_id"),
        column_or(c, "Company").alias("company_name"),
        column_or(c, "FirstName").alias("contact_first_name"),
        column_or(c, "LastName").alias("contact_last_name"),
        F.lit(NA).alias("contact_title"),
        column_or(c, "Address").alias("address"),
        column_or(c, "City").alias("city"),
        column_or(c, "State").alias("state_region"),
        column_or(c, "PostalCode").alias("postal_code"),
        column_or(c, "Country").alias("country"),
        column_or(c, "Phone").alias("phone"),
        column_or(c, "Email").alias("email"),
        prefixed_key(MEDIA.prefix, column_or(c, "SupportRepId", dtype="long"),
                     _dtype(c, "SupportRepId")).alias("support_rep_id"),
        F.lit(MEDIA.name).alias("source_system"),
    )


def trade_customers(customers: DataFrame) -> DataFrame:
    c = clean(customers, "trade_customers")
    first, last = split_first_space(column_or(c, "ContactName"))
    return c.select(
        prefixed_key(TRADE.prefix, F.col("CustomerID"), _dtype(c, "CustomerID")).alias("customer_id"),
        column_or(c, "CompanyName").alias("company_name"),
        first.alias("contact_first_name"),
        last.alias("contact_last_name"),
        column_or(c, "ContactTitle").alias("contact_title"),
        column_or(c, "Address").alias("address"),
        column_or(c, "City").alias("city"),
        column_or(c, "Region").alias("state_region"),
        column_or(c, "PostalCode").alias("postal_code"),
        column_or(c, "Country").alias("country"),
        column_or(c, "Phone").alias("phone"),
        F.lit(NA).alias("email"),
        F.lit(NA).alias("support_rep_id"),
        F.lit(TRADE.name).alias("source_system"),
    )


def build_dim_customers(media_customer: DataFrame, trade_customer: DataFrame) -> DataFrame:
    """Conformed customers of both sources; NULL text becomes N/A."""
    return _fill_text(media_customers(media_customer).unionByName(trade_customers(trade_customer)))


# --- employees ---------------------------------------------------------------

def media_employees(employee: DataFrame) -> DataFrame:
    e = clean(employee, "media_employee")
    return e.select(
        prefixed_key(MEDIA.prefix, F.col("EmployeeId"), _dtype(e, "EmployeeId")).alias("employee_id"),
        column_or(e, "FirstName").alias("first_name"),
        column_or(e, "LastName").alias("last_name"),
        column_or(e, "Title").alias("title"),
        F.lit(NA).alias("title_of_courtesy"),
        parse_date(column_or(e, "BirthDate"), _dtype(e, "BirthDate")).alias("birth_date"),
        parse_date(column_or(e, "HireDate"), _dtype(e, "HireDate")).alias("hire_date"),
        column_or(e, "Address").alias("address"),
        column_or(e, "City").alias("city"),
        column_or(e, "State").alias("state_region"),
        column_or(e, "PostalCode").alias("postal_code"),
        column_or(e, "Country").alias("country"),
        column_or(e, "Phone").alias("phone"),
        F.lit(NA).alias("extension"),
        column_or(e, "Email").alias("email"),
        prefixed_key(MEDIA.prefix, column_or(e, "ReportsTo", dtype="long"),
                     _dtype(e, "ReportsTo")).alias("reports_to"),
        F.lit(MEDIA.name).alias("source_system"),
    )


def trade_employees(employees: DataFrame) -> DataFrame:
    e = clean(employees, "trade_employees")
    return e.select(
        prefixed_key(TRADE.prefix, F.col("EmployeeID"), _dtype(e, "EmployeeID")).alias("employee_id"),
        column_or(e, "FirstName").alias("first_name"),
        column_or(e, "LastName").alias("last_name"),
        column_or(e, "Title").alias("title"),
        column_or(e, "TitleOfCourtesy").alias("title_of_courtesy"),
        parse_date(column_or(e, "BirthDate"), _dtype(e, "BirthDate")).alias("birth_date"),
        parse_date(column_or(e, "HireDate"), _dtype(e, "HireDate")).alias("hire_date"),
        column_or(e, "Address").alias("address"),
        column_or(e, "City").alias("city"),
        column_or(e, "Region").alias("state_region"),
        column_or(e, "PostalCode").alias("postal_code"),
        column_or(e, "Country").alias("country"),
        column_or(e, "HomePhone").alias("phone"),
        column_or(e, "Extension").alias("extension"),
        F.lit(NA).alias("email"),
        prefixed_key(TRADE.prefix, column_or(e, "ReportsTo", dtype="long"),
                     _dtype(e, "ReportsTo")).alias("reports_to"),
        F.lit(TRADE.name).alias("source_system"),
    )


def build_dim_employees(media_employee: DataFrame, trade_employee: DataFrame) -> DataFrame:
    """Conformed employees; dates parsed, NULL text becomes N/A."""
    return _fill_text(media_employees(media_employee).unionByName(trade_employees(trade_employee)))


# --- products ----------------------------------------------------------------

def media_products(track: DataFrame, genre: DataFrame) -> DataFrame:
    t = clean(track, "media_track")
    g = clean(genre, "media_genre").select(
        F.col("GenreId").alias("_genre_id"), F.col("Name").alias("_genre_name"))
    joined = t.join(g, t["GenreId"] == g["_genre_id"], "left")
    return joined.select(
        prefixed_key(MEDIA.prefix, F.col("TrackId"), _dtype(t, "TrackId")).alias("product_id"),
        column_or(t, "Name").alias("product_name"),
        F.lit("Digital Music Track").alias("product_type"),
        F.lit("Music").alias("category_name"),
        F.col("_genre_name").alias("genre_name"),
        column_or(t, "Composer").alias("composer_supplier"),
        column_or(t, "UnitPrice", 0.99, "double").cast("double").alias("unit_price"),
    )


def trade_products(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    p = clean(products, "trade_products")
    s = clean(suppliers, "trade_suppliers").select(
        F.col("SupplierID").alias("_supplier_id"), F.col("CompanyName").alias("_supplier_name"))
    joined = left_join_on_key(p, s, "SupplierID", "_supplier_id")
    return joined.select(
        prefixed_key(TRADE.prefix, F.col("ProductID"), _dtype(p, "ProductID")).alias("product_id"),
        column_or(p, "ProductName").alias("product_name"),
        F.lit("Food & Beverage Item").alias("product_type"),
        F.lit(None).cast("string").alias("category_name"),
        F.lit(None).cast("string").alias("genre_name"),
        F.col("_supplier_name").alias("composer_supplier"),
        column_or(p, "UnitPrice", 0.0, "double").cast("double").alias("unit_price"),
    )


def build_dim_products(track: DataFrame, genre: DataFrame, products: DataFrame,
                       suppliers: DataFrame) -> DataFrame:
    """Tracks with genre names and products with supplier names; NULL text is N/A."""
    return _fill_text(media_products(track, genre).unionByName(trade_products(products, suppliers)))


# --- fact --------------------------------------------------------------------

def lines_with_headers(lines: DataFrame, headers: DataFrame, order_id: str, line_id: str) -> DataFrame:
    """Lines joined to their order header, both without repeated copies.

    Copies of a line repeat the order id too, so one shuffle of each table by order serves
    both steps, over as many tasks as the lines need.
    """
    tasks = task_count(lines.sparkSession, lines.count())
    named = F.col(order_id).isNotNull()
    return (spread(lines.filter(named), order_id, tasks).dropDuplicates([order_id, line_id])
            .join(spread(headers.filter(named), order_id, tasks).dropDuplicates([order_id]), order_id, "inner"))


def media_fact(invoice: DataFrame, invoice_line: DataFrame, customer: DataFrame | None,
               with_line_id: bool = False) -> DataFrame:
    """Media invoice lines at line grain, joined to their invoice header.

    Repeated copies are collapsed, orphan lines drop at the inner join, and the
    support rep comes from the invoice's customer.  Without a customer table
    the result has no ``employee_id``.
    """
    headers = invoice.select("InvoiceId", "CustomerId", "InvoiceDate")
    if customer is not None:
        # The rep lookup runs before the copies are collapsed, so rows without a
        # customer bypass the join by a second pruned scan rather than a second
        # shuffle; copies of an invoice give identical rows and collapse after.
        reps = customer.select(F.col("CustomerId").alias("_cust_id"), "SupportRepId")
        headers = left_join_on_key(headers, reps, "CustomerId", "_cust_id")
    lines = invoice_line.select("InvoiceLineId", "InvoiceId", "TrackId", "UnitPrice", "Quantity")
    joined = lines_with_headers(lines, headers, "InvoiceId", "InvoiceLineId")
    sid = F.lit(MEDIA.source_id)
    order_id = prefixed_key(MEDIA.prefix, F.col("InvoiceId"), _dtype(invoice, "InvoiceId"))
    product_id = prefixed_key(MEDIA.prefix, F.col("TrackId"), _dtype(invoice_line, "TrackId"))
    cols = [
        hash_key(sid, order_id, product_id).alias("sales_key"),
        date_key(parse_date(F.col("InvoiceDate"), _dtype(invoice, "InvoiceDate"))).alias("date_key"),
        prefixed_key(MEDIA.prefix, F.col("CustomerId"), _dtype(invoice, "CustomerId")).alias("customer_id"),
        product_id.alias("product_id"),
        sid.cast("int").alias("source_system_id"),
        order_id.alias("source_order_id"),
        F.col("UnitPrice").cast("double").alias("unit_price"),
        F.col("Quantity").cast("int").alias("quantity"),
        F.lit(0.0).alias("discount"),
        (F.col("UnitPrice") * F.col("Quantity") * (F.lit(1.0) - F.lit(0.0))).alias("sales_amount"),
    ]
    if customer is not None:
        cols.insert(3, prefixed_key(MEDIA.prefix, F.col("SupportRepId"), _dtype(customer, "SupportRepId"),
                                    sentinel=UNKNOWN).alias("employee_id"))
    if with_line_id:
        cols.insert(0, F.col("InvoiceLineId").alias("line_id"))
    return joined.select(*cols)


def trade_fact(orders: DataFrame, order_details: DataFrame, with_line_id: bool = False) -> DataFrame:
    """Trade order lines at line grain, joined to their order header."""
    headers = orders.select("OrderID", "CustomerID", "EmployeeID", "OrderDate")
    discount_present = "Discount" in order_details.columns
    detail_cols = ["LineId", "OrderID", "ProductID", "UnitPrice", "Quantity"]
    if discount_present:
        detail_cols.append("Discount")
    joined = lines_with_headers(order_details.select(*detail_cols), headers, "OrderID", "LineId")
    sid = F.lit(TRADE.source_id)
    order_id = prefixed_key(TRADE.prefix, F.col("OrderID"), _dtype(orders, "OrderID"))
    product_id = prefixed_key(TRADE.prefix, F.col("ProductID"), _dtype(order_details, "ProductID"))
    discount = F.col("Discount").cast("double") if discount_present else F.lit(0.0)
    cols = [
        hash_key(sid, order_id, product_id).alias("sales_key"),
        date_key(parse_date(F.col("OrderDate"), _dtype(orders, "OrderDate"))).alias("date_key"),
        prefixed_key(TRADE.prefix, F.col("CustomerID"), _dtype(orders, "CustomerID")).alias("customer_id"),
        prefixed_key(TRADE.prefix, F.col("EmployeeID"), _dtype(orders, "EmployeeID"),
                     sentinel=UNKNOWN).alias("employee_id"),
        product_id.alias("product_id"),
        sid.cast("int").alias("source_system_id"),
        order_id.alias("source_order_id"),
        F.col("UnitPrice").cast("double").alias("unit_price"),
        F.col("Quantity").cast("int").alias("quantity"),
        discount.alias("discount"),
        (F.col("UnitPrice") * F.col("Quantity") * (F.lit(1.0) - discount)).alias("sales_amount"),
    ]
    if with_line_id:
        cols.insert(0, F.col("LineId").alias("line_id"))
    return joined.select(*cols)


def build_fact_orders(invoice: DataFrame, invoice_line: DataFrame, customer: DataFrame | None,
                      orders: DataFrame, order_details: DataFrame,
                      with_line_id: bool = False) -> DataFrame:
    """The sales fact of both sources, one row per distinct line with a header.

    Only ``employee_id`` needs the customers; without them the fact lacks it.
    """
    trade = trade_fact(orders, order_details, with_line_id)
    return media_fact(invoice, invoice_line, customer, with_line_id).unionByName(
        trade if customer is not None else trade.drop("employee_id"))


def fact_from_tables(tables, with_line_id: bool = False, with_employee: bool = True) -> DataFrame:
    """``build_fact_orders`` over a mapping of raw table names to DataFrames."""
    return build_fact_orders(tables["media_invoice"], tables["media_invoice_line"],
                             tables["media_customer"] if with_employee else None, tables["trade_orders"],
                             tables["trade_order_details"], with_line_id)


# --- reference SQL (DuckDB) ------------------------------------------------------
# Independent statements of the builders above over the raw tables, used to
# test them.  Blank text is matched with the same white-space class as the
# Spark rules use.

def _blank(col: str) -> str:
    return f"({col} IS NULL OR regexp_full_match({col}, '{SPACE_CLASS}*'))"


DIM_SOURCE_SYSTEM_SQL = """
SELECT * FROM (VALUES (1, 'Chinook', 'Digital Media Store'), (2, 'Northwind', 'Food and Beverage'))
  AS t(source_system_id, source_system_name, description)
"""

DIM_DATE_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
       CAST(day(d) AS INTEGER) AS day_of_month, strftime(d, '%A') AS day_of_week,
       CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year
FROM (SELECT CAST(ts AS DATE) AS d
      FROM range(TIMESTAMP '2000-01-01', TIMESTAMP '2031-01-01', INTERVAL 1 DAY) AS r(ts))
"""

DIM_CUSTOMERS_SQL = f"""
SELECT 'CH_' || CAST(CustomerId AS VARCHAR) AS customer_id,
       CASE WHEN {_blank('Company')} THEN 'UNKNOWN' ELSE Company END AS company_name,
       COALESCE(FirstName, 'N/A') AS contact_first_name, COALESCE(LastName, 'N/A') AS contact_last_name,
       'N/A' AS contact_title, COALESCE(Address, 'N/A') AS address, COALESCE(City, 'N/A') AS city,
       COALESCE(State, 'N/A') AS state_region, COALESCE(PostalCode, 'N/A') AS postal_code,
       COALESCE(Country, 'N/A') AS country, COALESCE(Phone, 'N/A') AS phone,
       COALESCE(Email, 'N/A') AS email,
       COALESCE('CH_' || CAST(SupportRepId AS VARCHAR), 'N/A') AS support_rep_id,
       'Chinook' AS source_system
FROM media_customer
UNION ALL
SELECT COALESCE('NW_' || CustomerID, 'N/A'), COALESCE(CompanyName, 'N/A'),
       CASE WHEN strpos(cn, ' ') > 0 THEN substr(cn, 1, strpos(cn, ' ') - 1) ELSE cn END,
       CASE WHEN strpos(cn, ' ') > 0 THEN substr(cn, strpos(cn, ' ') + 1) ELSE 'UNKNOWN' END,
       COALESCE(ContactTitle, 'N/A'), COALESCE(Address, 'N/A'), COALESCE(City, 'N/A'),
       COALESCE(Region, 'N/A'), COALESCE(PostalCode, 'N/A'), COALESCE(Country, 'N/A'),
       COALESCE(Phone, 'N/A'), 'N/A', 'N/A', 'Northwind'
FROM (SELECT *, CASE WHEN {_blank('ContactName')} THEN 'UNKNOWN' ELSE ContactName END AS cn
      FROM trade_customers)
"""

DIM_EMPLOYEES_SQL = f"""
SELECT 'CH_' || CAST(EmployeeId AS VARCHAR) AS employee_id, COALESCE(FirstName, 'N/A') AS first_name,
       COALESCE(LastName, 'N/A') AS last_name,
       CASE WHEN {_blank('Title')} THEN 'UNKNOWN' ELSE Title END AS title,
       'N/A' AS title_of_courtesy,
       CAST(substr(trim(BirthDate), 1, 10) AS DATE) AS birth_date,
       CAST(substr(trim(HireDate), 1, 10) AS DATE) AS hire_date,
       COALESCE(Address, 'N/A') AS address, COALESCE(City, 'N/A') AS city,
       COALESCE(State, 'N/A') AS state_region, COALESCE(PostalCode, 'N/A') AS postal_code,
       COALESCE(Country, 'N/A') AS country, COALESCE(Phone, 'N/A') AS phone, 'N/A' AS extension,
       COALESCE(Email, 'N/A') AS email,
       COALESCE('CH_' || CAST(ReportsTo AS VARCHAR), 'N/A') AS reports_to, 'Chinook' AS source_system
FROM media_employee
UNION ALL
SELECT 'NW_' || CAST(EmployeeID AS VARCHAR), COALESCE(FirstName, 'N/A'), COALESCE(LastName, 'N/A'),
       COALESCE(Title, 'N/A'), COALESCE(TitleOfCourtesy, 'N/A'),
       CAST(substr(trim(BirthDate), 1, 10) AS DATE), CAST(substr(trim(HireDate), 1, 10) AS DATE),
       COALESCE(Address, 'N/A'), COALESCE(City, 'N/A'), COALESCE(Region, 'N/A'),
       COALESCE(PostalCode, 'N/A'), COALESCE(Country, 'N/A'), COALESCE(HomePhone, 'N/A'),
       COALESCE(Extension, 'N/A'), 'N/A', COALESCE('NW_' || CAST(ReportsTo AS VARCHAR), 'N/A'),
       'Northwind'
FROM trade_employees
"""

DIM_PRODUCTS_SQL = """
SELECT 'CH_' || CAST(t.TrackId AS VARCHAR) AS product_id, COALESCE(t.Name, 'N/A') AS product_name,
       'Digital Music Track' AS product_type, 'Music' AS category_name,
       COALESCE(g.Name, 'N/A') AS genre_name, COALESCE(t.Composer, 'N/A') AS composer_supplier,
       t.UnitPrice AS unit_price
FROM media_track t LEFT JOIN media_genre g ON t.GenreId = g.GenreId
UNION ALL
SELECT 'NW_' || CAST(p.ProductID AS VARCHAR), COALESCE(p.ProductName, 'N/A'), 'Food & Beverage Item',
       'N/A', 'N/A', COALESCE(s.CompanyName, 'N/A'), p.UnitPrice
FROM trade_products p LEFT JOIN trade_suppliers s ON p.SupplierID = s.SupplierID
"""

# The fact with each row's source line id (``line_id``) as a last column.
FACT_LINES_SQL = """
SELECT CAST('0x' || substr(md5('1|' || COALESCE('CH_' || CAST(l.InvoiceId AS VARCHAR), '') || '|'
                              || COALESCE('CH_' || CAST(l.TrackId AS VARCHAR), '')), 1, 15) AS BIGINT)
         AS sales_key,
       CAST(strftime(CAST(i.InvoiceDate AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
       'CH_' || CAST(i.CustomerId AS VARCHAR) AS customer_id,
       COALESCE('CH_' || CAST(c.SupportRepId AS VARCHAR), 'UNKNOWN') AS employee_id,
       'CH_' || CAST(l.TrackId AS VARCHAR) AS product_id, 1 AS source_system_id,
       'CH_' || CAST(l.InvoiceId AS VARCHAR) AS source_order_id,
       l.UnitPrice AS unit_price, l.Quantity AS quantity, 0.0::DOUBLE AS discount,
       l.UnitPrice * l.Quantity AS sales_amount, l.InvoiceLineId AS line_id
FROM (SELECT DISTINCT * FROM media_invoice_line) l
JOIN (SELECT DISTINCT * FROM media_invoice) i ON l.InvoiceId = i.InvoiceId
LEFT JOIN media_customer c ON i.CustomerId = c.CustomerId
UNION ALL
SELECT CAST('0x' || substr(md5('2|' || COALESCE('NW_' || CAST(l.OrderID AS VARCHAR), '') || '|'
                              || COALESCE('NW_' || CAST(l.ProductID AS VARCHAR), '')), 1, 15) AS BIGINT),
       CAST(strftime(CAST(substr(trim(o.OrderDate), 1, 10) AS DATE), '%Y%m%d') AS INTEGER),
       'NW_' || o.CustomerID, COALESCE('NW_' || CAST(o.EmployeeID AS VARCHAR), 'UNKNOWN'),
       'NW_' || CAST(l.ProductID AS VARCHAR), 2, 'NW_' || CAST(l.OrderID AS VARCHAR),
       l.UnitPrice, l.Quantity, l.Discount, l.UnitPrice * l.Quantity * (1 - l.Discount), l.LineId
FROM (SELECT DISTINCT * FROM trade_order_details) l
JOIN (SELECT DISTINCT * FROM trade_orders) o ON l.OrderID = o.OrderID
"""

FACT_ORDERS_SQL = f"""
SELECT sales_key, date_key, customer_id, employee_id, product_id, source_system_id,
       source_order_id, unit_price, quantity, discount, sales_amount
FROM ({FACT_LINES_SQL})
"""
