"""Sales reports over the conformed fact and dimensions.

Every report aggregates with partial (map-side) aggregation, so a hot
customer, product or employee is combined on each executor before the shuffle
and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.functions.dates import month_key, parse_date
from tidemart.functions.text import SPACE_CLASS, normalize_name, safe_double, strip_space
from tidemart.plans.star import (DIM_CUSTOMERS_SQL, DIM_DATE_SQL, DIM_PRODUCTS_SQL,
                                 DIM_SOURCE_SYSTEM_SQL, FACT_ORDERS_SQL,
                                 build_dim_date, build_dim_source_system)

DECIMAL_MONEY = "decimal(18,4)"


def net_amount(c="sales_amount"):
    """The amount with NaN turned into NULL, so sums skip it."""
    return safe_double(F.col(c))


def sum_or_zero(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def sales_by_source_year(spark: SparkSession, fact: DataFrame) -> DataFrame:
    """Net sales and line counts per source system and calendar year.

    Lines whose date key has no calendar row drop.  Each amount is rounded to
    ``decimal(18,4)`` before summing, so the total does not depend on the order
    of addition.  The calendar and the two-row source dimension are fixed-size
    lookups and are broadcast.
    """
    calendar = build_dim_date(spark).select("date_key", "year")
    sources = F.broadcast(build_dim_source_system(spark))
    amount = net_amount().cast(DECIMAL_MONEY)
    return (fact.select("date_key", "source_system_id", amount.alias("_amount"))
            .join(calendar, "date_key", "inner")
            .join(sources, "source_system_id", "inner")
            .groupBy("source_system_name", "year")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.sum("_amount").cast("decimal(28,4)").alias("net_sales")))


def sales_by_country_year(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Net sales per customer country and year, with country spellings unified
    (trimmed, upper case); lines of unknown customers fall under N/A.

    The fact is first reduced to one row per (customer, year) with a partial
    aggregation, so a customer holding a large share of the lines is combined
    before the shuffle and the customer lookup meets one row per customer and
    year instead of every line.
    """
    per_customer = (fact.filter(F.col("date_key").isNotNull())
                    .groupBy("customer_id",
                             (F.col("date_key") / 10000).cast("int").alias("year"))
                    .agg(F.count(F.lit(1)).alias("_lines"), F.sum(net_amount()).alias("_sales")))
    countries = dim_customers.select("customer_id", F.col("country").alias("_country"))
    joined = per_customer.join(countries, "customer_id", "left")
    country = F.upper(strip_space(F.coalesce(F.col("_country"), F.lit("N/A"))))
    return (joined.groupBy(country.alias("country"), "year")
            .agg(F.sum("_lines").cast("long").alias("line_count"),
                 sum_or_zero("_sales").alias("net_sales")))


def top_products_by_revenue(fact: DataFrame, dim_products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the greatest net sales per source system.

    The per-product sums are a partial aggregation; the top-k per source is a
    ranked window with a ``rank <= k`` filter, which Spark runs as a
    group-limit before and after the shuffle, so no task holds a whole source.
    """
    per_product = (fact.filter(F.col("product_id").isNotNull())
                   .groupBy("source_system_id", "product_id")
                   .agg(sum_or_zero(net_amount()).alias("net_sales")))
    order = Window.partitionBy("source_system_id").orderBy(F.desc("net_sales"), "product_id")
    top = (per_product.withColumn("rank", F.row_number().over(order))
           .filter(F.col("rank") <= k))
    names = dim_products.select("product_id", "product_name")
    return (top.join(names, "product_id", "left")
            .select("source_system_id", F.col("rank").cast("int").alias("rank"), "product_id",
                    F.coalesce("product_name", F.lit("N/A")).alias("product_name"),
                    "net_sales"))


def sales_by_employee_month(fact: DataFrame) -> DataFrame:
    """Monthly net sales credited to each employee or support rep."""
    return (fact.filter(F.col("date_key").isNotNull())
            .groupBy("employee_id", (F.col("date_key") / 100).cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count_distinct("source_order_id").alias("order_count"),
                 sum_or_zero(net_amount()).alias("net_sales")))


def customer_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue and order counts per customer and month.

    The distinct order count is planned as two aggregations (first by
    customer, month and order, then by customer and month), each partially
    aggregated, so a customer with a large share of orders is spread over
    tasks in the first step.
    """
    return (fact.filter(F.col("customer_id").isNotNull() & F.col("date_key").isNotNull())
            .groupBy("customer_id", (F.col("date_key") / 100).cast("int").alias("month"))
            .agg(F.count_distinct("source_order_id").alias("order_count"),
                 F.count(F.lit(1)).alias("line_count"),
                 sum_or_zero(net_amount()).alias("revenue")))


def cross_source_customers(media_customer: DataFrame, trade_customers: DataFrame) -> DataFrame:
    """Company names (normalised) that are customers of both sources."""
    media = media_customer.select(normalize_name(F.col("Company")).alias("company_key"),
                                  F.lit(1).alias("_source"))
    trade = trade_customers.select(normalize_name(F.col("CompanyName")).alias("company_key"),
                                   F.lit(2).alias("_source"))
    return (media.unionByName(trade).filter(F.col("company_key").isNotNull())
            .groupBy("company_key")
            .agg(F.count_if(F.col("_source") == 1).alias("media_customers"),
                 F.count_if(F.col("_source") == 2).alias("trade_customers"))
            .filter((F.col("media_customers") > 0) & (F.col("trade_customers") > 0)))


def line_value(price: str = "UnitPrice", quantity: str = "Quantity") -> F.Column:
    """price x quantity when both are present and not NaN, else NULL."""
    p, q = F.col(price), F.col(quantity)
    return F.when(p.isNotNull() & ~F.isnan(p) & q.isNotNull(), p * q)


def invoice_total_check(invoice: DataFrame, invoice_line: DataFrame,
                        tolerance: float = 0.005) -> DataFrame:
    """Invoices whose header Total is NULL or differs from the sum of lines.

    Lines are first collapsed to distinct ids and summed per invoice, so the
    join meets one pre-aggregated row per invoice.
    """
    lines = (invoice_line.dropDuplicates(["InvoiceLineId"])
             .groupBy("InvoiceId")
             .agg(F.coalesce(F.sum(line_value()), F.lit(0.0)).alias("lines_total"),
                  F.count(F.lit(1)).alias("line_count")))
    headers = invoice.select("InvoiceId", "Total").dropDuplicates(["InvoiceId"])
    joined = headers.join(lines, "InvoiceId", "left").select(
        "InvoiceId", "Total",
        F.coalesce("lines_total", F.lit(0.0)).alias("lines_total"),
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"))
    bad = (F.col("Total").isNull() | F.isnan("Total")
           | (F.abs(F.col("Total") - F.col("lines_total")) > tolerance))
    return joined.filter(bad)


def gross_revenue(invoice_line: DataFrame, order_details: DataFrame) -> DataFrame:
    """Gross revenue (price x quantity, before discount) per source, over
    distinct line ids, orphans included."""
    media = invoice_line.dropDuplicates(["InvoiceLineId"]).select(
        F.lit("Chinook").alias("source_system"), line_value().alias("_v"))
    trade = order_details.dropDuplicates(["LineId"]).select(
        F.lit("Northwind").alias("source_system"), line_value().alias("_v"))
    return (media.unionByName(trade).groupBy("source_system")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.coalesce(F.sum("_v"), F.lit(0.0)).alias("gross_revenue")))


def approx_distinct_customers(invoice: DataFrame, orders: DataFrame,
                              rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per source and month.

    HyperLogLog++ keeps a fixed-size sketch per group, so a month with a very
    large customer base never needs its distinct ids in one place.
    """
    media = invoice.filter(F.col("CustomerId").isNotNull() & F.col("InvoiceDate").isNotNull()).select(
        F.lit("Chinook").alias("source_system"),
        month_key(parse_date(F.col("InvoiceDate"), invoice.schema["InvoiceDate"].dataType)).alias("month"),
        F.col("CustomerId").cast("string").alias("_customer"))
    trade = orders.filter(F.col("CustomerID").isNotNull() & F.col("OrderDate").isNotNull()).select(
        F.lit("Northwind").alias("source_system"),
        month_key(parse_date(F.col("OrderDate"), orders.schema["OrderDate"].dataType)).alias("month"),
        F.col("CustomerID").cast("string").alias("_customer"))
    return (media.unionByName(trade).groupBy("source_system", "month")
            .agg(F.count(F.lit(1)).alias("order_rows"),
                 F.approx_count_distinct("_customer", rsd).alias("approx_customers")))


def approx_sales_quantiles(fact: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate median and 90th percentile of line amounts per source and year,
    from a bounded-size quantile sketch per group."""
    amount = F.col("sales_amount")
    rows = fact.filter(F.col("date_key").isNotNull() & amount.isNotNull() & ~F.isnan(amount))
    return (rows.groupBy("source_system_id", (F.col("date_key") / 10000).cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.percentile_approx("sales_amount", [0.5, 0.9], accuracy).alias("_q"))
            .select("source_system_id", "year", "line_count",
                    F.get(F.col("_q"), 0).alias("p50"), F.get(F.col("_q"), 1).alias("p90")))



def sales_by_product_attribute(fact: DataFrame, dim_products: DataFrame, source_id: int,
                               attribute: str, name: str) -> DataFrame:
    """Net sales and lines per (product attribute, year) for one source.

    The fact is first reduced to one row per (product, year) with a partial
    aggregation, so a product holding a large share of the lines is combined
    on each executor before the shuffle, and the join to the product
    dimension meets one row per product and year.  Products without a
    dimension row, or with a NULL id, fall under N/A.
    """
    per_product = (fact.filter((F.col("source_system_id") == source_id)
                               & F.col("date_key").isNotNull())
                   .groupBy("product_id", (F.col("date_key") / 10000).cast("int").alias("year"))
                   .agg(F.count(F.lit(1)).alias("_lines"), F.sum(net_amount()).alias("_sales")))
    names = dim_products.select("product_id", F.col(attribute).alias("_attr"))
    return (per_product.join(names, "product_id", "left")
            .groupBy(F.coalesce(F.col("_attr"), F.lit("N/A")).alias(name), "year")
            .agg(F.sum("_lines").cast("long").alias("line_count"),
                 sum_or_zero("_sales").alias("net_sales")))


def sales_by_genre_year(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Media net sales per genre and year."""
    return sales_by_product_attribute(fact, dim_products, 1, "genre_name", "genre_name")


def supplier_sales_year(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Trade net sales per supplier and year."""
    return sales_by_product_attribute(fact, dim_products, 2, "composer_supplier", "supplier_name")

# --- reference SQL (DuckDB) ------------------------------------------------------

def _fact_cte(body: str) -> str:
    return f"WITH fact AS ({FACT_ORDERS_SQL})\n{body}"


def _nan_null(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


SALES_BY_SOURCE_YEAR_SQL = _fact_cte(f"""
SELECT s.source_system_name, d.year, COUNT(*) AS line_count,
       CAST(SUM(CAST({_nan_null('f.sales_amount')} AS DECIMAL(18, 4))) AS DECIMAL(28, 4)) AS net_sales
FROM fact f JOIN ({DIM_DATE_SQL}) d ON f.date_key = d.date_key
JOIN ({DIM_SOURCE_SYSTEM_SQL}) s ON f.source_system_id = s.source_system_id
GROUP BY 1, 2
""")

SALES_BY_COUNTRY_YEAR_SQL = _fact_cte(f"""
SELECT upper(regexp_replace(COALESCE(c.country, 'N/A'), '^{SPACE_CLASS}+|{SPACE_CLASS}+$', '', 'g'))
         AS country,
       CAST(f.date_key // 10000 AS INTEGER) AS year, COUNT(*) AS line_count,
       COALESCE(SUM({_nan_null('f.sales_amount')}), 0.0) AS net_sales
FROM fact f LEFT JOIN ({DIM_CUSTOMERS_SQL}) c ON f.customer_id = c.customer_id
WHERE f.date_key IS NOT NULL
GROUP BY 1, 2
""")

TOP_PRODUCTS_BY_REVENUE_SQL = _fact_cte(f"""
SELECT source_system_id, CAST(rank AS INTEGER) AS rank, product_id,
       COALESCE(product_name, 'N/A') AS product_name, net_sales
FROM (
  SELECT p.*, row_number() OVER (PARTITION BY source_system_id
                                 ORDER BY net_sales DESC, product_id) AS rank
  FROM (SELECT source_system_id, product_id,
               COALESCE(SUM({_nan_null('sales_amount')}), 0.0) AS net_sales
        FROM fact WHERE product_id IS NOT NULL GROUP BY 1, 2) p)
LEFT JOIN (SELECT product_id, product_name FROM ({DIM_PRODUCTS_SQL})) USING (product_id)
WHERE rank <= 10
""")

SALES_BY_EMPLOYEE_MONTH_SQL = _fact_cte(f"""
SELECT employee_id, CAST(date_key // 100 AS INTEGER) AS month, COUNT(*) AS line_count,
       COUNT(DISTINCT source_order_id) AS order_count,
       COALESCE(SUM({_nan_null('sales_amount')}), 0.0) AS net_sales
FROM fact WHERE date_key IS NOT NULL GROUP BY 1, 2
""")

CUSTOMER_MONTHLY_REVENUE_SQL = _fact_cte(f"""
SELECT customer_id, CAST(date_key // 100 AS INTEGER) AS month,
       COUNT(DISTINCT source_order_id) AS order_count, COUNT(*) AS line_count,
       COALESCE(SUM({_nan_null('sales_amount')}), 0.0) AS revenue
FROM fact WHERE customer_id IS NOT NULL AND date_key IS NOT NULL GROUP BY 1, 2
""")

_NORMALISED = ("NULLIF(upper(regexp_replace(regexp_replace({c}, '^{s}+|{s}+$', '', 'g'), "
               "'{s}+', ' ', 'g')), '')")

CROSS_SOURCE_CUSTOMERS_SQL = f"""
WITH names AS (
  SELECT {_NORMALISED.format(c='Company', s=SPACE_CLASS)} AS company_key, 1 AS src FROM media_customer
  UNION ALL
  SELECT {_NORMALISED.format(c='CompanyName', s=SPACE_CLASS)}, 2 FROM trade_customers)
SELECT company_key, COUNT(*) FILTER (WHERE src = 1) AS media_customers,
       COUNT(*) FILTER (WHERE src = 2) AS trade_customers
FROM names WHERE company_key IS NOT NULL GROUP BY 1
HAVING COUNT(*) FILTER (WHERE src = 1) > 0 AND COUNT(*) FILTER (WHERE src = 2) > 0
"""

_LINE_VALUE = ("CASE WHEN UnitPrice IS NOT NULL AND NOT isnan(UnitPrice) AND Quantity IS NOT NULL "
               "THEN UnitPrice * Quantity END")

INVOICE_TOTAL_CHECK_SQL = f"""
WITH lines AS (
  SELECT InvoiceId, COALESCE(SUM({_LINE_VALUE}), 0.0) AS lines_total, COUNT(*) AS line_count
  FROM (SELECT DISTINCT * FROM media_invoice_line) GROUP BY InvoiceId)
SELECT h.InvoiceId, h.Total, COALESCE(l.lines_total, 0.0) AS lines_total,
       COALESCE(l.line_count, 0) AS line_count
FROM (SELECT DISTINCT InvoiceId, Total FROM media_invoice) h
LEFT JOIN lines l ON h.InvoiceId = l.InvoiceId
WHERE h.Total IS NULL OR isnan(h.Total) OR abs(h.Total - COALESCE(l.lines_total, 0.0)) > 0.005
"""

GROSS_REVENUE_SQL = f"""
SELECT 'Chinook' AS source_system, COUNT(*) AS line_count,
       COALESCE(SUM({_LINE_VALUE}), 0.0) AS gross_revenue
FROM (SELECT DISTINCT * FROM media_invoice_line)
UNION ALL
SELECT 'Northwind', COUNT(*), COALESCE(SUM({_LINE_VALUE}), 0.0)
FROM (SELECT DISTINCT * FROM trade_order_details)
"""

APPROX_DISTINCT_CUSTOMERS_EXACT_SQL = """
SELECT 'Chinook' AS source_system, CAST(year(InvoiceDate) * 100 + month(InvoiceDate) AS INTEGER) AS month,
       COUNT(*) AS order_rows, COUNT(DISTINCT CustomerId) AS exact_customers
FROM media_invoice WHERE CustomerId IS NOT NULL AND InvoiceDate IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT 'Northwind', CAST(substr(OrderDate, 1, 4) AS INTEGER) * 100 + CAST(substr(OrderDate, 6, 2) AS INTEGER),
       COUNT(*), COUNT(DISTINCT CustomerID)
FROM trade_orders WHERE CustomerID IS NOT NULL AND OrderDate IS NOT NULL GROUP BY 1, 2
"""


def _attribute_sales_sql(source_id: int, attribute: str, name: str) -> str:
    return _fact_cte(f"""
SELECT COALESCE(p.{attribute}, 'N/A') AS {name}, CAST(f.date_key // 10000 AS INTEGER) AS year,
       COUNT(*) AS line_count, COALESCE(SUM({_nan_null('f.sales_amount')}), 0.0) AS net_sales
FROM fact f LEFT JOIN ({DIM_PRODUCTS_SQL}) p ON f.product_id = p.product_id
WHERE f.source_system_id = {source_id} AND f.date_key IS NOT NULL
GROUP BY 1, 2
""")


SALES_BY_GENRE_YEAR_SQL = _attribute_sales_sql(1, "genre_name", "genre_name")
SUPPLIER_SALES_YEAR_SQL = _attribute_sales_sql(2, "composer_supplier", "supplier_name")
