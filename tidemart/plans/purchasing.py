"""Purchasing: which products to order again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.dates import parse_date
from tidemart.operators.joins import left_join_on_key

NA = "N/A"


def recent_demand(orders: DataFrame, order_details: DataFrame, days: int) -> DataFrame:
    """``ProductID`` and ``units_sold`` over the days that end with the latest order date.

    Repeated orders and lines count once; NULL quantities add nothing.  Only the orders of
    these days meet the order lines.
    """
    dated = orders.where("OrderID IS NOT NULL").select("OrderID", parse_date(
        F.col("OrderDate"), orders.schema["OrderDate"].dataType).alias("day"))
    latest = dated.agg(F.max("day")).first()[0]
    recent = dated.where(F.col("day") > F.date_sub(F.lit(latest), days)).select("OrderID").distinct()
    lines = order_details.where("OrderID IS NOT NULL AND ProductID IS NOT NULL AND Quantity IS NOT NULL")
    return (lines.select("LineId", "OrderID", "ProductID", "Quantity").join(recent, "OrderID")
            .dropDuplicates(["LineId"]).groupBy("ProductID").agg(F.sum("Quantity").alias("units_sold")))


def reorder_plan(products: DataFrame, categories: DataFrame, suppliers: DataFrame, orders: DataFrame,
                 order_details: DataFrame, days: int = 90) -> DataFrame:
    """Every product on sale with its names, stock, recent demand and whether to order it now.

    A product is due when what is in stock and on order is at or below its reorder level.
    NULL stock figures count as 0, missing names as N/A.
    """
    def number(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("long")

    names = categories.select(F.col("CategoryID").alias("_category"), "CategoryName")
    companies = suppliers.select(F.col("SupplierID").alias("_supplier"), F.col("CompanyName"))
    on_sale = products.where("Discontinued = 0").join(names, F.col("CategoryID") == F.col("_category"), "left")
    available = number("UnitsInStock") + number("UnitsOnOrder")
    return (left_join_on_key(on_sale, companies, "SupplierID", "_supplier")
            .join(recent_demand(orders, order_details, days), "ProductID", "left")
            .select(F.col("ProductID").alias("product_id"), F.coalesce("ProductName", F.lit(NA)).alias("product_name"),
                    F.coalesce("CategoryName", F.lit(NA)).alias("category_name"),
                    F.coalesce("CompanyName", F.lit(NA)).alias("supplier_name"), available.alias("units_available"),
                    (available <= number("ReorderLevel")).alias("reorder"), number("units_sold").alias("units_sold")))


# --- reference SQL (DuckDB) ------------------------------------------------------

REORDER_PLAN_SQL = """
WITH dated AS (SELECT DISTINCT OrderID, CAST(substr(trim(OrderDate), 1, 10) AS DATE) AS day FROM trade_orders),
sold AS (
  SELECT ProductID, sum(Quantity) AS units
  FROM (SELECT DISTINCT * FROM trade_order_details) JOIN dated USING (OrderID)
  WHERE day BETWEEN (SELECT max(day) FROM dated) - INTERVAL 89 DAY AND (SELECT max(day) FROM dated)
  GROUP BY ProductID)
SELECT p.ProductID AS product_id, coalesce(p.ProductName, 'N/A') AS product_name,
       coalesce((SELECT CategoryName FROM trade_categories c WHERE c.CategoryID = p.CategoryID), 'N/A') AS category_name,
       coalesce((SELECT CompanyName FROM trade_suppliers s WHERE s.SupplierID = p.SupplierID), 'N/A') AS supplier_name,
       coalesce(UnitsInStock, 0) + coalesce(UnitsOnOrder, 0) AS units_available,
       coalesce(UnitsInStock, 0) + coalesce(UnitsOnOrder, 0) <= coalesce(ReorderLevel, 0) AS reorder,
       CAST(coalesce((SELECT units FROM sold WHERE sold.ProductID = p.ProductID), 0) AS BIGINT) AS units_sold
FROM trade_products p WHERE Discontinued = 0
"""
