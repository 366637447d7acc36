"""Data checks on the raw extracts and the fact: orphans, dangling
references, repeated ids, key collisions and date parsing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.dates import parse_date, year_of_text
from tidemart.functions.keys import date_key, hash_key, prefixed_key
from tidemart.functions.text import SPACE_CLASS, join_names, split_first_space
from tidemart.operators.joins import anti_join_on_key
from tidemart.operators.quality import apply_rules
from tidemart.operators.spread import spread
from tidemart.plans.rulesets import RULES
from tidemart.plans.star import CALENDAR_END, CALENDAR_START, FACT_ORDERS_SQL
from tidemart.sources.catalog import MEDIA, TRADE


def order_years(invoice: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders per source and order year over distinct header ids."""
    media = invoice.select("InvoiceId", "InvoiceDate").dropDuplicates(["InvoiceId"]).select(
        F.lit(MEDIA.name).alias("source_system"),
        F.year("InvoiceDate").cast("int").alias("order_year"))
    trade = orders.select("OrderID", "OrderDate").dropDuplicates(["OrderID"]).select(
        F.lit(TRADE.name).alias("source_system"),
        year_of_text(F.col("OrderDate")).alias("order_year"))
    return (media.unionByName(trade).groupBy("source_system", "order_year")
            .agg(F.count(F.lit(1)).alias("order_count")))


def split_contact_name(customers: DataFrame) -> DataFrame:
    """Trade contact names (after ``fill_unknown``) cut at the first space."""
    cleaned = apply_rules(customers.select("CustomerID", "ContactName"),
                          RULES["trade_customers"], checks_column=None)
    first, last = split_first_space(F.col("ContactName"))
    return cleaned.select("CustomerID", first.alias("first_name"), last.alias("last_name"))


def join_contact_name(customer: DataFrame) -> DataFrame:
    """Media first and last names joined by one space, NULL parts skipped."""
    return customer.select("CustomerId",
                           join_names(F.col("FirstName"), F.col("LastName")).alias("contact_name"))


def order_date_keys(invoice: DataFrame, orders: DataFrame) -> DataFrame:
    """Every distinct order header's date, date key and calendar membership."""
    media = invoice.select("InvoiceId", "InvoiceDate").dropDuplicates(["InvoiceId"]).select(
        prefixed_key(MEDIA.prefix, F.col("InvoiceId")).alias("source_order_id"),
        parse_date(F.col("InvoiceDate"), invoice.schema["InvoiceDate"].dataType).alias("order_date"))
    trade = orders.select("OrderID", "OrderDate").dropDuplicates(["OrderID"]).select(
        prefixed_key(TRADE.prefix, F.col("OrderID")).alias("source_order_id"),
        parse_date(F.col("OrderDate"), orders.schema["OrderDate"].dataType).alias("order_date"))
    both = media.unionByName(trade)
    in_calendar = F.coalesce(F.col("order_date").between(F.lit(CALENDAR_START), F.lit(CALENDAR_END)),
                             F.lit(False))
    return both.select("source_order_id", "order_date",
                       date_key(F.col("order_date")).alias("date_key"),
                       in_calendar.alias("in_calendar"))


def sales_key_hash(fact: DataFrame, tasks: int | None = None) -> DataFrame:
    """The hash key of each distinct fact grain and how many grains share it.

    Rows are hash-partitioned by the key once; the distinct step and the
    per-key window both reuse that partitioning, so there is a single shuffle.  It deals
    them to ``tasks``, by default as many as the rows of the fact need.
    """
    grains = fact.select("source_system_id", "source_order_id", "product_id")
    keyed = grains.withColumn("sales_key", hash_key(F.col("source_system_id"),
                                                    F.col("source_order_id"),
                                                    F.col("product_id")))
    distinct = spread(keyed, "sales_key", tasks).dropDuplicates(
        ["sales_key", "source_system_id", "source_order_id", "product_id"])
    return distinct.withColumn(
        "grains_sharing_key", F.count(F.lit(1)).over(Window.partitionBy("sales_key")))


def orphan_lines(invoice: DataFrame, invoice_line: DataFrame, orders: DataFrame,
                 order_details: DataFrame) -> DataFrame:
    """Distinct lines whose order id is NULL or matches no header of its source."""
    media = (anti_join_on_key(
                 invoice_line.select("InvoiceLineId", "InvoiceId").dropDuplicates(["InvoiceLineId"]),
                 invoice.select("InvoiceId").distinct(), "InvoiceId")
             .select(F.lit(MEDIA.source_id).alias("source_system_id"),
                     F.col("InvoiceLineId").alias("line_id"), F.col("InvoiceId").alias("order_id")))
    trade = (anti_join_on_key(
                 order_details.select("LineId", "OrderID").dropDuplicates(["LineId"]),
                 orders.select("OrderID").distinct(), "OrderID")
             .select(F.lit(TRADE.source_id).alias("source_system_id"),
                     F.col("LineId").alias("line_id"), F.col("OrderID").alias("order_id")))
    return media.unionByName(trade)


def fact_collapse_report(fact: DataFrame) -> DataFrame:
    """Per source: fact rows, rows with a NULL key field, distinct keys and the
    rows a keyed merge would collapse."""
    null_key = F.col("source_order_id").isNull() | F.col("product_id").isNull()
    return (fact.groupBy("source_system_id")
            .agg(F.count(F.lit(1)).alias("fact_rows"),
                 F.count_if(null_key).alias("null_key_rows"),
                 F.count_distinct("source_order_id", "product_id").alias("distinct_keys"))
            .withColumn("collapsed_rows",
                        F.col("fact_rows") - F.col("null_key_rows") - F.col("distinct_keys")))


# References between source tables: (referencing table, column, target table, target column).
REFERENCES = (
    ("media_customer", "SupportRepId", "media_employee", "EmployeeId"),
    ("media_employee", "ReportsTo", "media_employee", "EmployeeId"),
    ("media_track", "GenreId", "media_genre", "GenreId"),
    ("media_invoice", "CustomerId", "media_customer", "CustomerId"),
    ("media_invoice_line", "InvoiceId", "media_invoice", "InvoiceId"),
    ("media_invoice_line", "TrackId", "media_track", "TrackId"),
    ("trade_employees", "ReportsTo", "trade_employees", "EmployeeID"),
    ("trade_products", "SupplierID", "trade_suppliers", "SupplierID"),
    ("trade_orders", "CustomerID", "trade_customers", "CustomerID"),
    ("trade_orders", "EmployeeID", "trade_employees", "EmployeeID"),
    ("trade_order_details", "OrderID", "trade_orders", "OrderID"),
    ("trade_order_details", "ProductID", "trade_products", "ProductID"),
)


def dangling_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per reference: non-NULL rows, those pointing to no row, and NULL rows.

    The referencing column is first counted per distinct value (partial
    aggregation collapses hot keys), so the join to the target ids meets one
    row per value rather than every referencing row.
    """
    frames = []
    for table, col, target, target_col in REFERENCES:
        values = (tables[table].groupBy(F.col(col).alias("_v"))
                  .agg(F.count(F.lit(1)).alias("_n")))
        ids = tables[target].select(F.col(target_col).alias("_id")).distinct()
        matched = values.join(ids, values["_v"] == ids["_id"], "left")
        frames.append(matched.agg(
            F.lit(f"{table}.{col}").alias("reference"),
            F.coalesce(F.sum(F.when(F.col("_v").isNotNull(), F.col("_n"))), F.lit(0))
            .cast("long").alias("non_null_rows"),
            F.coalesce(F.sum(F.when(F.col("_v").isNotNull() & F.col("_id").isNull(), F.col("_n"))),
                       F.lit(0)).cast("long").alias("dangling_rows"),
            F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0))
            .cast("long").alias("null_rows")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def repeated_ids(df: DataFrame, table_name: str) -> DataFrame:
    """Ids on two or more rows, with copies and distinct full rows among them.

    Identical rows are first collapsed by a group-by over all columns (NULL and
    NaN compare equal there), then counted per id.  One shuffle by id, over as many
    tasks as the rows need, serves both steps.
    """
    first = df.columns[0]
    rows = spread(df, first).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (rows.groupBy(F.col(first).alias("id"))
            .agg(F.sum("_n").cast("long").alias("copies"),
                 F.count(F.lit(1)).alias("distinct_rows"))
            .filter(F.col("copies") >= 2)
            .select(F.lit(table_name).alias("table_name"),
                    F.col("id").cast("long").alias("id"), "copies", "distinct_rows"))


# --- reference SQL (DuckDB) ------------------------------------------------------

ORDER_YEARS_SQL = """
SELECT 'Chinook' AS source_system, CAST(year(InvoiceDate) AS INTEGER) AS order_year,
       COUNT(*) AS order_count
FROM (SELECT DISTINCT InvoiceId, InvoiceDate FROM media_invoice) GROUP BY 1, 2
UNION ALL
SELECT 'Northwind', TRY_CAST(substr(OrderDate, 1, 4) AS INTEGER), COUNT(*)
FROM (SELECT DISTINCT OrderID, OrderDate FROM trade_orders) GROUP BY 1, 2
"""

SPLIT_CONTACT_NAME_SQL = f"""
SELECT CustomerID,
       CASE WHEN strpos(cn, ' ') > 0 THEN substr(cn, 1, strpos(cn, ' ') - 1) ELSE cn END AS first_name,
       CASE WHEN strpos(cn, ' ') > 0 THEN substr(cn, strpos(cn, ' ') + 1) ELSE 'UNKNOWN' END AS last_name
FROM (SELECT CustomerID,
             CASE WHEN ContactName IS NULL OR regexp_full_match(ContactName, '{SPACE_CLASS}*')
                  THEN 'UNKNOWN' ELSE ContactName END AS cn
      FROM trade_customers)
"""

JOIN_CONTACT_NAME_SQL = """
SELECT CustomerId, trim(concat_ws(' ', FirstName, LastName), ' ') AS contact_name FROM media_customer
"""

ORDER_DATE_KEYS_SQL = """
SELECT source_order_id, order_date, CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS date_key,
       COALESCE(order_date BETWEEN DATE '2000-01-01' AND DATE '2030-12-31', false) AS in_calendar
FROM (SELECT DISTINCT 'CH_' || CAST(InvoiceId AS VARCHAR) AS source_order_id,
                      CAST(InvoiceDate AS DATE) AS order_date FROM media_invoice
      UNION ALL
      SELECT DISTINCT 'NW_' || CAST(OrderID AS VARCHAR), CAST(substr(trim(OrderDate), 1, 10) AS DATE)
      FROM trade_orders)
"""

SALES_KEY_HASH_SQL = f"""
WITH grains AS (SELECT DISTINCT source_system_id, source_order_id, product_id, sales_key
                FROM ({FACT_ORDERS_SQL}))
SELECT source_system_id, source_order_id, product_id, sales_key,
       COUNT(*) OVER (PARTITION BY sales_key) AS grains_sharing_key
FROM grains
"""

ORPHAN_LINES_SQL = """
SELECT 1 AS source_system_id, InvoiceLineId AS line_id, InvoiceId AS order_id
FROM (SELECT DISTINCT InvoiceLineId, InvoiceId FROM media_invoice_line) l
WHERE InvoiceId IS NULL OR InvoiceId NOT IN (SELECT InvoiceId FROM media_invoice)
UNION ALL
SELECT 2, LineId, OrderID
FROM (SELECT DISTINCT LineId, OrderID FROM trade_order_details) l
WHERE OrderID IS NULL OR OrderID NOT IN (SELECT OrderID FROM trade_orders)
"""

FACT_COLLAPSE_REPORT_SQL = f"""
SELECT source_system_id, COUNT(*) AS fact_rows,
       COUNT(*) FILTER (WHERE source_order_id IS NULL OR product_id IS NULL) AS null_key_rows,
       COUNT(DISTINCT (source_order_id, product_id))
         FILTER (WHERE source_order_id IS NOT NULL AND product_id IS NOT NULL) AS distinct_keys,
       COUNT(*) - COUNT(*) FILTER (WHERE source_order_id IS NULL OR product_id IS NULL)
         - COUNT(DISTINCT (source_order_id, product_id))
             FILTER (WHERE source_order_id IS NOT NULL AND product_id IS NOT NULL) AS collapsed_rows
FROM ({FACT_ORDERS_SQL}) GROUP BY 1
"""


def _reference_sql(table: str, col: str, target: str, target_col: str) -> str:
    return f"""
SELECT '{table}.{col}' AS reference, COUNT(r.v) AS non_null_rows,
       COUNT(r.v) FILTER (WHERE r.v NOT IN (SELECT {target_col} FROM {target}
                                            WHERE {target_col} IS NOT NULL)) AS dangling_rows,
       COUNT(*) FILTER (WHERE r.v IS NULL) AS null_rows
FROM (SELECT {col} AS v FROM {table}) r"""


DANGLING_REFERENCES_SQL = "\nUNION ALL".join(_reference_sql(*ref) for ref in REFERENCES)

REPEATED_IDS_SQL = "\nUNION ALL".join(f"""
SELECT '{table}' AS table_name, CAST({first} AS BIGINT) AS id, SUM(n) AS copies,
       COUNT(*) AS distinct_rows
FROM (SELECT *, COUNT(*) AS n FROM {table} GROUP BY ALL) GROUP BY {first} HAVING SUM(n) >= 2"""
    for table, first in (("media_invoice", "InvoiceId"), ("media_invoice_line", "InvoiceLineId"),
                         ("trade_orders", "OrderID"), ("trade_order_details", "LineId")))
