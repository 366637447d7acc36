"""Account for every source order line after a load of the mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.keys import prefixed_key
from tidemart.sources.catalog import MEDIA, TRADE, SourceSystem
from tidemart.storage import mart

# What may become of a line, in order of precedence.
OUTCOMES = ("copy", "no_header", "no_product", "replaced", "loaded")


def line_hash(order_id: Column, product_id: Column, line_id: Column) -> Column:
    """A number whose sum tells which lines were added up."""
    return F.xxhash64(order_id, product_id, line_id).cast("decimal(38,0)")


def source_outcomes(lines: DataFrame, headers: DataFrame, source: SourceSystem, line_id: str, order_id: str,
                    product_id: str) -> DataFrame:
    """One row: count and gross amount per outcome, and the sum of the loaded lines' hashes.

    Lines are reduced to one row per line id, then to one per order and product, both with
    partial aggregation, so neither a much copied line nor a popular product fills a task.
    Further copies are what the other outcomes leave of all rows, so no count of them travels
    with the lines.
    """
    amount = F.col("UnitPrice") * F.col("Quantity")
    amount = F.coalesce(F.when(~F.isnan(amount), amount), F.lit(0.0)).cast("decimal(28,10)")
    row = F.struct(F.col(order_id).alias("o"), F.col(product_id).alias("p"), amount.alias("amount"))
    once = lines.groupBy(F.col(line_id).alias("line")).agg(F.max(row).alias("row")).select("line", "row.*")
    known = headers.select(F.col(order_id).alias("o")).where("o IS NOT NULL").distinct().withColumn("known", F.lit(True))
    # A line without an order id matches no header; it takes no part in the join.
    placed = once.where("o IS NOT NULL").join(known, "o", "left").unionByName(
        once.where("o IS NULL").withColumn("known", F.lit(None).cast("boolean")))
    fate = F.when(F.col("known").isNull(), "no_header").when(F.col("p").isNull(), "no_product").otherwise("loaded")
    # Lines that stop early need no grouping by order and product.
    grouped = (placed.withColumn("fate", fate)
               .groupBy("fate", F.when(F.col("fate") == "loaded", F.col("o")).alias("o"),
                        F.when(F.col("fate") == "loaded", F.col("p")).alias("p"))
               .agg(F.count("*").alias("n"), F.sum("amount").alias("total"), F.max("line").alias("line"),
                    F.max_by("amount", "line").alias("last")))
    loaded = F.col("fate") == "loaded"

    def total(value, when=None):
        value = value if when is None else F.when(when, value)
        return F.coalesce(F.sum(value), F.lit(0))

    def outcome(name: str, count: Column, money: Column) -> Column:
        return F.struct(F.lit(name).alias("outcome"), count.cast("long").alias("line_count"),
                        money.cast("double").alias("gross_amount"))

    sums = {
        **{name: (total(F.col("n"), F.col("fate") == name), total(F.col("total"), F.col("fate") == name))
           for name in ("no_header", "no_product")},
        "replaced": (total(F.col("n") - 1, loaded), total(F.col("total") - F.col("last"), loaded)),
        "loaded": (total(F.lit(1), loaded), total(F.col("last"), loaded)),
    }
    hashes = line_hash(prefixed_key(source.prefix, F.col("o")), prefixed_key(source.prefix, F.col("p")), F.col("line"))
    distinct = grouped.agg(total(hashes, loaded).alias("hash"), total(F.col("n")).alias("n"),
                              total(F.col("total")).alias("total"),
                              F.array(*[outcome(name, *found) for name, found in sums.items()]).alias("outcomes"))
    rows = lines.agg(F.count("*").alias("rows"), total(amount).alias("amount"))
    copies = outcome("copy", F.col("rows") - F.col("n"), F.col("amount") - F.col("total"))
    return distinct.crossJoin(rows).select("hash", F.concat(F.array(copies), "outcomes").alias("outcomes"))


def reconcile(spark: SparkSession, tables, mart_root: str) -> DataFrame:
    """What became of every source line: ``source_system_id``, ``outcome``, ``line_count`` and
    ``gross_amount`` (price times quantity, before discount).

    Each line gets the first outcome that applies: ``copy`` (a further row of a line id),
    ``no_header``, ``no_product``, ``replaced`` (the same order and product has a later line)
    or ``loaded``.  Raises an error if the loaded lines are not exactly those that the mart
    holds for the source.
    """
    sources = [(MEDIA, "media_invoice_line", "media_invoice", "InvoiceLineId", "InvoiceId", "TrackId"),
               (TRADE, "trade_order_details", "trade_orders", "LineId", "OrderID", "ProductID")]
    fact = mart.read_table(spark, mart_root, "fact_orders")
    stored = {r.source_system_id: (r.lines, r.hash) for r in fact.groupBy("source_system_id").agg(
        F.count("*").alias("lines"),
        F.sum(line_hash(F.col("source_order_id"), F.col("product_id"), F.col("line_id"))).alias("hash")).collect()}
    rows = []
    for source, lines, headers, *ids in sources:
        found = source_outcomes(tables[lines], tables[headers], source, *ids).first()
        loaded = {o.outcome: o.line_count for o in found.outcomes}["loaded"]
        if stored.get(source.source_id, (0, 0)) != (loaded, found.hash):
            raise ValueError(f"source {source.source_id}: {loaded} lines should be in the mart, which holds "
                             f"{stored.get(source.source_id, (0, 0))[0]}, or others than these")
        rows += [(source.source_id, o.outcome, o.line_count, o.gross_amount) for o in found.outcomes]
    return spark.createDataFrame(rows, "source_system_id int, outcome string, line_count long, gross_amount double")


# Reference SQL (DuckDB), one outcome per line by a chain of conditions.

def _outcomes_sql(source_id: int, lines: str, headers: str, line_id: str, order_id: str, product_id: str) -> str:
    return f"""
SELECT {source_id} AS source_system_id, amount, CASE
         WHEN nth > 1 THEN 'copy'
         WHEN o IS NULL OR o NOT IN (SELECT {order_id} FROM {headers} WHERE {order_id} IS NOT NULL) THEN 'no_header'
         WHEN p IS NULL THEN 'no_product'
         WHEN line < max(line) OVER (PARTITION BY o, p) THEN 'replaced' ELSE 'loaded' END AS outcome
FROM (SELECT {line_id} AS line, {order_id} AS o, {product_id} AS p, UnitPrice * Quantity AS amount,
             row_number() OVER (PARTITION BY {line_id}) AS nth FROM {lines})"""


MART_RECONCILIATION_SQL = f"""
WITH fates AS ({_outcomes_sql(1, "media_invoice_line", "media_invoice", "InvoiceLineId", "InvoiceId", "TrackId")}
  UNION ALL {_outcomes_sql(2, "trade_order_details", "trade_orders", "LineId", "OrderID", "ProductID")})
SELECT CAST(s AS INTEGER) AS source_system_id, o AS outcome, count(fates.outcome) AS line_count,
       coalesce(sum(CASE WHEN NOT isnan(amount) THEN amount END), 0.0) AS gross_amount
FROM (VALUES (1), (2)) AS sources(s)
CROSS JOIN (VALUES ('copy'), ('no_header'), ('no_product'), ('replaced'), ('loaded')) AS outcomes(o)
LEFT JOIN fates ON fates.source_system_id = s AND fates.outcome = o
GROUP BY 1, 2
"""
