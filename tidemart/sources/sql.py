"""Ad-hoc SQL over the source tables of both systems.

A query names tables as the sources do (``media_invoice``, ``trade_orders``, ...), so it can
read one source or join both; Spark SQL plans it like any DataFrame job.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tidemart.functions.text import EDGE_SPACE_PATTERN
from tidemart.sources.catalog import SOURCE_TABLES, read_table


def _place(column: str) -> str:
    return f"coalesce(nullif(upper(regexp_replace({column}, r'{EDGE_SPACE_PATTERN}', '')), ''), 'N/A')"


CUSTOMERS_PER_PLACE = f"""
SELECT country, city, count_if(source = 'media') AS media_customers, count_if(source = 'trade') AS trade_customers
FROM (SELECT {_place("Country")} AS country, {_place("City")} AS city, 'media' AS source FROM media_customer
      UNION ALL
      SELECT {_place("Country")}, {_place("City")}, 'trade' FROM trade_customers)
GROUP BY country, city
"""


def query_sources(spark: SparkSession, folder: str, sql: str = CUSTOMERS_PER_PLACE) -> DataFrame:
    """Run any query text over the source tables of ``folder``.

    The query runs in a session of its own with the settings of ``spark``, so tables that it
    names do not replace the caller's views.  Only tables that the text names are opened; a
    name that is no source table raises an error.  The default text counts each source's
    customers per place.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    for name in SOURCE_TABLES:
        if re.search(rf"\b{name}\b", sql, re.IGNORECASE):
            read_table(session, folder, name).createOrReplaceTempView(name)
    return session.sql(sql)


# Reference SQL (DuckDB) of the default query, counted per source and joined.

def _count_sql(table: str, count: str) -> str:
    country, city = (f"CASE WHEN {c} IS NULL OR regexp_replace({c}, '{EDGE_SPACE_PATTERN}', '', 'g') = '' THEN 'N/A' "
                     f"ELSE upper(regexp_replace({c}, '{EDGE_SPACE_PATTERN}', '', 'g')) END" for c in ("Country", "City"))
    return f"SELECT {country} AS country, {city} AS city, count(*) AS {count} FROM {table} GROUP BY 1, 2"


CUSTOMERS_PER_PLACE_SQL = f"""
SELECT country, city, coalesce(media_customers, 0) AS media_customers, coalesce(trade_customers, 0) AS trade_customers
FROM ({_count_sql("media_customer", "media_customers")})
FULL JOIN ({_count_sql("trade_customers", "trade_customers")}) USING (country, city)
"""
