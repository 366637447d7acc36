"""Quality runs over the source tables: cleaned tables, audit logs and the
summaries behind the quality dashboard.

All summaries come from ``outcome_counts``: one aggregation per table over the
compiled rule expressions, so counting outcomes never materialises the
rows x rules event log.  The event log itself is produced only where it is
the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.operators.quality import (TableRules, apply_rules, audit_events, cell_statuses,
                                        cleaning_counts, outcome_counts, split_rejected)
from tidemart.functions.text import SPACE_CLASS
from tidemart.plans.rulesets import DISCOUNT_FILL, EMAIL_RULES, PRICE_FALLBACK, RULES


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def clean_table(df: DataFrame, table_name: str) -> DataFrame:
    """A source table after its rules, with ``failed_checks`` per row."""
    return apply_rules(df, RULES[table_name])


def all_events(tables: Mapping[str, DataFrame], rules: Mapping[str, TableRules] = RULES,
               only_failed: bool = False) -> DataFrame:
    """The audit log of every table: one event per row and bound rule."""
    return _union(audit_events(tables[name], rules[name], only_failed=only_failed)
                  for name in rules if name in tables)


def all_outcomes(tables: Mapping[str, DataFrame],
                 rules: Mapping[str, TableRules] = RULES) -> DataFrame:
    """Outcome counts of every table, per (table, column, step, status)."""
    return _union(outcome_counts(tables[name], rules[name]) for name in rules if name in tables)


def check_totals(outcomes: DataFrame) -> DataFrame:
    """All rule checks of a run and how many passed, failed, were skipped or filled."""
    def count_of(status):
        return F.coalesce(F.sum(F.when(F.col("status") == status, F.col("events"))),
                          F.lit(0)).cast("long")
    return outcomes.agg(
        F.coalesce(F.sum("events"), F.lit(0)).cast("long").alias("total"),
        count_of("passed").alias("passed"), count_of("failed").alias("failed"),
        count_of("skipped").alias("skipped"), count_of("success").alias("success"))


def quality_report(outcomes: DataFrame) -> DataFrame:
    """Per table: total outcomes and how many passed, failed, skipped or filled."""
    def count_of(status):
        return F.coalesce(F.sum(F.when(F.col("status") == status, F.col("events"))),
                          F.lit(0)).cast("long")
    return outcomes.groupBy("table_name").agg(
        F.sum("events").cast("long").alias("total"),
        count_of("passed").alias("passed"), count_of("failed").alias("failed"),
        count_of("skipped").alias("skipped"), count_of("success").alias("success"))


def status_counts(outcomes: DataFrame) -> DataFrame:
    """Events per status that occurs: the table behind the status bar chart."""
    return (outcomes.groupBy("status").agg(F.sum("events").cast("long").alias("event_count"))
            .filter(F.col("event_count") > 0))


def failure_matrix(outcomes: DataFrame) -> DataFrame:
    """Failures per (table, rule): the table behind the failure heatmap."""
    return (outcomes.filter(F.col("status") == "failed")
            .groupBy("table_name", "rule_name")
            .agg(F.sum("events").cast("long").alias("failures")))


def failures_by_column(outcomes: DataFrame) -> DataFrame:
    """Share of rows whose chain failed, per checked column.

    A chain stops at its first failure, so each row fails at most one rule
    per column and the failed events of a column count its failed rows; the
    events of a column's first step count the table's rows.
    """
    return (outcomes.groupBy("table_name", "col")
            .agg(F.sum(F.when(F.col("step") == 1, F.col("events"))).cast("long")
                 .alias("rows_checked"),
                 F.coalesce(F.sum(F.when(F.col("status") == "failed", F.col("events"))),
                            F.lit(0)).cast("long").alias("failed_rows"))
            .withColumn("failed_pct",
                        F.when(F.col("rows_checked") > 0,
                               100.0 * F.col("failed_rows") / F.col("rows_checked"))))


def failure_log(tables: Mapping[str, DataFrame], names: Iterable[str]) -> DataFrame:
    """Failed validators only, one row per failing cell."""
    return _union(
        audit_events(tables[n], RULES[n], only_failed=True)
        .filter(F.col("role_type") == "validator")
        .select("table_name", F.col("row_key").cast("long").alias("row_key"), "col",
                "rule_name", "value")
        for n in names)


def clean_catalogs(tables: Mapping[str, DataFrame], names: Iterable[str]) -> DataFrame:
    """Failed checks per row of the catalog tables, keyed by their first column."""
    def one(name):
        cleaned = apply_rules(tables[name], RULES[name])
        first = tables[name].columns[0]
        return cleaned.select(F.lit(name).alias("table_name"),
                              F.col(first).cast("long").alias("row_id"), "failed_checks")
    return _union(one(n) for n in names)


def fill_zero_discount(order_details: DataFrame) -> DataFrame:
    """Missing discounts become 0.0; every other value is kept."""
    return apply_rules(order_details, DISCOUNT_FILL, checks_column=None)


def rule_fallback_price(order_details: DataFrame) -> DataFrame:
    """Prices checked, then recovered to 0.0 after a failure."""
    out = cell_statuses(order_details.select("LineId", "UnitPrice"), PRICE_FALLBACK)
    return out.select("LineId", "UnitPrice",
                      F.when(F.col("UnitPrice_status") == "recovered", "recovered")
                      .otherwise("valid").alias("price_status"))


def custom_rule_email(customer: DataFrame) -> DataFrame:
    """E-mails through not_null and the shape validator, with the cell status."""
    out = cell_statuses(customer.select("CustomerId", "Email"), EMAIL_RULES)
    return out.select("CustomerId", "Email",
                      F.when(F.col("Email_status") == "valid", "valid")
                      .otherwise("dirty").alias("email_status"))


def split_accepted_rejected(df: DataFrame, table_name: str) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) rows of a table under its rules."""
    return split_rejected(df, RULES[table_name])


def table_cleaning_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, failed cells and filled cells of one table."""
    return cleaning_counts(df, RULES[table_name])



# --- reference SQL (DuckDB) ------------------------------------------------------
# Each configured rule written out by hand: the status it logs per row.

def _blank(c: str) -> str:
    return f"({c} IS NULL OR regexp_full_match({c}, '{SPACE_CLASS}*'))"


def _nan(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))"


def _check(missing: str) -> str:
    return f"CASE WHEN {missing} THEN 'failed' ELSE 'passed' END"


def _then_non_negative(missing: str, c: str) -> str:
    return f"CASE WHEN {missing} THEN 'skipped' WHEN {c} < 0 THEN 'failed' ELSE 'passed' END"


def _fill(missing: str) -> str:
    return f"CASE WHEN {missing} THEN 'success' ELSE 'passed' END"


_NON_NEG = "CASE WHEN {c} < 0 THEN 'failed' ELSE 'passed' END"

# (table, column, step, rule, status expression)
_BINDINGS = (
    ("media_customer", "CustomerId", 1, "not_null", _check("CustomerId IS NULL")),
    ("media_customer", "FirstName", 1, "not_null", _check(_blank("FirstName"))),
    ("media_customer", "LastName", 1, "not_null", _check(_blank("LastName"))),
    ("media_customer", "Company", 1, "fill_unknown", _fill(_blank("Company"))),
    ("media_employee", "EmployeeId", 1, "not_null", _check("EmployeeId IS NULL")),
    ("media_employee", "FirstName", 1, "not_null", _check(_blank("FirstName"))),
    ("media_employee", "LastName", 1, "not_null", _check(_blank("LastName"))),
    ("media_employee", "Title", 1, "fill_unknown", _fill(_blank("Title"))),
    ("media_genre", "GenreId", 1, "not_null", _check("GenreId IS NULL")),
    ("media_genre", "Name", 1, "not_null", _check(_blank("Name"))),
    ("media_track", "TrackId", 1, "not_null", _check("TrackId IS NULL")),
    ("media_track", "Name", 1, "not_null", _check(_blank("Name"))),
    ("media_track", "Milliseconds", 1, "non_negative", _NON_NEG.format(c="Milliseconds")),
    ("media_invoice", "InvoiceId", 1, "not_null", _check("InvoiceId IS NULL")),
    ("media_invoice", "CustomerId", 1, "not_null", _check("CustomerId IS NULL")),
    ("media_invoice", "Total", 1, "not_null", _check(_nan("Total"))),
    ("media_invoice", "Total", 2, "non_negative", _then_non_negative(_nan("Total"), "Total")),
    ("media_invoice_line", "InvoiceLineId", 1, "not_null", _check("InvoiceLineId IS NULL")),
    ("media_invoice_line", "InvoiceId", 1, "not_null", _check("InvoiceId IS NULL")),
    ("media_invoice_line", "TrackId", 1, "not_null", _check("TrackId IS NULL")),
    ("media_invoice_line", "UnitPrice", 1, "not_null", _check(_nan("UnitPrice"))),
    ("media_invoice_line", "UnitPrice", 2, "non_negative",
     _then_non_negative(_nan("UnitPrice"), "UnitPrice")),
    ("trade_customers", "CustomerID", 1, "not_null", _check(_blank("CustomerID"))),
    ("trade_customers", "CompanyName", 1, "not_null", _check(_blank("CompanyName"))),
    ("trade_customers", "ContactName", 1, "fill_unknown", _fill(_blank("ContactName"))),
    ("trade_employees", "EmployeeID", 1, "not_null", _check("EmployeeID IS NULL")),
    ("trade_employees", "LastName", 1, "not_null", _check(_blank("LastName"))),
    ("trade_employees", "FirstName", 1, "not_null", _check(_blank("FirstName"))),
    ("trade_orders", "OrderID", 1, "not_null", _check("OrderID IS NULL")),
    ("trade_orders", "CustomerID", 1, "not_null", _check(_blank("CustomerID"))),
    ("trade_orders", "EmployeeID", 1, "not_null", _check("EmployeeID IS NULL")),
    ("trade_order_details", "OrderID", 1, "not_null", _check("OrderID IS NULL")),
    ("trade_order_details", "ProductID", 1, "not_null", _check("ProductID IS NULL")),
    ("trade_order_details", "UnitPrice", 1, "not_null", _check(_nan("UnitPrice"))),
    ("trade_order_details", "UnitPrice", 2, "non_negative",
     _then_non_negative(_nan("UnitPrice"), "UnitPrice")),
    ("trade_order_details", "Quantity", 1, "not_null", _check("Quantity IS NULL")),
    ("trade_order_details", "Quantity", 2, "non_negative",
     _then_non_negative("Quantity IS NULL", "Quantity")),
    ("trade_products", "ProductID", 1, "not_null", _check("ProductID IS NULL")),
    ("trade_products", "ProductName", 1, "not_null", _check(_blank("ProductName"))),
    ("trade_products", "UnitPrice", 1, "non_negative", _NON_NEG.format(c="UnitPrice")),
    ("trade_suppliers", "SupplierID", 1, "not_null", _check("SupplierID IS NULL")),
    ("trade_suppliers", "CompanyName", 1, "not_null", _check(_blank("CompanyName"))),
)

# First column (the row's id) and floating columns of each source table.
_ROW_KEYS = {
    "media_customer": "CustomerId", "media_employee": "EmployeeId", "media_genre": "GenreId",
    "media_track": "TrackId", "media_invoice": "InvoiceId", "media_invoice_line": "InvoiceLineId",
    "trade_customers": "CustomerID", "trade_employees": "EmployeeID", "trade_orders": "OrderID",
    "trade_order_details": "LineId", "trade_products": "ProductID", "trade_suppliers": "SupplierID",
}
_DOUBLE_COLUMNS = {("media_invoice", "Total"), ("media_invoice_line", "UnitPrice"),
                   ("trade_order_details", "UnitPrice"), ("trade_products", "UnitPrice")}


def _cell_text(table: str, c: str) -> str:
    if (table, c) in _DOUBLE_COLUMNS:
        return f"CASE WHEN isnan({c}) THEN 'NaN' ELSE CAST({c} AS VARCHAR) END"
    return f"CAST({c} AS VARCHAR)"


def _logged(table: str, c: str, rule: str, status: str) -> str:
    text = _cell_text(table, c)
    return f"CASE WHEN ({status}) = 'success' THEN 'UNKNOWN' ELSE {text} END" if rule == "fill_unknown" else text


# With the configured rules no value changes before a later rule of its chain
# runs, so events log the original cell unless they fill it.
AUDIT_EVENTS_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({_ROW_KEYS[t]} AS VARCHAR) AS row_key, '{c}' AS col, {step} AS step, "
    f"'{'transformer' if r == 'fill_unknown' else 'validator'}' AS role_type, "
    f"'{r}' AS rule_name, {status} AS status, {_logged(t, c, r, status)} AS value, "
    f"'{'chinook' if t.startswith('media_') else 'northwind'}' AS db_name, "
    f"'{t}' AS table_name FROM {t}"
    for t, c, step, r, status in _BINDINGS)

RULE_OUTCOMES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS col, {step} AS step, '{r}' AS rule_name, "
    f"{status} AS status FROM {t}"
    for t, c, step, r, status in _BINDINGS)


def _over_outcomes(body: str) -> str:
    return f"WITH outcomes AS ({RULE_OUTCOMES_SQL})\n{body}"


def _counts() -> str:
    return ", ".join(f"COUNT(*) FILTER (WHERE status = '{s}') AS {s}"
                     for s in ("passed", "failed", "skipped", "success"))


CHECK_TOTALS_SQL = _over_outcomes(f"SELECT COUNT(*) AS total, {_counts()} FROM outcomes")

QUALITY_REPORT_RUN_SQL = _over_outcomes(
    f"SELECT table_name, COUNT(*) AS total, {_counts()} FROM outcomes GROUP BY table_name")

STATUS_COUNTS_SQL = _over_outcomes(
    "SELECT status, COUNT(*) AS event_count FROM outcomes GROUP BY status")

FAILURE_MATRIX_SQL = _over_outcomes(
    "SELECT table_name, rule_name, COUNT(*) AS failures FROM outcomes "
    "WHERE status = 'failed' GROUP BY 1, 2")

FAILURES_BY_COLUMN_SQL = _over_outcomes("""
SELECT table_name, col, COUNT(*) FILTER (WHERE step = 1) AS rows_checked,
       COUNT(*) FILTER (WHERE status = 'failed') AS failed_rows,
       100.0 * COUNT(*) FILTER (WHERE status = 'failed') / COUNT(*) FILTER (WHERE step = 1)
         AS failed_pct
FROM outcomes GROUP BY 1, 2""")

CLEAN_ALL_SOURCES_SQL = _over_outcomes("""
SELECT table_name, COUNT(*) FILTER (WHERE step = 1) / COUNT(DISTINCT col) AS rows_written,
       COUNT(*) FILTER (WHERE status = 'failed') AS failed_cells,
       COUNT(*) FILTER (WHERE status = 'success') AS filled_cells
FROM outcomes GROUP BY 1""")

STREAM_QUALITY_MONITOR_SQL = _over_outcomes("""
SELECT table_name, col, rule_name, COUNT(*) AS failures FROM outcomes
WHERE status = 'failed' AND table_name IN ('media_invoice_line', 'trade_order_details')
GROUP BY 1, 2, 3""")


def _failed(check: str, label: str) -> str:
    return f"CASE WHEN {check} THEN '{label}' END"


def _checks_list(*items: str) -> str:
    return f"list_filter([{', '.join(items)}]::VARCHAR[], lambda x: x IS NOT NULL)"


_NN_P = "CASE WHEN {m} THEN '{c}:not_null' WHEN {c} < 0 THEN '{c}:non_negative' END"

CLEAN_MEDIA_CUSTOMER_SQL = f"""
SELECT CustomerId, FirstName, LastName,
       CASE WHEN {_blank('Company')} THEN 'UNKNOWN' ELSE Company END AS Company,
       Address, City, State, Country, PostalCode, Phone, Fax, Email, SupportRepId,
       {_checks_list(_failed('CustomerId IS NULL', 'CustomerId:not_null'),
                     _failed(_blank('FirstName'), 'FirstName:not_null'),
                     _failed(_blank('LastName'), 'LastName:not_null'))} AS failed_checks
FROM media_customer
"""

CLEAN_MEDIA_EMPLOYEE_SQL = f"""
SELECT EmployeeId, LastName, FirstName,
       CASE WHEN {_blank('Title')} THEN 'UNKNOWN' ELSE Title END AS Title,
       ReportsTo, BirthDate, HireDate, Address, City, State, Country, PostalCode, Phone, Fax, Email,
       {_checks_list(_failed('EmployeeId IS NULL', 'EmployeeId:not_null'),
                     _failed(_blank('LastName'), 'LastName:not_null'),
                     _failed(_blank('FirstName'), 'FirstName:not_null'))} AS failed_checks
FROM media_employee
"""

CLEAN_TRADE_CUSTOMERS_SQL = f"""
SELECT CustomerID, CompanyName,
       CASE WHEN {_blank('ContactName')} THEN 'UNKNOWN' ELSE ContactName END AS ContactName,
       ContactTitle, Address, City, Region, PostalCode, Country, Phone, Fax,
       {_checks_list(_failed(_blank('CustomerID'), 'CustomerID:not_null'),
                     _failed(_blank('CompanyName'), 'CompanyName:not_null'))} AS failed_checks
FROM trade_customers
"""

CLEAN_MEDIA_INVOICE_SQL = f"""
SELECT *, {_checks_list(_failed('InvoiceId IS NULL', 'InvoiceId:not_null'),
                        _failed('CustomerId IS NULL', 'CustomerId:not_null'),
                        _NN_P.format(m=_nan('Total'), c='Total'))} AS failed_checks
FROM media_invoice
"""

CLEAN_MEDIA_INVOICE_LINE_SQL = f"""
SELECT *, {_checks_list(_failed('InvoiceLineId IS NULL', 'InvoiceLineId:not_null'),
                        _failed('InvoiceId IS NULL', 'InvoiceId:not_null'),
                        _failed('TrackId IS NULL', 'TrackId:not_null'),
                        _NN_P.format(m=_nan('UnitPrice'), c='UnitPrice'))} AS failed_checks
FROM media_invoice_line
"""

CLEAN_TRADE_ORDER_DETAILS_SQL = f"""
SELECT *, {_checks_list(_failed('OrderID IS NULL', 'OrderID:not_null'),
                        _failed('ProductID IS NULL', 'ProductID:not_null'),
                        _NN_P.format(m=_nan('UnitPrice'), c='UnitPrice'),
                        _NN_P.format(m='Quantity IS NULL', c='Quantity'))} AS failed_checks
FROM trade_order_details
"""

REJECTED_ROWS_SQL = f"SELECT * FROM ({CLEAN_TRADE_ORDER_DETAILS_SQL}) WHERE len(failed_checks) > 0"

CLEAN_CATALOGS_SQL = f"""
SELECT 'media_track' AS table_name, CAST(TrackId AS BIGINT) AS row_id,
       {_checks_list(_failed('TrackId IS NULL', 'TrackId:not_null'),
                     _failed(_blank('Name'), 'Name:not_null'),
                     _failed('Milliseconds < 0', 'Milliseconds:non_negative'))} AS failed_checks
FROM media_track
UNION ALL
SELECT 'trade_products', CAST(ProductID AS BIGINT),
       {_checks_list(_failed('ProductID IS NULL', 'ProductID:not_null'),
                     _failed(_blank('ProductName'), 'ProductName:not_null'),
                     _failed('UnitPrice < 0', 'UnitPrice:non_negative'))}
FROM trade_products
UNION ALL
SELECT 'trade_suppliers', CAST(SupplierID AS BIGINT),
       {_checks_list(_failed('SupplierID IS NULL', 'SupplierID:not_null'),
                     _failed(_blank('CompanyName'), 'CompanyName:not_null'))}
FROM trade_suppliers
UNION ALL
SELECT 'media_genre', CAST(GenreId AS BIGINT),
       {_checks_list(_failed('GenreId IS NULL', 'GenreId:not_null'),
                     _failed(_blank('Name'), 'Name:not_null'))}
FROM media_genre
"""

FILL_ZERO_DISCOUNT_SQL = f"""
SELECT LineId, OrderID, ProductID, UnitPrice, Quantity,
       CASE WHEN {_nan('Discount')} THEN 0.0 ELSE Discount END AS Discount
FROM trade_order_details
"""

RULE_FALLBACK_PRICE_SQL = f"""
SELECT LineId,
       CASE WHEN {_nan('UnitPrice')} OR UnitPrice < 0 THEN 0.0 ELSE UnitPrice END AS UnitPrice,
       CASE WHEN {_nan('UnitPrice')} OR UnitPrice < 0 THEN 'recovered' ELSE 'valid' END
         AS price_status
FROM trade_order_details
"""

_TRIMMED = f"regexp_replace(Email, '^{SPACE_CLASS}+|{SPACE_CLASS}+$', '', 'g')"
_SHAPED = f"regexp_full_match({_TRIMMED}, '[^@]+@[^@]*[.][^@]*')"

CUSTOM_RULE_EMAIL_SQL = f"""
SELECT CustomerId,
       CASE WHEN NOT {_blank('Email')} AND {_SHAPED} THEN lower({_TRIMMED}) ELSE Email END AS Email,
       CASE WHEN NOT {_blank('Email')} AND {_SHAPED} THEN 'valid' ELSE 'dirty' END AS email_status
FROM media_customer
"""


def _as_text(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN 'NaN' ELSE CAST({c} AS VARCHAR) END"


FAILURE_LOG_SQL = f"""
SELECT 'media_invoice_line' AS table_name, InvoiceLineId AS row_key, e.c AS col,
       e.r AS rule_name, e.v AS value
FROM (SELECT InvoiceLineId,
             unnest([{{'c': 'InvoiceLineId', 'r': 'not_null', 'f': InvoiceLineId IS NULL,
                       'v': CAST(InvoiceLineId AS VARCHAR)}},
                     {{'c': 'InvoiceId', 'r': 'not_null', 'f': InvoiceId IS NULL,
                       'v': CAST(InvoiceId AS VARCHAR)}},
                     {{'c': 'TrackId', 'r': 'not_null', 'f': TrackId IS NULL,
                       'v': CAST(TrackId AS VARCHAR)}},
                     {{'c': 'UnitPrice', 'r': 'not_null', 'f': {_nan('UnitPrice')},
                       'v': {_as_text('UnitPrice')}}},
                     {{'c': 'UnitPrice', 'r': 'non_negative',
                       'f': NOT {_nan('UnitPrice')} AND UnitPrice < 0,
                       'v': {_as_text('UnitPrice')}}}]) AS e
      FROM media_invoice_line)
WHERE e.f
UNION ALL
SELECT 'trade_order_details', LineId, e.c, e.r, e.v
FROM (SELECT LineId,
             unnest([{{'c': 'OrderID', 'r': 'not_null', 'f': OrderID IS NULL,
                       'v': CAST(OrderID AS VARCHAR)}},
                     {{'c': 'ProductID', 'r': 'not_null', 'f': ProductID IS NULL,
                       'v': CAST(ProductID AS VARCHAR)}},
                     {{'c': 'UnitPrice', 'r': 'not_null', 'f': {_nan('UnitPrice')},
                       'v': {_as_text('UnitPrice')}}},
                     {{'c': 'UnitPrice', 'r': 'non_negative',
                       'f': NOT {_nan('UnitPrice')} AND UnitPrice < 0,
                       'v': {_as_text('UnitPrice')}}},
                     {{'c': 'Quantity', 'r': 'not_null', 'f': Quantity IS NULL,
                       'v': CAST(Quantity AS VARCHAR)}},
                     {{'c': 'Quantity', 'r': 'non_negative',
                       'f': Quantity IS NOT NULL AND Quantity < 0,
                       'v': CAST(Quantity AS VARCHAR)}}]) AS e
      FROM trade_order_details)
WHERE e.f
"""
