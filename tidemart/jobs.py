"""Runnable jobs: each takes a SparkSession and the folder holding the raw
source tables (``<folder>/<table>.parquet``) and returns a DataFrame.

These are the library's entry points for scheduled runs and ad-hoc use; the
work itself lives in ``plans``, ``operators``, ``storage`` and ``streaming``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemart.operators import profile
from tidemart.operators.dedup import keep_last as keep_last_rows
from tidemart.operators.spread import task_count
from tidemart.plans import (analytics, archive, checks, etl, purchasing, quality_runs, reconciliation,
                            reports, star)
from tidemart.session import fresh_dir
from tidemart.sinks import database
from tidemart.sources.catalog import ALL_TABLES, Tables, read_table, table_path
from tidemart.sources.sql import CUSTOMERS_PER_PLACE, query_sources
from tidemart.storage import mart
from tidemart.streaming import jobs as streams


def default_run_date() -> dt.date:
    """Runs are dated by the day they process, today unless given."""
    return dt.date.today()


def _fact(spark: SparkSession, folder: str, with_line_id: bool = False) -> DataFrame:
    return star.fact_from_tables(Tables(spark, folder), with_line_id)


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    """The fact without its employees, which spares reports a join with customers."""
    return star.fact_from_tables(Tables(spark, folder), with_employee=False)


# --- star schema ---------------------------------------------------------------

def dim_source_system(spark: SparkSession, folder: str) -> DataFrame:
    """The source-system dimension: one fixed row per source."""
    return star.build_dim_source_system(spark)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar dimension from 2000-01-01 to 2030-12-31, one row per day."""
    return star.build_dim_date(spark)


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of both sources, cleaned, with prefixed keys and N/A for missing text."""
    t = Tables(spark, folder)
    return star.build_dim_customers(t["media_customer"], t["trade_customers"])


def dim_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Employees of both sources with parsed dates and prefixed manager keys."""
    t = Tables(spark, folder)
    return star.build_dim_employees(t["media_employee"], t["trade_employees"])


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks with genre names and products with supplier names."""
    t = Tables(spark, folder)
    return star.build_dim_products(t["media_track"], t["media_genre"], t["trade_products"],
                                   t["trade_suppliers"])


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact: one row per distinct order line that has a header."""
    return _fact(spark, folder)


# --- sales reports -------------------------------------------------------------

def sales_by_source_year(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales and lines per source system and calendar year."""
    return reports.sales_by_source_year(spark, _sales(spark, folder))


def sales_by_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales and lines per customer country and year."""
    return reports.sales_by_country_year(_sales(spark, folder), dim_customers(spark, folder))


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the greatest net sales in each source."""
    return reports.top_products_by_revenue(_sales(spark, folder), dim_products(spark, folder))


def sales_by_employee_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly lines, orders and net sales credited to each employee."""
    return reports.sales_by_employee_month(_fact(spark, folder))


def sales_by_genre_year(spark: SparkSession, folder: str) -> DataFrame:
    """Media net sales and lines per genre and year."""
    return reports.sales_by_genre_year(_sales(spark, folder), dim_products(spark, folder))


def supplier_sales_year(spark: SparkSession, folder: str) -> DataFrame:
    """Trade net sales and lines per supplier and year."""
    return reports.supplier_sales_year(_sales(spark, folder), dim_products(spark, folder))


def customer_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, lines and revenue per customer and month."""
    return reports.customer_monthly_revenue(_sales(spark, folder))


def cross_source_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Companies that buy from both sources, matched by normalised name."""
    t = Tables(spark, folder)
    return reports.cross_source_customers(t["media_customer"], t["trade_customers"])


def invoice_total_check(spark: SparkSession, folder: str) -> DataFrame:
    """Media invoices whose Total is missing or disagrees with their lines."""
    t = Tables(spark, folder)
    return reports.invoice_total_check(t["media_invoice"], t["media_invoice_line"])


def gross_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Price x quantity per source over all distinct lines, before discount."""
    t = Tables(spark, folder)
    return reports.gross_revenue(t["media_invoice_line"], t["trade_order_details"])


# --- data checks ---------------------------------------------------------------

def order_years(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders per source and order year."""
    t = Tables(spark, folder)
    return checks.order_years(t["media_invoice"], t["trade_orders"])


def split_contact_name(spark: SparkSession, folder: str) -> DataFrame:
    """Trade contact names split into first and last name at the first space."""
    return checks.split_contact_name(Tables(spark, folder)["trade_customers"])


def join_contact_name(spark: SparkSession, folder: str) -> DataFrame:
    """Media first and last names joined into one contact name."""
    return checks.join_contact_name(Tables(spark, folder)["media_customer"])


def order_date_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each order header's date, date key and calendar membership."""
    t = Tables(spark, folder)
    return checks.order_date_keys(t["media_invoice"], t["trade_orders"])


def sales_key_hash(spark: SparkSession, folder: str) -> DataFrame:
    """The fact's hash key per grain and how many grains share it."""
    t = Tables(spark, folder)
    # Every row of the fact is a line, and lines are counted without reading a column.
    lines = t["media_invoice_line"].count() + t["trade_order_details"].count()
    return checks.sales_key_hash(_sales(spark, folder), task_count(spark, lines))


def orphan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose order id matches no header."""
    t = Tables(spark, folder)
    return checks.orphan_lines(t["media_invoice"], t["media_invoice_line"], t["trade_orders"],
                               t["trade_order_details"])


def fact_collapse_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fact lines a keyed merge would collapse, per source."""
    return checks.fact_collapse_report(_sales(spark, folder))


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """References between source tables that point to no row."""
    return checks.dangling_references(Tables(spark, folder))


REPEATED_ID_TABLES = ("media_invoice", "media_invoice_line", "trade_orders", "trade_order_details")


def repeated_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids on more than one row of the raw extracts, with copy counts."""
    t = Tables(spark, folder)
    return _union(checks.repeated_ids(t[n], n) for n in REPEATED_ID_TABLES)


# --- quality runs --------------------------------------------------------------

def _clean(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return quality_runs.clean_table(Tables(spark, folder)[name], name)


def clean_media_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Media customers after their rules: ids and names present, Company filled."""
    return _clean(spark, folder, "media_customer")


def clean_media_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Media employees after their rules: id and names present, Title filled."""
    return _clean(spark, folder, "media_employee")


def clean_trade_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Trade customers after their rules: id and company present, contact filled."""
    return _clean(spark, folder, "trade_customers")


def clean_media_invoice(spark: SparkSession, folder: str) -> DataFrame:
    """Media invoice headers with their failed checks; every row kept."""
    return _clean(spark, folder, "media_invoice")


def clean_media_invoice_line(spark: SparkSession, folder: str) -> DataFrame:
    """Media invoice lines with their failed checks; every row kept."""
    return _clean(spark, folder, "media_invoice_line")


def clean_trade_order_details(spark: SparkSession, folder: str) -> DataFrame:
    """Trade order lines with their failed checks; every row kept."""
    return _clean(spark, folder, "trade_order_details")


CATALOG_TABLES = ("media_track", "trade_products", "trade_suppliers", "media_genre")
LINE_TABLES = ("media_invoice_line", "trade_order_details")


def clean_catalogs(spark: SparkSession, folder: str) -> DataFrame:
    """Failed checks per row of the track, product, supplier and genre tables."""
    return quality_runs.clean_catalogs(Tables(spark, folder), CATALOG_TABLES)


def _all_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    t = Tables(spark, folder)
    return {name: t[name] for name in ALL_TABLES}


def audit_events(spark: SparkSession, folder: str) -> DataFrame:
    """One audit event per row and bound rule of every source table."""
    return quality_runs.all_events(_all_tables(spark, folder))


def check_totals(spark: SparkSession, folder: str) -> DataFrame:
    """All rule checks of a quality run by outcome."""
    return quality_runs.check_totals(quality_runs.all_outcomes(_all_tables(spark, folder)))


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per outcome status over a quality run."""
    return quality_runs.status_counts(quality_runs.all_outcomes(_all_tables(spark, folder)))


def failure_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Failed checks per table and rule."""
    return quality_runs.failure_matrix(quality_runs.all_outcomes(_all_tables(spark, folder)))


def failures_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rows failing each checked column."""
    return quality_runs.failures_by_column(quality_runs.all_outcomes(_all_tables(spark, folder)))


def failure_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every failed check of the two line tables, one row per failing cell."""
    return quality_runs.failure_log(Tables(spark, folder), LINE_TABLES)


def fill_zero_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with missing discounts replaced by zero."""
    return quality_runs.fill_zero_discount(Tables(spark, folder)["trade_order_details"])


def rule_fallback_price(spark: SparkSession, folder: str) -> DataFrame:
    """Order-line prices recovered to 0.0 after a failed check."""
    return quality_runs.rule_fallback_price(Tables(spark, folder)["trade_order_details"])


def custom_rule_email(spark: SparkSession, folder: str) -> DataFrame:
    """Customer e-mails through a shape validator that normalises them."""
    return quality_runs.custom_rule_email(Tables(spark, folder)["media_customer"])


# --- profiling -----------------------------------------------------------------

def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows repeating an earlier identical row, per source table."""
    t = Tables(spark, folder)
    return _union(profile.duplicate_rows(t[n], n) for n in ALL_TABLES)


def missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and NaN counts per column of every source table."""
    t = Tables(spark, folder)
    return _union(profile.missing_values(t[n], n) for n in ALL_TABLES)


COLUMN_DUPLICATE_TABLES = ("media_customer", "media_invoice", "media_invoice_line",
                           "trade_customers", "trade_orders", "trade_order_details")


def column_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values and repeated-value share per column."""
    t = Tables(spark, folder)
    return _union(profile.column_duplicates(t[n], n) for n in COLUMN_DUPLICATE_TABLES)


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Exact IQR fences and values outside them per numeric column."""
    t = Tables(spark, folder)
    return profile.iqr_outliers_of_tables(
        [(t[n], n) for n in ("trade_order_details", "media_invoice")])


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, missing, duplicate and outlier figures per column of the invoices."""
    return profile.column_profile(Tables(spark, folder)["media_invoice"])


def table_census(spark: SparkSession, folder: str) -> DataFrame:
    """Columns, types, row counts and non-NULL counts of every source table."""
    t = Tables(spark, folder)
    return _union(profile.table_census(t[n], n) for n in ALL_TABLES)


def profile_report_text(spark: SparkSession, folder: str) -> DataFrame:
    """The order-line profile with percentages as printable text."""
    return profile.profile_report_text(Tables(spark, folder)["trade_order_details"])


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct counts and quartiles of the order-line columns."""
    return profile.approx_column_profile(Tables(spark, folder)["trade_order_details"])


BLANK_CHECK_TABLES = ("media_customer", "trade_customers", "media_employee", "trade_employees")


def blank_text_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Blank and padded text cells per column of the customer and staff tables."""
    t = Tables(spark, folder)
    return _union(profile.blank_text_cells(t[n], n) for n in BLANK_CHECK_TABLES)


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct buying customers per source and month."""
    t = Tables(spark, folder)
    return reports.approx_distinct_customers(t["media_invoice"], t["trade_orders"])


def approx_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of line amounts per source and year."""
    return reports.approx_sales_quantiles(_sales(spark, folder))


# --- archived layouts and analyses ---------------------------------------------

def dim_customers_numbered(spark: SparkSession, folder: str) -> DataFrame:
    """Customers from the raw tables with a dense integer key."""
    t = Tables(spark, folder)
    return archive.dim_customers_numbered(t["media_customer"], t["trade_customers"])


def fact_orders_sequential(spark: SparkSession, folder: str) -> DataFrame:
    """The fact with a dense sequential key from 10001."""
    return archive.fact_orders_sequential(_fact(spark, folder, with_line_id=True))


def dim_employees_padded(spark: SparkSession, folder: str) -> DataFrame:
    """Employees keyed by source letter and zero-padded id."""
    t = Tables(spark, folder)
    return archive.dim_employees_padded(t["media_employee"], t["trade_employees"])


def employee_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee's management chain, depth and top manager."""
    t = Tables(spark, folder)
    return analytics.employee_hierarchy(t["media_employee"], t["trade_employees"])


def hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Own and whole-team net sales of every employee."""
    t = Tables(spark, folder)
    return analytics.hierarchy_rollup(t["media_employee"], t["trade_employees"],
                                      _fact(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and spending segments over all order history."""
    t = Tables(spark, folder)
    return analytics.customer_segments(analytics.order_lines(
        t["media_invoice"], t["media_invoice_line"], t["trade_orders"], t["trade_order_details"]))


def _artists_and_albums(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tuple(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("media_artist", "media_album"))


def artist_album_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Albums per artist name."""
    return analytics.artist_album_counts(*_artists_and_albums(spark, folder))


def top_artists(spark: SparkSession, folder: str) -> DataFrame:
    """The ten artists with the most albums."""
    return analytics.top_artists(*_artists_and_albums(spark, folder))


def first_albums_by_artist(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten artist and album pairs by artist name."""
    return analytics.first_albums_by_artist(*_artists_and_albums(spark, folder))


def keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """Latest entry (greatest LineId) per order and product of the trade lines."""
    return keep_last_rows(Tables(spark, folder)["trade_order_details"], ["OrderID", "ProductID"],
                          "LineId")


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """The five products most often bought in the same order as each product."""
    return analytics.bought_together(_sales(spark, folder))


def reorder_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Products on sale with stock, demand of the last 90 days and whether to reorder."""
    products, categories, suppliers, orders, details = (read_table(spark, folder, f"trade_{name}") for name in (
        "products", "categories", "suppliers", "orders", "order_details"))
    return purchasing.reorder_plan(products, categories, suppliers, orders, details)


def sql_across_sources(spark: SparkSession, folder: str, sql: str = CUSTOMERS_PER_PLACE) -> DataFrame:
    """Any query over the tables of both sources; by default their customers per place."""
    return query_sources(spark, folder, sql)


# --- runs that write -------------------------------------------------------------

def clean_all_sources(spark: SparkSession, folder: str, run_date=None,
                      work_root: str | None = None) -> DataFrame:
    """Clean and snapshot every source table for a run date; per-table counts."""
    work_root = work_root or fresh_dir(spark, "clean_all_sources")
    return etl.clean_all_sources(spark, Tables(spark, folder), f"{work_root}/clean",
                                 run_date or default_run_date())


def quality_report_run(spark: SparkSession, folder: str, run_date=None,
                       work_root: str | None = None) -> DataFrame:
    """Clean, snapshot and log every table, continuing past failures; outcomes per table."""
    work_root = work_root or fresh_dir(spark, "quality_report_run")
    summary, _ = etl.quality_report_run(spark, Tables(spark, folder), work_root,
                                        run_date or default_run_date())
    return summary


def master_etl(spark: SparkSession, folder: str, run_date=None,
               work_root: str | None = None) -> DataFrame:
    """The whole daily run: snapshots, star schema and mart upsert; mart row counts."""
    work_root = work_root or fresh_dir(spark, "master_etl")
    return etl.master_etl(spark, folder, work_root, run_date or default_run_date())


def load_check(spark: SparkSession, folder: str, run_date=None,
               work_root: str | None = None) -> DataFrame:
    """Mart row counts and fact keys without a dimension row after a daily run."""
    work_root = work_root or fresh_dir(spark, "load_check")
    etl.master_etl(spark, folder, work_root, run_date or default_run_date())
    return etl.load_check(spark, f"{work_root}/mart")


def mart_reconciliation(spark: SparkSession, folder: str, work_root: str | None = None) -> DataFrame:
    """Load the fact into the mart and account for every source line."""
    work_root = work_root or fresh_dir(spark, "mart_reconciliation")
    mart.upsert(spark, f"{work_root}/mart", "fact_orders", _fact(spark, folder, with_line_id=True), order_by="line_id")
    return reconciliation.reconcile(spark, Tables(spark, folder), f"{work_root}/mart")


def mart_load_dimensions(spark: SparkSession, folder: str,
                         work_root: str | None = None) -> DataFrame:
    """Upsert the five dimensions twice into an empty mart; row counts."""
    work_root = work_root or fresh_dir(spark, "mart_load_dimensions")
    return etl.mart_load_dimensions(spark, Tables(spark, folder), f"{work_root}/mart")


def rejected_rows(spark: SparkSession, folder: str, run_date=None,
                  work_root: str | None = None) -> DataFrame:
    """Write accepted order lines and quarantine the rejected ones; the rejects."""
    work_root = work_root or fresh_dir(spark, "rejected_rows")
    return etl.rejected_rows(spark, Tables(spark, folder)["trade_order_details"], work_root,
                             run_date or default_run_date())


def mart_full_refresh(spark: SparkSession, folder: str,
                      work_root: str | None = None) -> DataFrame:
    """Replace the mart fact with the built fact and read it back."""
    work_root = work_root or fresh_dir(spark, "mart_full_refresh")
    return etl.full_refresh_fact(spark, _fact(spark, folder), f"{work_root}/mart")


def mart_table_contract(spark: SparkSession, folder: str,
                        work_root: str | None = None) -> DataFrame:
    """Store the product dimension under its fixed mart schema and read it back."""
    work_root = work_root or fresh_dir(spark, "mart_table_contract")
    return etl.table_contract(spark, dim_products(spark, folder), f"{work_root}/mart",
                              "dim_products")


EXPORT_URL_CONF = "spark.tidemart.export.url"


def database_export(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """Replace table dim_customers of the export database (batches of 1,000
    rows) and read it back.

    The database is ``url``, else the session setting
    ``spark.tidemart.export.url``; without either, an embedded Derby
    database in a new folder under the shared folder is used, which only this
    Spark process can open.
    """
    url = url or spark.conf.get(EXPORT_URL_CONF, None)
    driver = None
    if not url:
        folder_root = fresh_dir(spark, "export_db")
        if "://" in folder_root and not folder_root.startswith("file:"):
            raise ValueError(f"set {EXPORT_URL_CONF}: an embedded database needs a local folder")
        url, driver = database.derby_url(f"{folder_root}/db"), database.DERBY_DRIVER
    database.export_table(dim_customers(spark, folder), url, "dim_customers", batch_size=1000,
                          driver=driver)
    return database.read_table(spark, url, "dim_customers", driver=driver)


# --- streaming ---------------------------------------------------------------------

def stream_fact_upsert(spark: SparkSession, folder: str,
                       work_root: str | None = None) -> DataFrame:
    """Merge streamed trade order lines into the mart fact by key."""
    work_root = work_root or fresh_dir(spark, "stream_fact_upsert")
    return streams.stream_fact_upsert(spark, table_path(folder, "trade_order_details"),
                                      Tables(spark, folder)["trade_orders"], work_root)


def stream_daily_sales(spark: SparkSession, folder: str,
                       work_root: str | None = None) -> DataFrame:
    """Running daily net sales per source from streamed lines."""
    work_root = work_root or fresh_dir(spark, "stream_daily_sales")
    t = Tables(spark, folder)
    return streams.stream_daily_sales(spark, table_path(folder, "media_invoice_line"),
                                      t["media_invoice"], table_path(folder, "trade_order_details"),
                                      t["trade_orders"], work_root)


def stream_windowed_sales_watermark(spark: SparkSession, folder: str,
                                    work_root: str | None = None) -> DataFrame:
    """Weekly event-time sales from streamed lines with a lateness watermark."""
    work_root = work_root or fresh_dir(spark, "stream_windowed_sales")
    t = Tables(spark, folder)
    return streams.stream_windowed_sales(spark, table_path(folder, "media_invoice_line"),
                                         t["media_invoice"],
                                         table_path(folder, "trade_order_details"),
                                         t["trade_orders"], work_root)


def stream_dedup_lines(spark: SparkSession, folder: str,
                       work_root: str | None = None) -> DataFrame:
    """Streamed invoice lines with repeated ids passed on once."""
    work_root = work_root or fresh_dir(spark, "stream_dedup_lines")
    return streams.stream_dedup_lines(spark, table_path(folder, "media_invoice_line"), work_root)


def stream_quality_monitor(spark: SparkSession, folder: str,
                           work_root: str | None = None) -> DataFrame:
    """Live failed-check counts per table, column and rule of the line streams."""
    work_root = work_root or fresh_dir(spark, "stream_quality_monitor")
    paths = {name: table_path(folder, name) for name in LINE_TABLES}
    return streams.stream_quality_monitor(spark, paths, work_root)


def stream_first_orders(spark: SparkSession, folder: str,
                        work_root: str | None = None) -> DataFrame:
    """First and latest order date and order count per customer from streamed headers."""
    work_root = work_root or fresh_dir(spark, "stream_first_orders")
    return streams.stream_first_orders(spark, table_path(folder, "media_invoice"),
                                       table_path(folder, "trade_orders"), work_root)


def _union(frames) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
