"""The mart: typed, keyed tables in Parquet folders.

Each mart table has a fixed schema and a key.  ``upsert`` merges a batch into
the table by key (the batch row wins; stored keys absent from the batch stay;
nothing is deleted), rows sorted by key within files.  Dimensions are written
as new versions.  The fact is stored in parts by ranges of order numbers, and
a merge writes only the parts that hold a key of the batch.  Either way readers
see the table before or after a load, never between, and reloading the same
batch gives the same table.  One writer per table at a time.

A batch is built once, into a staging folder that the merge removes again.  The
merge itself is one aggregation over the stored rows and the batch, with one shuffle.
Columns that follow from the key are built after it: a hash does not compress.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from tidemart.functions.keys import hash_key
from tidemart.operators.dedup import keep_last
from tidemart.operators.spread import task_count
from tidemart.session import fresh_dir
from tidemart.storage import fs, parts, versioned


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, I, L, D, DT = StringType(), IntegerType(), LongType(), DoubleType(), DateType()

# Fixed mart schemas and keys.
MART_TABLES: dict[str, tuple[StructType, tuple[str, ...]]] = {
    "dim_source_system": (_schema(("source_system_id", I), ("source_system_name", S),
                                  ("description", S)), ("source_system_id",)),
    "dim_date": (_schema(("date_key", I), ("full_date", DT), ("day_of_month", I),
                         ("day_of_week", S), ("month", I), ("month_name", S), ("quarter", I),
                         ("year", I)), ("date_key",)),
    "dim_customers": (_schema(*[(c, S) for c in (
        "customer_id", "company_name", "contact_first_name", "contact_last_name",
        "contact_title", "address", "city", "state_region", "postal_code", "country", "phone",
        "email", "support_rep_id", "source_system")]), ("customer_id",)),
    "dim_employees": (_schema(
        ("employee_id", S), ("first_name", S), ("last_name", S), ("title", S),
        ("title_of_courtesy", S), ("birth_date", DT), ("hire_date", DT), ("address", S),
        ("city", S), ("state_region", S), ("postal_code", S), ("country", S), ("phone", S),
        ("extension", S), ("email", S), ("reports_to", S), ("source_system", S)),
        ("employee_id",)),
    "dim_products": (_schema(
        ("product_id", S), ("product_name", S), ("product_type", S), ("category_name", S),
        ("genre_name", S), ("composer_supplier", S), ("unit_price", D)), ("product_id",)),
    "fact_orders": (_schema(
        ("sales_key", L), ("date_key", I), ("customer_id", S), ("employee_id", S),
        ("product_id", S), ("source_system_id", I), ("source_order_id", S), ("unit_price", D),
        ("quantity", I), ("discount", D), ("sales_amount", D)),
        ("source_system_id", "source_order_id", "product_id")),
}

# Orders whose lines share a part of the fact, unless a table is created with another
# number.  A part should hold some hundred MB.
ORDERS_PER_PART = 1_000_000

MART_ORDER = ("dim_source_system", "dim_date", "dim_customers", "dim_employees",
              "dim_products", "fact_orders")


def table_root(mart_root: str, table: str) -> str:
    return f"{mart_root.rstrip('/')}/{table}"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns in the schema's order, names and types; extras dropped.

    A missing required column raises.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def order_part(orders_per_part: int) -> Column:
    """The part of a fact row, from its key alone: source system and range of order numbers.

    Order ids without a number are dealt by their hash, rows without an order id share a part.
    """
    order_id = F.col("source_order_id")
    number = F.regexp_extract(order_id, r"(\d{1,18})$", 1).try_cast("long")
    group = F.when(order_id.isNull(), "none").when(
        number.isNotNull(), F.floor(number / orders_per_part).cast("string")).otherwise(
        F.concat(F.lit("h"), F.pmod(F.xxhash64(order_id), F.lit(64)).cast("string")))
    return F.concat_ws("-", F.coalesce(F.col("source_system_id").cast("string"), F.lit("none")), group)


# Tables stored in parts: the column that names a row's part, from the table's part size.
PARTED = {"fact_orders": order_part}


# Columns whose values follow from a row's key.
DERIVED = {"fact_orders": {"sales_key": lambda: hash_key(*map(F.col, MART_TABLES["fact_orders"][1]))}}

# Columns that nearly always follow from others.  A merge carries their values only where they
# do not: such numbers hardly compress.
USUAL = {"fact_orders": {
    "sales_amount": lambda: F.col("unit_price") * F.col("quantity") * (F.lit(1.0) - F.col("discount"))}}


def without_usual(rows: DataFrame, usual: Mapping[str, Column]) -> DataFrame:
    """``rows`` with NULL for values that follow from other columns; ``with_usual`` restores them."""
    given = {f"_given_{c}": ~F.col(c).eqNullSafe(value) for c, value in usual.items()}
    return rows.withColumns(given).withColumns({c: F.when(F.col(f"_given_{c}"), F.col(c)) for c in usual})


def with_usual(rows: DataFrame, usual: Mapping[str, Column]) -> DataFrame:
    return rows.withColumns({c: F.when(F.col(f"_given_{c}"), F.col(c)).otherwise(value) for c, value in usual.items()}
                            ).drop(*[f"_given_{c}" for c in usual])


def create_if_absent(spark: SparkSession, mart_root: str, table: str,
                     schema: StructType | None = None) -> None:
    """Create the typed table as an empty first version when it has none."""
    if _stored(spark, table_root(mart_root, table), table) is None:
        full_refresh(spark, mart_root, table, spark.createDataFrame([], schema or MART_TABLES[table][0]), schema)


def _stored(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    if table not in PARTED:
        return versioned.read_current(spark, root)
    state = parts.current_list(spark, root)
    return state and parts.read_parts(spark, root, state)


def read_table(spark: SparkSession, mart_root: str, table: str) -> DataFrame:
    """The current rows of a mart table."""
    df = _stored(spark, table_root(mart_root, table), table)
    if df is None:
        raise FileNotFoundError(f"mart table {table} does not exist under {mart_root}")
    return df


def null_key_rows(df: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else cond | c
    return cond


def upsert(spark: SparkSession, mart_root: str, table: str, batch: DataFrame,
           keys: Sequence[str] | None = None, schema: StructType | None = None,
           order_by: str | None = None, keep_order: bool = False,
           rejects_root: str | None = None, load_id: str | None = None,
           orders_per_part: int = ORDERS_PER_PART) -> int:
    """Merge ``batch`` into the mart table by key.

    Within the batch one row per key survives: the greatest ``order_by``
    value, or, without an order, the greatest row (a deterministic choice for
    batches whose keys are unique anyway).  Batch rows with a NULL key field
    are not merged: they are stored below ``rejects_root``, by default a folder
    beside the table, and the function returns their number; see
    ``read_rejects``.  A load with a ``load_id`` replaces the rejects of an
    earlier try with that id; other loads add theirs.

    Mart tables store the ordering column beside the contract columns, so batch loads
    and streams can share a table.  With ``keep_order`` a stored row wins over a batch
    row with a smaller order, so the result does not depend on the order in which
    batches arrive; rows stored without an order lose to those that have one.

    ``orders_per_part`` counts only for a fact table that this load creates.  The fact's
    ``sales_key`` is built from the key here, whatever the batch holds.
    """
    default_schema, default_keys = MART_TABLES.get(table, (None, None))
    schema = schema or default_schema
    keys = list(keys or default_keys)
    stored_schema = schema
    if (keep_order or table in MART_TABLES) and order_by and order_by not in schema.fieldNames():
        stored_schema = StructType(list(schema.fields) + [
            StructField(order_by, batch.schema[order_by].dataType, True)])
    derived = {c: build() for c, build in DERIVED.get(table, {}).items() if c in schema.fieldNames()}
    columns = [c for c in stored_schema.fieldNames() if c not in derived]
    # Without an order whole rows are compared, so they stay as they are.
    usual = {c: build() for c, build in USUAL.get(table, {}).items() if order_by and schema == default_schema}
    root = table_root(mart_root, table)
    staging = fresh_dir(spark, "batch")
    batch = batch.drop(*derived)
    batch.write.option("compression", "zstd").parquet(staging)
    batch = spark.read.schema(batch.schema).parquet(staging)

    bad = null_key_rows(batch, keys)
    rows, rejects = batch.agg(F.count("*"), F.count_if(bad)).first()
    if rejects:
        load = f"load={load_id or uuid.uuid4().hex}"
        versioned.write_version(batch.filter(bad).withColumns(derived), f"{rejects_root or f'{root}_rejects'}/{load}")
    fresh = batch.filter(~bad).select(*[F.col(c).cast(stored_schema[c].dataType).alias(c) for c in columns],
                                      *([order_by] if order_by and order_by not in columns else []))
    state = part = None
    if table in PARTED:
        state = parts.current_list(spark, root)
        settings = state.settings if state else {"orders_per_part": orders_per_part}
        part = PARTED[table](**settings)
        touched = {r.part for r in fresh.select(part.alias("part")).distinct().collect()} if state else set()
        stored = state and parts.read_parts(spark, root, state, touched)
    else:
        stored = versioned.read_current(spark, root)
    # Batch and stored rows meet in one grouping.  A struct is never NULL, so rows without an
    # order still count as least.
    order = F.col(order_by) if order_by else F.struct(*columns)
    latest = F.struct(order, "_new") if keep_order else F.struct("_new", order)
    both, keyless = fresh.withColumn("_new", F.lit(True)), None
    if stored is not None:
        # A full refresh may have stored rows without a key; they stay as they are.
        keyless = stored.filter(null_key_rows(stored, keys))
        both = both.unionByName(stored.filter(~null_key_rows(stored, keys)).drop(*derived)
                                .withColumn("_new", F.lit(False)), allowMissingColumns=True)
    both = without_usual(both, usual)
    if part is None:
        merged = keep_last(both, keys, latest)
    else:
        # Ranges of orders within the parts serve the grouping and the files alike, and
        # neighbouring lines of an order compress well on their way.
        tasks = task_count(spark, rows + (stored.count() if stored is not None else 0))
        merged = keep_last(both.withColumn(parts.PART, part).repartitionByRange(tasks, parts.PART, *keys[:2]),
                           [parts.PART, *keys], latest)
    merged = with_usual(merged, usual)
    merged = merged.drop("_new") if order_by is None or order_by in columns else merged.drop("_new", order_by)
    if derived:
        merged = merged.withColumns(derived).select(*stored_schema.fieldNames(), *([parts.PART] if part is not None else []))
    if keyless is not None and not keyless.isEmpty():
        merged = merged.drop(parts.PART).unionByName(keyless, allowMissingColumns=True)
    if part is None:
        versioned.write_version(merged, root, sort_by=keys)
    elif touched or not state:
        parts.write_parts(merged, root, part, settings, kept_from=state, sort_by=keys)
    fs.remove(spark, staging)
    return rejects


def replace_orders(spark: SparkSession, mart_root: str, orders: DataFrame, batch: DataFrame, order_by: str,
                   load_id: str) -> int:
    """Make the fact hold, for these orders, exactly the keys of ``batch``.

    ``orders`` has ``source_system_id`` and ``source_order_id``; ``batch`` holds rows of these
    orders only, and of equal keys the row with the greatest ``order_by`` counts.  Keys of the
    orders that the batch lacks are removed.  Returns how many keys were added, changed or
    removed.  They are logged before the new state appears, in one step; see ``read_changes``.
    """
    root, table = table_root(mart_root, "fact_orders"), "fact_orders"
    schema, keys = MART_TABLES[table]
    state = parts.current_list(spark, root)
    if state is None:
        raise FileNotFoundError(f"mart table {table} does not exist under {mart_root}")
    part, order = PARTED[table](**state.settings), list(keys[:2])
    columns = schema.fieldNames() + [order_by]
    values = [c for c in columns if c not in keys]
    derived = {c: build() for c, build in DERIVED[table].items()}
    usual = {c: build() for c, build in USUAL[table].items()}
    carried = [c for c in dict.fromkeys(columns + state.schema.fieldNames()) if c not in keys and c not in derived]

    staging = fresh_dir(spark, "changes")
    fresh = batch.filter(~null_key_rows(batch, keys)).select(*[
        F.col(c).cast(schema[c].dataType).alias(c) if c != order_by else c for c in columns if c not in derived])
    fresh.write.option("compression", "zstd").parquet(f"{staging}/batch")
    fresh = spark.read.schema(fresh.schema).parquet(f"{staging}/batch")
    stored = parts.read_parts(spark, root, state, {r.part for r in orders.select(part.alias("part")).distinct().collect()})

    # Stored rows, the batch and the orders themselves meet in one shuffle, by ranges of orders.
    rows = (without_usual(stored.drop(*derived).withColumn("_new", F.lit(False)).unionByName(
        fresh.withColumn("_new", F.lit(True)), allowMissingColumns=True), usual)
        .unionByName(orders.select(*order), allowMissingColumns=True).withColumn(parts.PART, part))
    tasks = task_count(spark, stored.count() + fresh.count() + orders.count())
    rows = with_usual(rows.repartitionByRange(tasks, parts.PART, *order), usual)
    replaced = F.max(F.col("_new").isNull()).over(Window.partitionBy(parts.PART, *order))
    # Rows of other orders, and rows without a key, stay as they are: each is a group of its own.
    stays = ~F.col("_new") & (~F.col("_replaced") | null_key_rows(stored, keys))
    row = F.struct(*carried)
    merged = (rows.withColumn("_replaced", replaced).where("_new IS NOT NULL")
              .withColumn("_stays", F.when(stays, F.monotonically_increasing_id()))
              .groupBy(parts.PART, *keys, "_stays")
              .agg(F.max(F.when(~F.col("_new"), row)).alias("before"), F.count_if(~F.col("_new")).alias("_copies"),
                   F.max_by(F.when(F.col("_new"), row), F.when(F.col("_new"), F.struct(order_by))).alias("after")))

    def compared(side: str) -> Column:
        return F.struct(*[F.col(f"{side}.{c}") for c in values if c not in derived])

    change = (F.when(F.col("_stays").isNotNull(), None).when(F.col("before").isNull(), "added")
              .when(F.col("after").isNull(), "removed")
              .when((F.col("_copies") > 1) | ~compared("before").eqNullSafe(compared("after")), "changed"))
    merged = (merged.withColumn("change", change)
              .withColumn("after", F.when(F.col("change").isNull(), F.col("before")).otherwise(F.col("after")))
              .withColumn("before", F.when(F.col("change").isNotNull(), F.col("before")))
              .drop("_stays", "_copies").sortWithinPartitions(parts.PART, *keys))
    merged.write.option("compression", "zstd").parquet(f"{staging}/merged")
    merged = spark.read.schema(merged.schema).parquet(f"{staging}/merged")

    def logged(side: str) -> Column:
        found = F.struct(*[derived.get(c, F.col(f"{side}.{c}")).alias(c) for c in values])
        return F.when(F.col(side).isNotNull(), found).alias(side)

    changes = merged.where("change IS NOT NULL")
    counts = {r.part: r["count"] for r in changes.groupBy(F.col(parts.PART).alias("part")).count().collect()}
    if counts:
        versioned.write_version(changes.select(*keys, logged("before"), logged("after"), "change"),
                                f"{root}_changes/load={load_id}")
        others = replace(state, folders={name: folder for name, folder in state.folders.items() if name not in counts})
        names = dict.fromkeys(state.schema.fieldNames() + [order_by])
        table_rows = (merged.where(F.col("after").isNotNull() & F.col(parts.PART).isin(*counts))
                      .select(parts.PART, *keys, "after.*").withColumns(derived).select(*names, parts.PART))
        parts.write_parts(table_rows, root, part, kept_from=others, sort_by=keys)
    fs.remove(spark, staging)
    return sum(counts.values())


def read_changes(spark: SparkSession, mart_root: str) -> DataFrame | None:
    """The keys that ``replace_orders`` added, changed or removed, with their values before and
    after and the ``load_id``; None if there are none."""
    return read_rejects(spark, f"{table_root(mart_root, 'fact_orders')}_changes")


def read_rejects(spark: SparkSession, rejects_root: str) -> DataFrame | None:
    """All rows that loads set aside for a missing key, with their ``load_id``; None if there
    are none."""
    found = None
    for name in fs.child_dirs(spark, rejects_root):
        rows = versioned.read_current(spark, f"{rejects_root}/{name}") if name.startswith("load=") else None
        if rows is not None:
            rows = rows.withColumn("load_id", F.lit(name.split("=", 1)[1]))
            found = rows if found is None else found.unionByName(rows, allowMissingColumns=True)
    return found


def full_refresh(spark: SparkSession, mart_root: str, table: str, batch: DataFrame,
                 schema: StructType | None = None) -> None:
    """Replace the table with the batch as it is: fixed schema, no deduplication."""
    schema = schema or MART_TABLES[table][0]
    keys = list(MART_TABLES[table][1]) if table in MART_TABLES else None
    root = table_root(mart_root, table)
    if table not in PARTED:
        versioned.write_version(conform(batch, schema), root, sort_by=keys)
        return
    state = parts.current_list(spark, root)
    settings = state.settings if state else {"orders_per_part": ORDERS_PER_PART}
    parts.write_parts(conform(batch, schema), root, PARTED[table](**settings), settings, sort_by=keys)


def read_contract(spark: SparkSession, mart_root: str, table: str) -> DataFrame:
    """The current version projected to the table's contract columns."""
    schema = MART_TABLES[table][0]
    return read_table(spark, mart_root, table).select(*[f.name for f in schema.fields])
