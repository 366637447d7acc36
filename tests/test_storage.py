"""Snapshot and mart storage: reruns, empty runs, stops and keyed merges."""

from __future__ import annotations

import hashlib
import pathlib

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemart.storage import mart, parts, snapshots, versioned

SCHEMA = "id long, v string"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_same_day_rerun_replaces_only_that_date(spark, work_dir):
    day1 = spark.createDataFrame([(i, "a") for i in range(3)], SCHEMA)
    day2 = spark.createDataFrame([(i, "b") for i in range(4)], SCHEMA)
    rerun = spark.createDataFrame([(i, "c") for i in range(2)], SCHEMA)
    snapshots.write_snapshot(day1, work_dir, "t", "2026-01-01")
    snapshots.write_snapshot(day2, work_dir, "t", "2026-01-02")
    snapshots.write_snapshot(rerun, work_dir, "t", "2026-01-02")
    assert snapshots.read_latest_snapshot(spark, work_dir, "t").count() == 2
    history = snapshots.read_snapshot_history(spark, work_dir, "t")
    assert history.count() == 5
    assert {str(r.run_date) for r in history.select("run_date").distinct().collect()} == {
        "2026-01-01", "2026-01-02"}
    snapshots.write_snapshot(spark.createDataFrame([], SCHEMA), work_dir, "t", "2026-01-02")
    latest = snapshots.read_latest_snapshot(spark, work_dir, "t")
    assert latest.count() == 0 and latest.columns == ["id", "v"]


def test_append_adds_rows(spark, work_dir):
    df = spark.createDataFrame([(1, "a")], SCHEMA)
    snapshots.write_snapshot(df, work_dir, "t", "2026-01-01", append=True)
    snapshots.write_snapshot(df, work_dir, "t", "2026-01-01", append=True)
    assert snapshots.read_snapshot(spark, work_dir, "t", "2026-01-01").count() == 2


def test_names_with_spaces_and_case_fallback(spark, work_dir):
    df = spark.createDataFrame([(1, "a")], SCHEMA)
    snapshots.write_snapshot(df, work_dir, "Order Details", "2026-01-01")
    assert snapshots.read_latest_snapshot(spark, work_dir, "order details").count() == 1


def test_missing_snapshot_is_an_error(spark, work_dir):
    with pytest.raises(FileNotFoundError):
        snapshots.read_latest_snapshot(spark, work_dir, "absent")


def test_incomplete_version_is_invisible(spark, work_dir):
    root = f"{work_dir}/table"
    versioned.write_version(spark.createDataFrame([(1, "a")], SCHEMA), root)
    # A stopped write: a version folder without its commit marker.
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        spark.createDataFrame([(9, "z")], SCHEMA).write.parquet(f"{root}/v=7")
    finally:
        conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    assert _rows(versioned.read_current(spark, root)) == [(1, "a")]
    versioned.write_version(spark.createDataFrame([(2, "b")], SCHEMA), root)
    assert _rows(versioned.read_current(spark, root)) == [(2, "b")]


KV = StructType([StructField("k", LongType()), StructField("v", StringType()),
                 StructField("seq", LongType())])


def test_upsert_last_row_wins_and_is_idempotent(spark, work_dir):
    stored = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], KV)
    batch = spark.createDataFrame([(2, "c", 3), (2, "d", 4), (3, "e", 5)], KV)
    schema = StructType(KV.fields[:2])
    mart.upsert(spark, work_dir, "kv", stored, keys=["k"], schema=schema, order_by="seq")
    mart.upsert(spark, work_dir, "kv", batch, keys=["k"], schema=schema, order_by="seq")
    assert _rows(mart.read_table(spark, work_dir, "kv")) == [(1, "a"), (2, "d"), (3, "e")]
    mart.upsert(spark, work_dir, "kv", batch, keys=["k"], schema=schema, order_by="seq")
    assert _rows(mart.read_table(spark, work_dir, "kv")) == [(1, "a"), (2, "d"), (3, "e")]


def test_upsert_sets_aside_null_keys(spark, work_dir):
    batch = spark.createDataFrame([(None, "x", 1), (4, "y", 2)], KV)
    schema = StructType(KV.fields[:2])
    rejects = mart.upsert(spark, work_dir, "kv", batch, keys=["k"], schema=schema,
                          order_by="seq", rejects_root=f"{work_dir}/rejects")
    assert rejects == 1
    assert _rows(mart.read_table(spark, work_dir, "kv")) == [(4, "y")]


def test_upsert_keeps_null_key_rows_without_a_named_folder(spark, work_dir):
    schema = StructType(KV.fields[:2])
    for text in ("x", "y"):
        batch = spark.createDataFrame([(None, text, 1), (4, text, 2)], KV)
        assert mart.upsert(spark, work_dir, "kv", batch, keys=["k"], schema=schema) == 1
    assert sorted(r.v for r in mart.read_rejects(spark, f"{work_dir}/kv_rejects").collect()) == ["x", "y"]


def test_a_load_tried_again_replaces_its_rejects(spark, work_dir):
    schema = StructType(KV.fields[:2])
    for load in ("monday", "monday", "tuesday"):
        mart.upsert(spark, work_dir, "kv", spark.createDataFrame([(None, load, 1), (4, "y", 2)], KV), keys=["k"],
                    schema=schema, load_id=load)
    found = mart.read_rejects(spark, f"{work_dir}/kv_rejects").collect()
    assert sorted((r.load_id, r.v) for r in found) == [("monday", "monday"), ("tuesday", "tuesday")]


FACT = mart.MART_TABLES["fact_orders"][0]


def _lines(spark, *rows):
    """Fact rows from (source, order id, product, quantity, line id)."""
    blank = {f.name: None for f in FACT.fields}
    return spark.createDataFrame(
        [tuple((blank | {"source_system_id": s, "source_order_id": o, "product_id": p, "quantity": q}).values()) + (n,)
         for s, o, p, q, n in rows], StructType([*FACT.fields, StructField("line_id", LongType())]))


def _files(root):
    return {str(p.relative_to(root)): p.stat().st_mtime_ns for p in pathlib.Path(root).rglob("*") if p.is_file()}


def test_a_merge_leaves_files_of_other_parts_alone(spark, work_dir):
    stored = _lines(spark, *[(1, f"CH_{i}", "CH_1", 1, i) for i in range(40)], (2, "NW_3", "NW_1", 1, 3),
                    (2, "odd id", "NW_1", 1, 4))
    mart.upsert(spark, work_dir, "fact_orders", stored, order_by="line_id", orders_per_part=10)
    root = f"{work_dir}/fact_orders"
    before, files = parts.current_list(spark, root), _files(root)
    assert len(before.folders) == 6
    old_reader = mart.read_table(spark, work_dir, "fact_orders")
    batch = _lines(spark, (1, "CH_15", "CH_1", 7, 90), (1, "CH_16", "CH_2", 7, 91), (1, "CH_99", "CH_1", 7, 92),
                   (1, None, "CH_1", 7, 93))
    assert mart.upsert(spark, work_dir, "fact_orders", batch, order_by="line_id") == 1
    after, files_after = parts.current_list(spark, root), _files(root)
    changed = {name for name in after.folders if after.folders[name] != before.folders.get(name)}
    assert changed == {"1-1", "1-9"}
    assert {name: files_after.get(name) for name in files} == files
    found = mart.read_table(spark, work_dir, "fact_orders")
    assert found.count() == 44 and found.where("quantity = 7").count() == 3
    assert old_reader.count() == 42 and old_reader.where("quantity = 7").count() == 0


def test_a_stopped_merge_is_invisible(spark, work_dir, monkeypatch):
    mart.upsert(spark, work_dir, "fact_orders", _lines(spark, (1, "CH_1", "CH_1", 1, 1)), order_by="line_id")
    batch = _lines(spark, (1, "CH_1", "CH_1", 5, 2), (1, "CH_2", "CH_1", 5, 3))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(parts.fs, "publish_text", stop)
        mart.upsert(spark, work_dir, "fact_orders", batch, order_by="line_id")
    assert [r.quantity for r in mart.read_table(spark, work_dir, "fact_orders").collect()] == [1]
    mart.upsert(spark, work_dir, "fact_orders", batch, order_by="line_id")
    assert [r.quantity for r in mart.read_table(spark, work_dir, "fact_orders").collect()] == [5, 5]


def test_upsert_builds_the_batch_once(spark, work_dir):
    built = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            built.add(len(batch))
            yield batch

    schema = StructType(KV.fields[:2])
    for _ in range(2):
        batch = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], KV).mapInPandas(count, KV)
        mart.upsert(spark, work_dir, "kv", batch, keys=["k"], schema=schema, order_by="seq")
    assert built.value == 4


def test_upsert_after_a_full_refresh_keeps_rows_without_a_key(spark, work_dir):
    schema = StructType(KV.fields[:2])
    rows = spark.createDataFrame([(None, "a"), (None, "b"), (1, "c")], schema)
    mart.full_refresh(spark, work_dir, "kv", rows, schema=schema)
    mart.upsert(spark, work_dir, "kv", spark.createDataFrame([(1, "d")], schema), keys=["k"], schema=schema)
    found = mart.read_table(spark, work_dir, "kv").collect()
    assert sorted(r.v for r in found) == ["a", "b", "d"]


def test_ordered_upsert_does_not_depend_on_arrival(spark, work_dir):
    late = spark.createDataFrame([(1, "new", 9)], KV)
    early = spark.createDataFrame([(1, "old", 3)], KV)
    mart.upsert(spark, work_dir, "kv", late, keys=["k"], schema=StructType(KV.fields[:2]),
                order_by="seq", keep_order=True)
    mart.upsert(spark, work_dir, "kv", early, keys=["k"], schema=StructType(KV.fields[:2]),
                order_by="seq", keep_order=True)
    assert [tuple(r) for r in mart.read_table(spark, work_dir, "kv").select("k", "v").collect()] == [
        (1, "new")]


def test_conform_orders_casts_and_rejects_missing(spark):
    df = spark.createDataFrame([("p", 1, "extra")], "product_id string, unit_price int, x string")
    schema = StructType([StructField("unit_price", LongType()), StructField("product_id", StringType())])
    out = mart.conform(df, schema)
    assert out.columns == ["unit_price", "product_id"] and out.schema == schema
    with pytest.raises(ValueError):
        mart.conform(df.drop("unit_price"), schema)


def test_full_refresh_replaces_the_table(spark, work_dir):
    schema = StructType(KV.fields[:2])
    mart.full_refresh(spark, work_dir, "kv", spark.createDataFrame([(1, "a")], "k long, v string"),
                      schema=schema)
    mart.full_refresh(spark, work_dir, "kv",
                      spark.createDataFrame([(2, "b"), (2, "b")], "k long, v string"), schema=schema)
    assert _rows(mart.read_table(spark, work_dir, "kv")) == [(2, "b"), (2, "b")]


def test_a_merge_shuffles_batch_and_stored_rows_once(spark, work_dir, monkeypatch):
    seen, write = [], parts.write_parts

    def watch(rows, *args, **kwargs):
        seen.append(rows._jdf.queryExecution().executedPlan().toString())
        return write(rows, *args, **kwargs)

    monkeypatch.setattr(parts, "write_parts", watch)
    for quantity in (1, 2):
        mart.upsert(spark, work_dir, "fact_orders", _lines(spark, (1, "CH_1", "CH_1", quantity, 5), (1, "CH_1", "CH_1", 9, 4)),
                    order_by="line_id")
    assert [plan.count("Exchange ") for plan in seen] == [1, 1]
    assert all("Exchange rangepartitioning(part#" in plan for plan in seen)
    assert [r.quantity for r in mart.read_table(spark, work_dir, "fact_orders").collect()] == [2]


def test_a_merge_builds_the_sales_key_after_its_shuffle(spark, work_dir, monkeypatch):
    seen, write = [], parts.write_parts

    def watch(rows, *args, **kwargs):
        seen.append(rows._jdf.queryExecution().executedPlan().toString())
        return write(rows, *args, **kwargs)

    monkeypatch.setattr(parts, "write_parts", watch)
    for quantity in (1, 2):
        mart.upsert(spark, work_dir, "fact_orders", _lines(spark, (1, "CH_1", "CH_7", quantity, 5)), order_by="line_id")
    assert all("sales_key" in plan and "sales_key" not in plan.split("Exchange ")[1] for plan in seen)
    expected = int(hashlib.md5(b"1|CH_1|CH_7").hexdigest()[:15], 16)
    assert [r.sales_key for r in mart.read_contract(spark, work_dir, "fact_orders").collect()] == [expected]


def test_a_merge_carries_only_amounts_that_do_not_follow(spark, work_dir, monkeypatch):
    seen, keep_last = [], mart.keep_last

    def watch(rows, *args):
        seen.extend(r.sales_amount for r in rows.collect())
        return keep_last(rows, *args)

    monkeypatch.setattr(mart, "keep_last", watch)
    amounts = {"CH_1": 2 * 0.1 * (1 - 0.2), "CH_2": 5.0, "CH_3": None, "CH_4": float("nan")}
    rows = [(1, 20240101, "CH_9", "CH_8", product, 1, "CH_1", 0.1, 2, 0.2, amount, n)
            for n, (product, amount) in enumerate(amounts.items())]
    batch = spark.createDataFrame(rows, StructType([*FACT.fields, StructField("line_id", LongType())]))
    for _ in range(2):
        mart.upsert(spark, work_dir, "fact_orders", batch, order_by="line_id")
    found = {r.product_id: r.sales_amount for r in mart.read_contract(spark, work_dir, "fact_orders").collect()}
    assert str(found) == str({p: amounts[p] for p in found}) and len(found) == 4
    assert len(seen) == 12 and amounts["CH_1"] not in seen and seen.count(5.0) == 3
