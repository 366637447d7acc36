"""Rule chains on hand-built rows, one test per chain transition."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tidemart.operators.quality import (TableRules, apply_rules, audit_events, cell_statuses,
                                        email_shape, fallback, fill_unknown, fill_zero,
                                        non_negative, not_null, outcome_counts, split_rejected,
                                        validator)

NAN = float("nan")


def _statuses(spark, rows, schema, chains, strict=False):
    df = spark.createDataFrame(rows, schema)
    rules = TableRules("t", "db", chains)
    events = audit_events(df, rules, strict_audit=strict).orderBy("row_key", "col", "step")
    return [(e.row_key, e.step, e.status) for e in events.collect()]


def test_not_null_fails_on_missing_text_and_nan(spark):
    texts = [None, "", " ", "\t", "\u00a0", "\u2003 ", "0", "nan", " x "]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, v string")
    out = apply_rules(df, TableRules("t", "db", {"v": [not_null()]})).orderBy("id").collect()
    failed = [bool(r.failed_checks) for r in out]
    assert failed == [True, True, True, True, True, True, False, False, False]
    assert [r.v for r in out] == texts  # a failed validator never changes a value


def test_not_null_on_doubles(spark):
    df = spark.createDataFrame([(1, None), (2, NAN), (3, 0.0)], "id int, v double")
    out = apply_rules(df, TableRules("t", "db", {"v": [not_null()]})).orderBy("id").collect()
    assert [r.failed_checks for r in out] == [["v:not_null"], ["v:not_null"], []]
    assert math.isnan(out[1].v)


def test_non_negative_numeric_and_text(spark):
    nums = spark.createDataFrame([(1, -1.0), (2, 0.0), (3, 2.0), (4, NAN), (5, None)],
                                 "id int, v double")
    got = apply_rules(nums, TableRules("t", "db", {"v": [non_negative()]})).orderBy("id")
    assert [bool(r.failed_checks) for r in got.collect()] == [True, False, False, False, False]
    texts = spark.createDataFrame([(1, " 1.5 "), (2, "abc"), (3, None)], "id int, v string")
    got = apply_rules(texts, TableRules("t", "db", {"v": [non_negative()]})).orderBy("id")
    assert [bool(r.failed_checks) for r in got.collect()] == [False, True, True]


def test_chain_stops_at_first_failure(spark):
    got = _statuses(spark, [(1, None), (2, -5.0), (3, 5.0)], "id int, v double",
                    {"v": [not_null(), non_negative()]})
    assert got == [("1", 1, "failed"), ("1", 2, "skipped"), ("2", 1, "passed"),
                   ("2", 2, "failed"), ("3", 1, "passed"), ("3", 2, "passed")]


def test_fill_unknown_logs_success_or_passed(spark):
    df = spark.createDataFrame([(1, " "), (2, " Acme ")], "id int, v string")
    rules = TableRules("t", "db", {"v": [fill_unknown()]})
    assert [r.v for r in apply_rules(df, rules).orderBy("id").collect()] == ["UNKNOWN", " Acme "]
    assert _statuses(spark, [(1, " "), (2, " Acme ")], "id int, v string",
                     {"v": [fill_unknown()]}) == [("1", 1, "success"), ("2", 1, "passed")]
    strict = _statuses(spark, [(1, " "), (2, " Acme ")], "id int, v string",
                       {"v": [fill_unknown()]}, strict=True)
    assert strict == [("1", 1, "success"), ("2", 1, "failed")]


def test_fallback_recovers_only_after_failure(spark):
    chains = {"v": [non_negative(), fallback(0.0)]}
    df = spark.createDataFrame([(1, -5.0), (2, 5.0)], "id int, v double")
    out = cell_statuses(df, TableRules("t", "db", chains)).orderBy("id").collect()
    assert [(r.v, r.v_status) for r in out] == [(0.0, "recovered"), (5.0, "valid")]
    assert _statuses(spark, [(1, -5.0), (2, 5.0)], "id int, v double", chains) == [
        ("1", 1, "failed"), ("1", 2, "recovered"), ("2", 1, "passed"), ("2", 2, "skipped")]
    accepted, rejected = split_rejected(df, TableRules("t", "db", chains))
    assert accepted.count() == 2 and rejected.count() == 0


def test_rules_on_absent_columns_and_tables_without_rules(spark):
    df = spark.createDataFrame([(1, "a")], "id int, v string")
    out = apply_rules(df, TableRules("t", "db", {"missing": [not_null()]}))
    assert out.collect()[0].asDict() == {"id": 1, "v": "a", "failed_checks": []}
    assert audit_events(df, TableRules("t", "db", {})).count() == 0


def test_custom_validator_result_replaces_value(spark):
    # Made-up addresses for the test.
    df = spark.createDataFrame([(1, "  Ana@Mail.Example "), (2, "no-at-sign"), (3, "a@b@c.d")],
                               "id int, e string")
    out = cell_statuses(df, TableRules("t", "db", {"e": [not_null(), email_shape()]}))
    got = [(r.e, r.e_status) for r in out.orderBy("id").collect()]
    assert got == [("ana@mail.example", "valid"), ("no-at-sign", "dirty"), ("a@b@c.d", "dirty")]


def test_column_expression_rule(spark):
    short = validator("short", lambda c, t: F.length(c) <= 3)
    df = spark.createDataFrame([(1, "abc"), (2, "abcd")], "id int, v string")
    out = apply_rules(df, TableRules("t", "db", {"v": [short]})).orderBy("id").collect()
    assert [r.failed_checks for r in out] == [[], ["v:short"]]


def test_fill_zero_keeps_blanks_and_other_values(spark):
    df = spark.createDataFrame([(1, None), (2, NAN), (3, -1.0), (4, 0.0)], "id int, v double")
    out = apply_rules(df, TableRules("t", "db", {"v": [fill_zero()]}), checks_column=None)
    assert [r.v for r in out.orderBy("id").collect()] == [0.0, 0.0, -1.0, 0.0]


def test_cleaning_is_idempotent_and_keeps_rows(spark):
    rows = [(1, None, -1.0), (2, "x", 2.0), (2, "x", 2.0), (3, "\t", None)]
    df = spark.createDataFrame(rows, "id int, name string, amount double")
    rules = TableRules("t", "db", {"name": [fill_unknown()], "amount": [not_null(), non_negative()]})
    once = apply_rules(df, rules)
    twice = apply_rules(once, rules)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == len(rows)


def test_events_log_the_value_that_a_fill_leaves(spark):
    df = spark.createDataFrame([(1, " "), (2, " Acme "), (3, None)], "id int, v string")
    events = audit_events(df, TableRules("t", "db", {"v": [fill_unknown()]})).orderBy("row_key").collect()
    assert [(e.status, e.value) for e in events] == [("success", "UNKNOWN"), ("passed", " Acme "), ("success", "UNKNOWN")]
    events = audit_events(df, TableRules("t", "db", {"v": [not_null()]})).orderBy("row_key").collect()
    assert [(e.status, e.value) for e in events] == [("failed", " "), ("passed", " Acme "), ("failed", None)]


def test_outcome_counts_equal_grouped_events(spark):
    rows = [(i, None if i % 3 == 0 else f"n{i}", float(i % 5 - 2)) for i in range(50)]
    df = spark.createDataFrame(rows, "id int, name string, amount double")
    rules = TableRules("t", "db", {"name": [not_null()], "amount": [not_null(), non_negative()]})
    events = audit_events(df, rules)
    assert events.count() == len(rows) * 3
    by_events = {(r.col, r.step, r.status): r["count"]
                 for r in events.groupBy("col", "step", "status").count().collect()}
    by_counts = {}
    for r in outcome_counts(df, rules).collect():
        key = (r.col, r.step, r.status)
        by_counts[key] = by_counts.get(key, 0) + r.events
    assert by_events == by_counts


def test_rule_compilation_stays_in_the_jvm(spark):
    df = spark.createDataFrame([(1, "a", 1.0)], "id int, v string, x double")
    rules = TableRules("t", "db", {"v": [not_null(), fill_unknown()], "x": [non_negative()]})
    plan = apply_rules(df, rules)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "EvalPython" not in plan
