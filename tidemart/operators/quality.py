"""Declarative data-quality rules compiled to native column expressions.

A table's rules are ordered chains, one per column.  Each rule is a
*validator* (checks a value and may replace it with its result), a
*transformer* (fills a value that needs it) or a *fallback* (recovers a value
after an earlier rule of its chain failed).  A chain stops at its first failure
or fill; later rules are logged as ``skipped``.

Chains compile at plan time into ``CASE WHEN`` expressions over the row, so a
whole table is cleaned in one projection inside whole-stage codegen, with no
shuffle and no Python per row.  The same compiled chains yield:

* the cleaned rows plus ``failed_checks`` (``Column:rule`` of every failed
  validator), with every row kept;
* one audit event per (row, bound rule), produced by ``inline`` on demand;
* outcome counts aggregated directly from the expressions, without exploding
  the events first.

Logged statuses: ``passed``, ``failed``, ``skipped``, ``success`` (a fill
replaced a missing value) and ``recovered`` (a fallback fired).  A fill that is
not needed logs ``passed`` and the chain goes on; ``strict_audit`` instead logs
it ``failed`` and stops the chain, as the original per-cell engine did.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DataType, NumericType, StringType

from tidemart.functions.text import is_missing, is_null_or_nan, strip_space

VALIDATOR = "validator"
TRANSFORMER = "transformer"
FALLBACK = "fallback"

STATUSES = ("passed", "failed", "skipped", "success", "recovered")

Expr = Callable[[Column, DataType], Column]


@dataclass(frozen=True)
class Rule:
    """One rule of a chain.

    ``condition(value, dtype)`` is the validator's pass test or the
    transformer's need-to-fill test.  ``result(value, dtype)`` is the value a
    passing validator, a firing transformer or a firing fallback leaves behind;
    ``None`` keeps the value.
    """

    name: str
    role: str
    condition: Expr | None = None
    result: Expr | None = None


# --- the built-in rules -----------------------------------------------------

def not_null() -> Rule:
    """Fails on NULL, NaN, and text that is empty or only white space."""
    return Rule("not_null", VALIDATOR, lambda c, t: ~is_missing(c, t))


def non_negative() -> Rule:
    """Fails below zero.  Zero passes; on numeric columns NULL and NaN pass;
    on text columns NULL and text that is not a number fail."""

    def condition(c: Column, dtype: DataType) -> Column:
        if isinstance(dtype, NumericType):
            return ~F.coalesce(c < 0, F.lit(False))
        number = strip_space(c.cast("string")).try_cast("double")
        return number.isNotNull() & ~(number < 0)

    return Rule("non_negative", VALIDATOR, condition)


def fill_unknown(token: str = "UNKNOWN") -> Rule:
    """Replaces a missing value (as ``not_null`` sees it) by ``token``."""
    return Rule("fill_unknown", TRANSFORMER, lambda c, t: is_missing(c, t),
                lambda c, t: F.lit(token))


def fill_zero() -> Rule:
    """Replaces NULL and NaN by zero of the column's type; blank text stays."""
    return Rule("fill_zero", TRANSFORMER, lambda c, t: is_null_or_nan(c, t),
                lambda c, t: F.lit(0).cast(t))


def fallback(value, name: str = "fallback") -> Rule:
    """After an earlier failure in the chain, sets ``value`` and recovers."""
    return Rule(name, FALLBACK, None, lambda c, t: F.lit(value).cast(t))


def validator(name: str, passes: Expr, result: Expr | None = None) -> Rule:
    """A custom validator; ``result`` (if given) replaces a passing value."""
    return Rule(name, VALIDATOR, passes, result)


def transformer(name: str, needed: Expr, result: Expr) -> Rule:
    """A custom transformer that fills values for which ``needed`` holds."""
    return Rule(name, TRANSFORMER, needed, result)


def pandas_validator(name: str, passes) -> Rule:
    """A validator from a vectorised pandas function ``passes(series) -> bool
    series``, for checks that column expressions cannot state.  It runs as an
    Arrow-batched pandas UDF; a missing answer counts as a failure."""
    @pandas_udf("boolean")
    def check(values: pd.Series) -> pd.Series:
        return pd.Series(passes(values), index=values.index).fillna(False).astype(bool)

    return validator(name, lambda c, t: check(c))


def email_shape() -> Rule:
    """Passes an address whose trimmed form holds exactly one ``@`` with text
    before it and a ``.`` after it; the result is the trimmed, lower-cased form."""
    shape = r"^[^@]+@[^@]*\.[^@]*$"
    return validator(
        "email_shape",
        lambda c, t: F.coalesce(strip_space(c).rlike(shape), F.lit(False)),
        lambda c, t: F.lower(strip_space(c)),
    )


# --- rule sets ---------------------------------------------------------------

@dataclass(frozen=True)
class TableRules:
    """The ordered rule chains of one table."""

    table_name: str
    db_name: str
    chains: Mapping[str, Sequence[Rule]]


@dataclass
class Step:
    col: str
    step: int
    rule: Rule
    before: Column
    after: Column
    status: Column
    failed: Column


@dataclass
class Chain:
    col: str
    dtype: DataType
    steps: list[Step] = field(default_factory=list)
    value: Column | None = None
    failed: Column | None = None
    recovered: Column | None = None
    filled: Column | None = None

    @property
    def cell_status(self) -> Column:
        return (F.when(self.failed & ~self.recovered, "dirty")
                .when(self.recovered, "recovered")
                .when(self.filled, "success")
                .otherwise("valid"))


def compile_chains(df: DataFrame, rules: TableRules, strict_audit: bool = False) -> list[Chain]:
    """Compile the chains bound to columns present in ``df``, in column order.

    Rules on columns the table does not have are ignored.
    """
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    chains = []
    for col in df.columns:
        if col not in rules.chains or not rules.chains[col]:
            continue
        dtype = dtypes[col]
        value = F.col(col)
        stopped = F.lit(False)
        failed = F.lit(False)
        recovered = F.lit(False)
        filled = F.lit(False)
        chain = Chain(col, dtype)
        for position, rule in enumerate(rules.chains[col], start=1):
            before = value
            if rule.role == VALIDATOR:
                ok = F.coalesce(rule.condition(value, dtype), F.lit(False))
                status = F.when(stopped, "skipped").when(ok, "passed").otherwise("failed")
                step_failed = ~stopped & ~ok
                if rule.result is not None:
                    value = F.when(~stopped & ok, rule.result(value, dtype)).otherwise(value)
                failed = failed | step_failed
                stopped = stopped | step_failed
            elif rule.role == TRANSFORMER:
                fires = F.coalesce(rule.condition(value, dtype), F.lit(False))
                status = (F.when(stopped, "skipped").when(fires, "success")
                          .otherwise("failed" if strict_audit else "passed"))
                step_failed = (~stopped & ~fires) if strict_audit else F.lit(False)
                value = F.when(~stopped & fires, rule.result(value, dtype)).otherwise(value)
                filled = filled | (~stopped & fires)
                stopped = stopped | (~stopped & (fires | F.lit(strict_audit)))
            elif rule.role == FALLBACK:
                fires = failed & ~recovered
                status = F.when(fires, "recovered").otherwise("skipped")
                step_failed = F.lit(False)
                value = F.when(fires, rule.result(value, dtype)).otherwise(value)
                recovered = recovered | fires
                stopped = stopped | fires
            else:
                raise ValueError(f"unknown rule role {rule.role!r}")
            chain.steps.append(Step(col, position, rule, before, value, status, step_failed))
        chain.value, chain.failed, chain.recovered, chain.filled = value, failed, recovered, filled
        chains.append(chain)
    return chains


def failed_checks_expr(chains: Sequence[Chain]) -> Column:
    """Array of ``Column:rule`` for failed validators that were not recovered."""
    items = [
        F.when(step.failed & ~chain.recovered, F.lit(f"{chain.col}:{step.rule.name}"))
        for chain in chains for step in chain.steps if step.rule.role == VALIDATOR
    ]
    if not items:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*items))


def apply_rules(df: DataFrame, rules: TableRules, checks_column: str | None = "failed_checks",
                strict_audit: bool = False) -> DataFrame:
    """Clean a table: every row kept, all columns in order, checked columns
    replaced by their chain results, plus the failed validators per row."""
    base = df.drop(checks_column) if checks_column and checks_column in df.columns else df
    chains = compile_chains(base, rules, strict_audit)
    by_col = {c.col: c for c in chains}
    out = [by_col[c].value.alias(c) if c in by_col else F.col(c) for c in base.columns]
    if checks_column:
        out.append(failed_checks_expr(chains).alias(checks_column))
    return base.select(*out)


def cell_statuses(df: DataFrame, rules: TableRules, suffix: str = "_status") -> DataFrame:
    """Cleaned table plus one cell-status column (valid, dirty, success,
    recovered) per checked column."""
    chains = compile_chains(df, rules)
    by_col = {c.col: c for c in chains}
    out = [by_col[c].value.alias(c) if c in by_col else F.col(c) for c in df.columns]
    out += [c.cell_status.alias(c.col + suffix) for c in chains]
    return df.select(*out)


def split_rejected(df: DataFrame, rules: TableRules,
                   checks_column: str = "failed_checks") -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): rejected rows failed at least one validator."""
    cleaned = apply_rules(df, rules, checks_column)
    accepted = cleaned.filter(F.size(checks_column) == 0).drop(checks_column)
    rejected = cleaned.filter(F.size(checks_column) > 0)
    return accepted, rejected


EVENT_COLUMNS = ("row_key", "col", "step", "role_type", "rule_name", "status", "value",
                 "db_name", "table_name")


def logged_value(step: Step) -> Column:
    before = step.before.cast("string")
    if step.rule.role != TRANSFORMER:
        return before
    return F.when(step.status == "success", step.after.cast("string")).otherwise(before)


def audit_events(df: DataFrame, rules: TableRules, strict_audit: bool = False,
                 only_failed: bool = False) -> DataFrame:
    """One event per row and bound rule.

    Rows are identified by their first column as text.  ``value`` is the cell as
    text: the new value where a transformer filled it, else as it was (NULL stays NULL).
    """
    chains = compile_chains(df, rules, strict_audit)
    row_key = F.col(df.columns[0]).cast("string")
    structs = []
    for chain in chains:
        for step in chain.steps:
            structs.append(F.struct(
                row_key.alias("row_key"),
                F.lit(chain.col).alias("col"),
                F.lit(step.step).alias("step"),
                F.lit(step.rule.role).alias("role_type"),
                F.lit(step.rule.name).alias("rule_name"),
                step.status.alias("status"),
                logged_value(step).alias("value"),
                F.lit(rules.db_name).alias("db_name"),
                F.lit(rules.table_name).alias("table_name"),
            ))
    if not structs:
        return df.sparkSession.createDataFrame([], EVENTS_SCHEMA)
    events = df.select(F.inline(F.array(*structs)))
    if only_failed:
        events = events.filter(F.col("status") == "failed")
    return events


EVENTS_SCHEMA = (
    "row_key string, col string, step int, role_type string, rule_name string, "
    "status string, value string, db_name string, table_name string"
)

OUTCOME_SCHEMA = (
    "table_name string, col string, step int, rule_name string, status string, events bigint"
)


def outcome_counts(df: DataFrame, rules: TableRules, strict_audit: bool = False) -> DataFrame:
    """Event counts per combination of step statuses, equal in total to
    grouping the audit events but without building them.

    Each row is reduced to the tuple of its step statuses and the table is
    grouped by that tuple.  Only a handful of distinct tuples exist, so the
    partial aggregation leaves a few rows per task and the shuffle is tiny.
    The tuples are unfolded into one row per (column, step): summing
    ``events`` over any grouping of these rows gives the event counts, and
    the events of one step add up to the table's rows.
    """
    chains = compile_chains(df, rules, strict_audit)
    steps = [(chain.col, step) for chain in chains for step in chain.steps]
    spark = df.sparkSession
    if not steps:
        return spark.createDataFrame([], OUTCOME_SCHEMA)
    codes = df.select(*[step.status.alias(f"_s{i}") for i, (_, step) in enumerate(steps)])
    combos = codes.groupBy(*codes.columns).agg(F.count(F.lit(1)).alias("_n"))
    return combos.select(F.inline(F.array(*[
        F.struct(F.lit(rules.table_name).alias("table_name"), F.lit(col).alias("col"),
                 F.lit(step.step).alias("step"), F.lit(step.rule.name).alias("rule_name"),
                 F.col(f"_s{i}").alias("status"), F.col("_n").alias("events"))
        for i, (col, step) in enumerate(steps)])))


def cleaning_counts(df: DataFrame, rules: TableRules) -> DataFrame:
    """One row: rows, failed cells (chains that failed and were not recovered)
    and filled cells (chains whose transformer replaced the value)."""
    chains = compile_chains(df, rules)
    failed = [F.when(c.failed & ~c.recovered, 1).otherwise(0) for c in chains]
    filled = [F.when(c.filled, 1).otherwise(0) for c in chains]

    def total(parts):
        if not parts:
            return F.lit(0).cast("long")
        expr = parts[0]
        for p in parts[1:]:
            expr = expr + p
        return F.sum(expr).cast("long")

    return df.agg(
        F.lit(rules.table_name).alias("table_name"),
        F.count(F.lit(1)).alias("rows_written"),
        F.coalesce(total(failed), F.lit(0).cast("long")).alias("failed_cells"),
        F.coalesce(total(filled), F.lit(0).cast("long")).alias("filled_cells"),
    )


def is_text(dtype: DataType) -> bool:
    return isinstance(dtype, StringType)
