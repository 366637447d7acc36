"""The compiled rule chains against a plain-Python model on generated rows."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemart.operators.quality import (TableRules, audit_events, fallback, fill_unknown,
                                        non_negative, not_null, pandas_validator)

BLANKS = ["", " ", "\t", " ", "　 "]


def _missing_text(v):
    return v is None or v.strip() == ""


def _missing_number(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def model(name, amount):
    """Statuses of the chains name: [fill_unknown], amount: [not_null,
    non_negative, fallback] written out directly."""
    out = [("name", 1, "success" if _missing_text(name) else "passed")]
    if _missing_number(amount):
        out += [("amount", 1, "failed"), ("amount", 2, "skipped"), ("amount", 3, "recovered")]
    elif amount < 0:
        out += [("amount", 1, "passed"), ("amount", 2, "failed"), ("amount", 3, "recovered")]
    else:
        out += [("amount", 1, "passed"), ("amount", 2, "passed"), ("amount", 3, "skipped")]
    return out


names = st.one_of(st.none(), st.sampled_from(BLANKS), st.text(max_size=6))
amounts = st.one_of(st.none(), st.just(float("nan")), st.floats(-5, 5, allow_nan=False))
rows = st.lists(st.tuples(names, amounts), min_size=1, max_size=40)


@settings(max_examples=5, deadline=None)
@given(rows)
def test_chains_match_the_model(spark, generated):
    data = [(i, n, a) for i, (n, a) in enumerate(generated)]
    df = spark.createDataFrame(data, "id int, name string, amount double")
    rules = TableRules("t", "db", {"name": [fill_unknown()],
                                   "amount": [not_null(), non_negative(), fallback(0.0)]})
    events = audit_events(df, rules).collect()
    assert len(events) == len(data) * 4
    got = sorted((int(e.row_key), e.col, e.step, e.status) for e in events)
    want = sorted((i, c, s, status) for i, n, a in data for c, s, status in model(n, a))
    assert got == want


def test_pandas_validator(spark):
    even = pandas_validator("even", lambda s: s % 2 == 0)
    df = spark.createDataFrame([(1, 2), (2, 3), (3, None)], "id int, v int")
    events = audit_events(df, TableRules("t", "db", {"v": [even]})).orderBy("row_key").collect()
    assert [e.status for e in events] == ["passed", "failed", "failed"]
