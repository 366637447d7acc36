"""Profiling operators on hand-built rows and against brute force."""

from __future__ import annotations

import random

import numpy as np
from tidemart.operators.quantiles import exact_quantiles


def test_exact_quantiles_match_numpy_with_hot_values_and_nan(spark):
    rng = random.Random(5)
    values = [rng.choice([7.0] * 30 + [rng.uniform(-50, 50) for _ in range(70)])
              for _ in range(3000)]
    rows = [(v,) for v in values] + [(None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "v double").repartition(7)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_quantiles(df, ["v"], probs, partitions=5)["v"]
    want = np.quantile(np.array(values), probs, method="linear")
    assert np.allclose(got, want)


def test_exact_quantiles_of_empty_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "v double")
    assert exact_quantiles(df, ["v"], [0.25])["v"] == [None]
