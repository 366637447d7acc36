"""Exact quantiles that scale: range-partitioned ranks instead of one task
holding every value.

Spark's exact ``percentile`` merges all distinct values of a column in a single
task.  Here the values are first counted per distinct value (partial
aggregation collapses hot values), range-partitioned and sorted by value, and
checkpointed so partition ids are stable.  Per-partition totals (one small row
per partition and column) give each partition's starting rank; a pandas pass
over each sorted partition then emits only the few values that sit at the
requested ranks.  Quantiles use linear interpolation between order statistics
at position ``p x (n - 1)``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.session import ensure_checkpoint_dir


def _ranks_needed(n: int, probs: Sequence[float]) -> list[int]:
    ranks = set()
    for p in probs:
        pos = p * (n - 1)
        ranks.add(int(math.floor(pos)))
        ranks.add(int(math.ceil(pos)))
    return sorted(ranks)


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    partitions: int | None = None) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles of numeric columns, ignoring NULL and NaN.

    Returns ``{column: [q(p) for p in probs]}``; a column with no values gives
    NULLs.  The result is a few numbers per column; the values themselves stay
    on the executors.
    """
    found = exact_quantiles_of_tables([(df, list(columns))], probs, partitions)
    return {c: found[(0, c)] for c in columns}


def exact_quantiles_of_tables(tables: Sequence[tuple[DataFrame, Sequence[str]]],
                              probs: Sequence[float], partitions: int | None = None
                              ) -> dict[tuple[int, str], list[float | None]]:
    """``exact_quantiles`` for columns of several tables in one pass.

    The columns of all tables are ranked together, so one range partitioning,
    one checkpoint and one pandas pass serve them all.  Keys of the result are
    (table index, column).
    """
    labels = [(t, c) for t, (_, cols) in enumerate(tables) for c in cols]
    if not labels:
        return {}
    spark = tables[0][0].sparkSession
    ensure_checkpoint_dir(spark)
    frames = []
    cid = 0
    for df, cols in tables:
        if not cols:
            continue
        pairs = F.array(*[F.struct(F.lit(cid + i).alias("cid"), F.col(c).cast("double").alias("v"))
                          for i, c in enumerate(cols)])
        frames.append(df.select(F.inline(pairs)))
        cid += len(cols)
    values = frames[0]
    for f in frames[1:]:
        values = values.unionByName(f)
    values = values.filter(F.col("v").isNotNull() & ~F.isnan("v"))
    counts = values.groupBy("cid", "v").agg(F.count(F.lit(1)).alias("w"))
    ranked = (counts.repartitionByRange(*([partitions] if partitions else []), "cid", "v")
              .sortWithinPartitions("cid", "v")
              .checkpoint(eager=True))

    per_part = (ranked.groupBy(F.spark_partition_id().alias("pid"), "cid")
                .agg(F.sum("w").alias("w")).collect())
    totals: dict[int, int] = {}
    offsets: dict[tuple[int, int], int] = {}
    for row in sorted(per_part, key=lambda r: (r["cid"], r["pid"])):
        offsets[(row["pid"], row["cid"])] = totals.get(row["cid"], 0)
        totals[row["cid"]] = totals.get(row["cid"], 0) + row["w"]
    wanted = {cid: _ranks_needed(n, probs) for cid, n in totals.items() if n > 0}

    def pick(batches):
        pid = TaskContext.get().partitionId()
        running: dict[int, int] = {}
        for batch in batches:
            cids = batch["cid"].to_numpy()
            weights = batch["w"].to_numpy().astype("int64")
            vals = batch["v"].to_numpy()
            out_cid, out_rank, out_v = [], [], []
            for cid in np.unique(cids):
                cid = int(cid)
                mask = cids == cid
                w, v = weights[mask], vals[mask]
                base = running.get(cid, offsets.get((pid, cid), 0))
                ends = base + np.cumsum(w)
                running[cid] = int(ends[-1])
                for r in wanted.get(cid, ()):
                    if base <= r < ends[-1]:
                        idx = int(np.searchsorted(ends, r, side="right"))
                        out_cid.append(cid)
                        out_rank.append(r)
                        out_v.append(float(v[idx]))
            yield pd.DataFrame({"cid": pd.Series(out_cid, dtype="int32"),
                                "rank": pd.Series(out_rank, dtype="int64"),
                                "v": pd.Series(out_v, dtype="float64")})

    picked = ranked.mapInPandas(pick, "cid int, rank long, v double").collect()
    at = {(r["cid"], r["rank"]): r["v"] for r in picked}
    result: dict[tuple[int, str], list[float | None]] = {}
    for cid, label in enumerate(labels):
        n = totals.get(cid, 0)
        if n == 0:
            result[label] = [None for _ in probs]
            continue
        qs = []
        for p in probs:
            pos = p * (n - 1)
            lo, hi = int(math.floor(pos)), int(math.ceil(pos))
            v_lo, v_hi = at[(cid, lo)], at[(cid, hi)]
            qs.append(v_lo + (pos - lo) * (v_hi - v_lo))
        result[label] = qs
    return result
