"""Remove byte strings that the corpus holds more than once.

A suffix array would list every position of the corpus; prefix doubling builds it by
sorting positions by the ranks of ever longer prefixes.  For "does this string start
elsewhere" only positions whose rank is shared matter, and only up to the threshold, so
the work shrinks fast: ranks of half the threshold are compared first, on the positions
that content selects; positions with a unique rank drop out, and passages that repeat
with all their surroundings are settled at once.  The rest are compared by pairs of ranks,
their own and that of the position half a threshold further on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.repeats import Names, Scheme, covered, mix, restored_id, with_repeats

BYTE_NUMBERS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def byte_scheme(threshold: int) -> Scheme:
    """How to find repeated strings of this many bytes (an even number)."""
    if threshold < 2 or threshold % 2:
        raise ValueError("the threshold must be even")
    half = threshold // 2

    def symbols(text: bytes) -> np.ndarray:
        return BYTE_NUMBERS[np.frombuffer(text, np.uint8)]

    def ranks(text: np.ndarray) -> np.ndarray:
        return Names(text).all_of(half)

    def doubled(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        rank = ranks(text)
        return mix(rank[starts] * np.uint64(3) + rank[starts + half])

    return Scheme(threshold, 0, half, symbols, ranks, doubled, earlier_only=False)


def remove_repeated_bytes(docs: DataFrame, threshold: int = 400, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Remove every byte in a ``threshold``-byte string that also starts anywhere else.

    Texts are taken as UTF-8; strings lie within one row, may overlap and are judged on
    the input.  All copies go, the first included.  Returns one row per input row: the id
    column, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``
    (the other bytes; a cut can fall inside a character, so this is binary).  A null text
    counts as empty; ids may be null or repeated.  Other input columns are left out.
    """
    scheme = byte_scheme(threshold)

    def removed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, *runs in zip(batch["text"], batch["starts"], batch["sizes"], strict=True):
                if runs[0] is None:
                    rows.append((len(text), 0, 0, text))
                    continue
                gone = covered(*runs, len(text), threshold)
                runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                rows.append((len(text), len(text) - len(kept), runs, kept))
            rows = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            yield pd.concat([batch[["id"]].reset_index(drop=True), rows], axis=1)

    return (with_repeats(docs, F.col(id_column), F.col(text_column), scheme)
            .mapInPandas(removed, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .select(restored_id(id_column), "n_bytes", "n_removed", "n_spans", "kept"))
