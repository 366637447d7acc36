"""Languages of documents, also of those that mix several.

Each language has a table of how often three-letter sequences occur in its words.  A
document is seen as words drawn from a mixture of languages: expectation maximisation
estimates what share of the words each language holds.  The languages with the largest
shares are then taken one after another, as long as each explains the words so much
better that it outweighs a penalty for one more language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16              # three-letter sequences are counted in so many buckets
BLOCK_CELLS = 1 << 22          # characters times languages scored at once
LONGEST_WORD = 20              # longer runs of letters are cut, as some languages write no spaces
STEPS = 12                     # of expectation maximisation
MOST_LANGUAGES = 2000          # keeps the table that every task receives below 0.6 GB
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def sequences(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each three-letter sequence within a word, its ends counting as a letter,
    and the number of the word that it belongs to."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    is_letter = letters()[codes]
    codes = np.concatenate([[0, 0], np.where(is_letter, codes, 0), [0]]).astype(np.uint32)
    here, before = codes[2:], codes[1:-1]
    two_before = np.where(before == 0, 0, codes[:-2])
    used = (here != 0) | (before != 0)
    mixed = here * np.uint32(0x9E3779B1) ^ before * np.uint32(0x85EBCA77) ^ two_before * np.uint32(0xC2B2AE3D)
    buckets = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x27D4EB2F) >> np.uint32(16)
    starts = (here != 0) & (before == 0)
    at = np.arange(len(here))
    within = at - np.maximum.accumulate(np.where(starts, at, 0))
    word = np.cumsum(starts | ((here != 0) & (within % LONGEST_WORD == 0) & (within > 0))) - 1
    return buckets[used], word[used]


def mixture(words: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages among each document's words, and the words' log
    likelihood under that mixture.

    ``words`` has a word's log likelihood per language, ``first`` each document's first word.
    """
    sizes = np.diff(np.append(first, len(words)))[:, None]
    most = words.max(axis=1, keepdims=True)
    likely = np.exp(words - most)
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(STEPS):
        joint = likely * np.repeat(shares, sizes[:, 0], axis=0)
        total = np.maximum(joint.sum(axis=1, keepdims=True), 1e-300)
        shares = np.add.reduceat(joint / total, first) / sizes
    joint = (likely * np.repeat(shares, sizes[:, 0], axis=0)).sum(axis=1)
    return shares, np.add.reduceat(np.log(np.maximum(joint, 1e-300)) + most[:, 0], first)


def choose(words: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Shares of the languages that each document is said to hold; zero for all others."""
    sizes = np.diff(np.append(first, len(words)))
    order = np.argsort(-mixture(words, first, np.ones((len(first), words.shape[1])))[0], axis=1, kind="stable")
    chosen = np.zeros((len(first), words.shape[1]))
    score = np.full(len(first), -np.inf)
    growing = np.arange(len(first))
    for count in range(1, words.shape[1] + 1):
        allowed = np.zeros((len(growing), words.shape[1]))
        np.put_along_axis(allowed, order[growing, :count], 1, axis=1)
        own = np.concatenate([np.arange(first[d], first[d] + sizes[d]) for d in growing])
        shares, fit = mixture(words[own], np.cumsum(sizes[growing]) - sizes[growing], allowed)
        fit -= penalty * count * np.log(sizes[growing] + 1)
        better = fit > score[growing]
        growing, shares, fit = growing[better], shares[better], fit[better]
        chosen[growing], score[growing] = shares, fit
        if not len(growing):
            break
    return chosen


def learn_sequences(labelled: DataFrame, sample: int, text_column: str,
                    language_column: str) -> tuple[list[str], np.ndarray]:
    """Languages in order, and each bucket's log probability in each of them."""
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).where(
        "text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().limit(MOST_LANGUAGES + 1).collect()}
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages")
    if not sizes:
        return [], np.zeros((BUCKETS, 0), np.float32)
    names = sorted(sizes)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, some in batch.groupby("lang"):
                found = np.zeros(BUCKETS, np.int64)
                for text in some["text"]:
                    found += np.bincount(sequences(text)[0], minlength=BUCKETS)
                at = np.flatnonzero(found)
                yield pd.DataFrame({"lang": language, "bucket": at, "n": found[at]})

    share = F.create_map(*(F.lit(x) for name in names for x in (name, min(1.0, sample / sizes[name]))))
    part = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000
    counts = (rows.where(part).mapInPandas(counted, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    table = np.full((BUCKETS, len(names)), 0.5)
    table[counts["bucket"], np.searchsorted(names, counts["lang"])] += counts["n"]
    # A letter lies in three sequences, so each of them carries a third of the evidence.
    return names, (np.log(table / table.sum(axis=0)) / 3).astype(np.float32)


def identify_languages(docs: DataFrame, labelled: DataFrame, sample: int = 5000, penalty: float = 1.0,
                       id_column: str = "doc_id", text_column: str = "text",
                       language_column: str = "lang") -> DataFrame:
    """Say which languages each document holds, learning them from ``labelled`` texts.

    Whole texts are judged; only their letters count.  Sequences are learned from about
    ``sample`` labelled documents per language (all, if fewer).  ``penalty`` is what one more
    language must gain in log likelihood, per logarithm of the number of words.

    Returns the id column, ``lang_pred`` (the language with the largest share), ``score``
    (that share, 0 to 1) and ``languages`` (all languages found, with their shares, largest
    first).  A text that is null, empty or without letters is ``und`` with a score of 0, and
    so is every text if nothing is labelled.  Ids may be null or repeated; other input
    columns are left out.
    """
    names, table = learn_sequences(labelled, sample, text_column, language_column)
    shared = docs.sparkSession.sparkContext.broadcast((names, table))

    def scored(texts: list[str]) -> Iterator[tuple[int, np.ndarray]]:
        """Word likelihoods of texts, a bounded number of characters at a time."""
        size = max(1, BLOCK_CELLS // max(len(names), 1))
        for at, text in enumerate(texts):
            for start in range(0, len(text), size):
                buckets, word = sequences(text[start:start + size])
                if len(word):
                    first = np.flatnonzero(np.diff(word, prepend=-1))
                    yield at, np.add.reduceat(shared.value[1][buckets], first)

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = max(1, BLOCK_CELLS // max(len(names), 1))
            block = batch["text"].str.len().cumsum() // size
            for _, some in batch.groupby(block, sort=False):
                result = pd.DataFrame({"doc": some["doc"], "lang_pred": UNKNOWN, "score": 0.0,
                                       "languages": [[]] * len(some)})
                parts = list(scored(some["text"].tolist())) if names else []
                if parts:
                    owner = np.repeat([at for at, _ in parts], [len(words) for _, words in parts])
                    first = np.flatnonzero(np.diff(owner, prepend=-1))
                    words = np.concatenate([words for _, words in parts]).astype(np.float64)
                    shares = choose(words, first, penalty)
                    order = np.argsort(-shares, axis=1, kind="stable")
                    known = owner[first]
                    best = np.take_along_axis(shares, order[:, :1], axis=1)[:, 0]
                    result.iloc[known, 1] = np.array(names, object)[order[:, 0]]
                    result.iloc[known, 2] = np.minimum(best, 1)
                    found = result["languages"].tolist()
                    for at, row, by_share in zip(known, shares, order, strict=True):
                        found[at] = [{"lang": names[k], "share": float(row[k])} for k in by_share if row[k] > 0]
                    result["languages"] = found
                yield result

    # As text, since pandas turns whole numbers beside nulls into floating ones.
    row_id = F.col(id_column).cast("string").alias("doc")
    return (docs.select(row_id, F.coalesce(F.col(text_column), F.lit("")).alias("text"))
            .mapInPandas(judged, "doc string, lang_pred string, score double, "
                                 "languages array<struct<lang: string, share: double>>")
            .select(F.col("doc").cast(docs.schema[id_column].dataType).alias(id_column), "lang_pred", "score",
                    "languages"))
