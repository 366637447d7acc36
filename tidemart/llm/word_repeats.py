"""Remove word sequences that an earlier document already holds.

Recompression makes the search local: in each document, runs of two equal words and then
pairs of neighbouring symbols are replaced by names that depend on nothing but the words
in them, so equal passages fall into equal phrases except within three words of their
ends.  Phrase starts with the least names are the anchors by which documents are
compared; names of longer stretches around a shared anchor then verify the repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.repeats import MAX, Names, Scheme, covered, mix, restored_id, with_repeats

MARGIN = 3          # words around a phrase start that decide that it is one
PHRASE = 4          # words in the longest phrase
CACHED_WORDS = 400_000


class WordHashes(dict):
    """64-bit hashes of words, kept for a bounded number of them."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def phrase_starts(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and names of the phrases that one round over runs and one over pairs give.

    Round one names runs of exactly two equal words (longer runs stay single words, since
    their length cannot be told from inside).  Round two splits all names into two classes
    and names each pair of a first-class and a second-class symbol.
    """
    same = np.zeros(len(words) + 1, bool)
    same[1:-1] = words[1:] == words[:-1]
    double = same[1:-1] & ~same[:-2] & ~same[2:]
    starts = np.flatnonzero(np.concatenate([[True], ~double]))
    names = words[starts]
    twice = np.concatenate([double, [False]])[starts]
    names = np.where(twice, mix(names + np.uint64(2)), names)
    second_class = mix(names) & np.uint64(1) > 0
    pair = ~second_class[:-1] & second_class[1:]
    following = np.concatenate([[False], pair])
    names[:-1][pair] = mix(names[:-1][pair] * np.uint64(3) + names[1:][pair])
    return starts[~following], names[~following]


def word_scheme(window: int) -> Scheme:
    """How to find repeated windows of this many words (eleven or more)."""
    if window < MARGIN + 2 * PHRASE:
        raise ValueError(f"a window needs at least {MARGIN + 2 * PHRASE} words")
    last = min((window + MARGIN) // 2, window - PHRASE - 1)
    core = window - last
    hashes = WordHashes()

    def symbols(text: bytes) -> np.ndarray:
        words = text.split()
        return np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))

    def priorities(words: np.ndarray) -> np.ndarray:
        ranks = np.full(len(words), MAX)
        starts, phrases = phrase_starts(words)
        inside = starts + core <= len(words)
        starts, phrases = starts[inside], phrases[inside]
        ranks[starts] = mix(phrases + Names(words)(starts, starts + core))
        return ranks

    def names(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return Names(words)(starts, starts + window)

    return Scheme(window, MARGIN, last, symbols, priorities, names, earlier_only=True)


def remove_repeated_words(docs: DataFrame, window: int = 13, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Remove every word in a ``window``-word sequence that starts in an earlier document.

    Words are runs of characters other than ASCII white space.  Sequences are judged on
    the input texts.  Returns one row per input row: the id column, ``n_words``,
    ``n_removed`` and ``text`` (the words that stay, joined by one space).  A null or empty
    text has no words and gives an empty text.  Rows that share an id are one document; a
    null id counts as later than all others.  Other input columns are left out.
    """
    scheme = word_scheme(window)

    def removed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, *runs in zip(batch["text"], batch["starts"], batch["sizes"], strict=True):
                words = text.split()
                n = len(words)
                if runs[0] is not None:
                    gone = covered(*runs, n, window)
                    words = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
                rows.append((n, n - len(words), b" ".join(words).decode("utf-8", "replace")))
            rows = pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])
            yield pd.concat([batch[["id"]].reset_index(drop=True), rows], axis=1)

    return (with_repeats(docs, F.col(id_column), F.col(text_column), scheme)
            .mapInPandas(removed, "id long, n_words long, n_removed long, text string")
            .select(restored_id(id_column), "n_words", "n_removed", "text"))
