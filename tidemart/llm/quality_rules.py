"""Quality rules that judge lines first and documents by what is left of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.llm.expressions import let, words_of

SYMBOLS = r"[#*$%&|<>]"
#: Lines of prose end in one of these, maybe inside closing quotes or brackets.
SENTENCE_END = r"""[.!?:;…。！？؟]["'”’»)\]]*\s*$"""
#: What sets items apart in menus and link lists, and the longest usual item.
SEPARATOR, ITEM = r"[|•»›→]", 40
#: Phrases of notices that sites repeat on every page.
BOILERPLATE = (r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookie (policy|settings)|"
               r"(uses|accept) cookies|enable javascript|lorem ipsum|subscribe to our|sign up for our)\b")
#: The longest usual notice that holds one of these phrases, in characters.
NOTICE = 120
#: Clusters of marks right after a word, as in shouted or scraped text.
MARKS = r"[!?#*$%&](?<=[^\s!?#*$%&].)[!?#*$%&]+"


def good_line(line: Column) -> Column:
    """Whether a line reads as prose.  Every test takes time in proportion to the line."""
    items = F.regexp_count(line, F.lit(SEPARATOR))
    menu = (items >= 3) & (F.char_length(line) <= ITEM * (items + 1))
    notice = line.rlike(BOILERPLATE) & (F.char_length(line) <= NOTICE * F.regexp_count(line, F.lit(BOILERPLATE)))
    marks = F.regexp_count(line, F.lit(MARKS))
    shouted = (marks >= 3) & (2 * marks >= F.size(words_of(line)))
    return line.rlike(SENTENCE_END) & ~menu & ~shouted & ~notice


def repeated_words(words: Column) -> Column:
    """Words that lie in three-word windows found twice or more in the text.

    Windows are compared by 64-bit hashes.  Only texts that repeat a window sort them.
    """
    def covered(windows: Column) -> Column:
        marked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(marked, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda e, k: F.coalesce(e["h"] == F.get(s, k - 1)["h"], F.lit(False))
                     | F.coalesce(e["h"] == F.get(s, k + 1)["h"], F.lit(False))), lambda e: e["i"])))
        return let(starts, lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3)))),
            F.lit(0), lambda total, n: total + n))

    windows = let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: F.slice(F.transform(
        hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2))),
        1, F.greatest(F.size(hashes) - 2, F.lit(0))))
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def check_quality(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5, max_lost: float = 0.5,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Clean every text line by line and judge the document by what it loses.

    A line is removed if it does not end like a sentence, is a menu or link list, is a site
    notice or marks half of its words.  Long lines that mention a notice or hold a few marks stay.  A document is kept unless it has fewer than
    ``min_words`` words, more than ``max_repeated`` of its words lie in repeated three-word
    windows, or more than ``max_lost`` of its characters lie in removed lines.

    Returns one row per input row: the id column, ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words``, ``base_failed`` (the first two rules), ``kept`` and ``text`` (the
    lines that stay).  A null text counts as empty and is not kept; ids may be null or
    repeated; other input columns are left out.
    """
    body = F.coalesce(F.col(text_column), F.lit(""))
    counts = let(words_of(body), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        repeated_words(words).cast("long").alias("n_repeat_words")))
    # Lines without a word are neither good nor bad: they stay and count for nothing.
    lines = let(F.split(body, "\n", -1), lambda lines: let(
        F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]")), lambda full: F.struct(
            (F.size(full) - F.size(F.array_distinct(full))).cast("long").alias("n_dup_lines"),
            F.char_length(F.array_join(full, "")).alias("chars"),
            F.filter(lines, lambda line: ~line.rlike(r"[^\x20\x09-\x0D]") | good_line(line)).alias("good"))))
    left = F.char_length(F.array_join(F.filter("lines.good", lambda x: x.rlike(r"[^\x20\x09-\x0D]")), ""))
    base_failed = ((F.col("counts.n_words") < min_words)
                   | (F.col("counts.n_repeat_words") > max_repeated * F.col("counts.n_words")))
    return (docs.select(F.col(id_column), F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                        counts.alias("counts"), lines.alias("lines"))
            .select(id_column, "counts.n_words", "counts.word_chars", "n_symbols", "lines.n_dup_lines",
                    "counts.n_repeat_words", base_failed.alias("base_failed"),
                    (~base_failed & (left >= (1 - max_lost) * F.col("lines.chars"))).alias("kept"),
                    F.array_join("lines.good", "\n").alias("text")))
