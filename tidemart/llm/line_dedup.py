"""Remove runs of lines that the corpus holds earlier, keeping the first copy.

The lines of all documents form sequences of line ids.  Prefix doubling ranks their
suffixes by ever longer prefixes: one line, two, four and so on, each rank naming the pair
of ranks it joins.  Two overlapping ranks name a run of any length.  A repeated run with
enough words is covered by the shortest such runs that start or end at its lines, so these
are compared throughout the corpus, and all but the earliest of equal ones are copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.llm.expressions import let, words_of
from tidemart.session import ensure_checkpoint_dir

LAST = 2**63 - 1               # stands for a missing id


def shortest_runs(words: Column, min_words: int) -> Column:
    """The shortest runs of ``min_words`` words that start or end at each line, as structs of
    ``start`` and ``n`` (lines), given the number of words in every line."""
    def needed(lines: Column) -> Column:
        state = F.aggregate(lines, F.struct(F.lit(0).alias("words"), F.lit(0).alias("n")), lambda s, w: F.when(
            s["words"] >= min_words, s).otherwise(F.struct((s["words"] + w).alias("words"), (s["n"] + 1).alias("n"))))
        return let(state, lambda s: F.when(s["words"] >= min_words, s["n"]))

    def run(start: Column, n: Column) -> Column:
        return F.struct(start.alias("start"), n.alias("n"))

    def both(ahead: Column) -> Column:
        ending = F.transform(words, lambda _, i: let(needed(F.reverse(F.slice(
            words, F.greatest(i + 2 - min_words, F.lit(1)), F.least(i + 1, F.lit(min_words))))), lambda n: run(i - n + 1, n)))
        return F.concat(F.filter(F.transform(ahead, lambda n, i: run(i, n)), lambda r: r["n"].isNotNull()),
                        F.filter(ending, lambda r: r["n"] != F.get(ahead, r["start"])))

    return let(F.transform(words, lambda _, i: needed(F.slice(words, i + 1, F.lit(min_words)))), both)


def named_runs(lines: Column, min_words: int) -> Column:
    """``shortest_runs`` of a document's lines, each with a ``name`` that equal runs share."""
    def doubled(ranks: Column, step: Column) -> Column:
        return F.array_append(ranks, let(F.element_at(ranks, -1), lambda last: F.transform(
            last, lambda rank, i: F.xxhash64(rank, F.get(last, i + step)))))

    def named(ranks: Column, run: Column) -> Column:
        level = F.char_length(F.bin(run["n"])) - 1          # the largest power of two within the run
        last = run["start"] + run["n"] - F.pow(F.lit(2), level).cast("int")
        name = let(F.get(ranks, level), lambda rank: F.xxhash64(run["n"], F.get(rank, run["start"]), F.get(rank, last)))
        return F.struct(name.alias("name"), run["start"].alias("start"), run["n"].alias("n"))

    steps = F.array(*[F.lit(1 << k) for k in range(min_words.bit_length() - 1)]).cast("array<int>")
    ranks = F.aggregate(steps, F.array(F.transform(lines, lambda line: F.xxhash64(line))), doubled)
    words = F.transform(lines, lambda line: F.size(words_of(line)))
    return let(ranks, lambda ranks: F.transform(
        let(words, lambda words: shortest_runs(words, min_words)), lambda run: named(ranks, run)))


def repeated_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """``key`` and ``gone`` (places of lines to remove) of documents with later copies.

    ``docs`` has ``key`` (document), ``id`` (its place in the corpus) and ``text``.  Places
    count lines with a word only.  A line is removed if it lies in any run of at least
    ``min_words`` words that starts earlier in the corpus.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    full = F.filter(F.split("text", "\n", -1), has_word)
    # A reliable copy: names cost far more than they take up, and two steps read them.
    runs = (docs.select("key", "id", F.explode(let(full, lambda lines: named_runs(lines, min_words))).alias("run"))
            .select("key", "id", "run.*").checkpoint())
    here = F.struct("id", "start")
    shared = runs.groupBy("name").agg(F.min(here).alias("earliest"), F.count("*").alias("copies")).where("copies > 1")
    gone = F.array_distinct(F.flatten(F.transform(
        F.collect_set(F.struct("start", "n")), lambda run: F.sequence(run["start"], run["start"] + run["n"] - 1))))
    return runs.join(shared, "name").where(here > F.col("earliest")).groupBy("key").agg(gone.alias("gone"))


def has_word(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def lines_without(lines: Column, gone: Column) -> Column:
    """The lines other than those whose places among the lines with a word are ``gone``."""
    places = F.sequence(F.lit(0), F.size(lines) - 1)
    full = F.filter(places, lambda i: has_word(F.get(lines, i)))
    left = let(full, lambda full: F.array_except(places, F.transform(gone, lambda g: F.get(full, g))))
    return F.transform(left, lambda i: F.get(lines, i))


def remove_repeated_lines(docs: DataFrame, min_words: int = 20, id_column: str = "doc_id",
                          text_column: str = "text", order_column: str | None = None) -> DataFrame:
    """Delete every run of lines that starts earlier in the corpus, by id and line number.

    Runs of at least ``min_words`` words count; the earliest copy stays, also within one
    document.  Lines without a word stay and do not interrupt a run.  Returns one row per
    input row: the id column, ``n_lines``, ``n_removed`` and ``text`` (the other lines).  A
    null text counts as empty.  A null id counts as the last; rows with the same id and text
    are judged alike.  Other input columns are left out.  If another column puts documents in
    order, ``order_column`` names it, and the id may be of any type.
    """
    body = F.coalesce(F.col(text_column), F.lit(""))
    docs = docs.select(F.xxhash64(id_column, text_column).alias("key"), F.col(id_column).alias("own_id"),
                       F.coalesce(F.col(order_column or id_column).cast("long"), F.lit(LAST)).alias("id"), body.alias("text"))
    gone = repeated_lines(docs, min_words)
    kept = let(F.split("text", "\n", -1), lambda lines: F.when(F.col("gone").isNull(), lines).otherwise(
        lines_without(lines, F.col("gone"))))
    return (docs.join(gone, "key", "left")
            .select(F.col("own_id").alias(id_column), F.size(F.split("text", "\n", -1)).cast("long").alias("n_lines"),
                    F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
                    F.array_join(kept, "\n").alias("text")))
