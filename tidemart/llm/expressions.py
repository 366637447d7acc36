"""Column expressions that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    return F.filter(F.split(text, WHITE_SPACE + "+"), lambda word: word != "")


BLOCK = 256                    # array elements that one running sum passes over
SPAN = "array<struct<start:int,end:int,found:string,part:string>>"


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches as structs of ``start``, ``end`` (code points, end
    exclusive), ``found`` and ``part`` (the given group).

    Places are running sums over short blocks of matches, so the time grows in proportion to
    their number.
    """
    def length(item: Column) -> Column:
        return F.char_length(item["gap"]) + F.char_length(item["found"])

    def placed(block: Column, begin: Column) -> Column:
        first = F.struct(begin.alias("at"), F.array().cast(SPAN).alias("spans"))

        def step(state: Column, item: Column) -> Column:
            end = state["at"] + length(item)
            span = F.struct((state["at"] + F.char_length(item["gap"])).alias("start"), end.alias("end"),
                            item["found"].alias("found"), item["part"].alias("part"))
            return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

        return F.aggregate(block, first, step, lambda state: state["spans"])

    def in_blocks(items: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")),
                             lambda n: F.slice(items, n * BLOCK + 1, F.lit(BLOCK)))
        # Each block begins where the ones before it end.
        return let(blocks, lambda b: F.flatten(F.zip_with(b, F.aggregate(b, F.array(F.lit(0)), lambda begins, block: (
            F.array_append(begins, F.element_at(begins, -1) + F.aggregate(
                block, F.lit(0), lambda total, item: total + length(item))))),
            lambda block, begin: F.when(block.isNotNull(), placed(block, begin)).otherwise(F.array().cast(SPAN)))))

    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    return let(found, lambda f: F.when(F.size(f) > 0, let(F.slice(F.arrays_zip(
        f.alias("found"), (parts if group else f).alias("part"), gaps.alias("gap")), 1, F.size(f)), in_blocks))
        .otherwise(F.array().cast(SPAN)))
