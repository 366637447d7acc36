"""Find secrets: known shapes first, then long tokens that look random.

A long token is a candidate for a key or password in some encoding.  Three tests ask
whether its characters could be random draws from that encoding's alphabet: are they
spread evenly, do runs have the usual length, are neighbours unrelated.  Ordinary long
words, paths and names fail.  How small a probability counts as failing is set for each
encoding and length class over the whole corpus, so that few ordinary tokens are taken for
secrets (false-discovery rate); short tokens, which prove less, are judged apart from long
ones.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.llm.expressions import let, matches

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

#: Encodings by the characters that a token uses, their alphabets in order, and parts of the
#: alphabet that words use more or less often than random tokens do.
COMMON, RARE = "acdefhilmnorstu", "bgjkpqvwxyz"
ENCODINGS = (
    ("hex", r"^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef", (string.digits, "abcdef")),
    ("base36", r"^(?=.*[0-9])([0-9a-z]+|[0-9A-Z]+)$", string.ascii_lowercase + string.digits,
     (COMMON, RARE, string.digits)),
    ("base64", r"", string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
     (string.ascii_uppercase, COMMON, RARE, string.digits + "+/")),
)
DECIBELS = 300                 # probabilities are told apart down to 10 ** -30
SURELY_RANDOM = 2              # ordinary tokens hardly ever reach so small a depth
HARDLY_RANDOM = 20             # one random token in a hundred lies deeper
COVER = "\ufdd0"               # stands for each character of a span; no valid text holds it


def tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z`` (to about three digits)."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def chance(text: Column, alphabet: str, parts: tuple[str, ...]) -> Column:
    """Probability that such a text consists of independent even draws from the alphabet."""
    n, size = F.char_length(text).cast("double"), len(alphabet)
    values = F.transform(F.filter(F.split(text, ""), lambda c: c != ""),
                         lambda c: (F.instr(F.lit(alphabet), c) - 1).cast("double"))

    def total(items: Column) -> Column:
        return F.aggregate(items, F.lit(0.0), lambda a, x: a + x)

    def spread() -> Column:
        chi = sum(((n - F.char_length(F.translate(text, part, "")) - n * len(part) / size) ** 2 / (n * len(part) / size)
                   for part in parts), F.lit(0.0))
        # Wilson and Hilferty: the cube root of chi-squared is nearly normal.
        free = len(parts) - 1
        return tail((F.cbrt(chi / free) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free)))

    def runs(v: Column) -> Column:
        upper = F.size(F.filter(v, lambda x: x >= size / 2)).cast("double")
        lower = n - upper
        found = 1 + F.size(F.filter(F.transform(v, lambda x, i: (x >= size / 2) != (F.get(v, i + 1) >= size / 2)),
                                    lambda turns: turns))
        mean = 2 * upper * lower / n + 1
        spread = F.sqrt(F.greatest((mean - 1) * (mean - 2) / (n - 1), F.lit(1e-9)))
        return 2 * tail(F.abs(found - mean) / spread)

    def serial(v: Column) -> Column:
        centred = let(total(v) / n, lambda mean: F.transform(v, lambda x: x - mean))
        return let(centred, lambda d: 2 * tail(F.abs(
            total(F.transform(d, lambda x, i: x * F.coalesce(F.get(d, i + 1), F.lit(0.0))))
            / F.greatest(total(F.transform(d, lambda x: x * x)), F.lit(1e-9))) * F.sqrt(n)))

    return let(values, lambda v: F.least(F.lit(1.0), 3 * F.least(spread(), runs(v), serial(v))))


def tested(token: Column) -> Column:
    """A token's encoding and length class, and its probability of being random, in tenths
    of powers of ten below one."""
    def score(name: str, alphabet: str, parts: tuple[str, ...], text: Column) -> Column:
        likely = F.greatest(chance(text, alphabet, parts), F.lit(1e-40))
        depth = F.least(F.lit(DECIBELS), F.floor(-10 * F.log10(likely)))
        group = F.concat(F.lit(name + ":"), F.floor(F.log2(F.char_length(text))).cast("string"))
        return F.struct(group.alias("group"), depth.cast("int").alias("depth"))

    hexadecimal, base36, base64 = ENCODINGS
    return (F.when(token.rlike(hexadecimal[1]), score(hexadecimal[0], *hexadecimal[2:], F.lower(token)))
            .when(token.rlike(base36[1]), score(base36[0], *base36[2:], F.lower(token)))
            .otherwise(score(base64[0], *base64[2:], F.translate(token, "-_", "+/"))))


def kind_spans(text: Column, pattern: str, kind: str, least: int = 0) -> Column:
    """Spans of one kind; ``least``: the second group needs so many characters."""
    found = matches(text, pattern, 2 if least else 0)
    if least:
        found = F.filter(found, lambda m: F.char_length(m["part"]) >= least)
    return F.transform(found, lambda m: F.struct(m["start"], F.lit(KINDS.index(kind)).alias("kind"), m["end"]))


def random_depths(tokens: DataFrame, rate: float) -> dict[str, int]:
    """For each group of tokens, the greatest depth at which they count as random.

    Random tokens spread over the depths in a known way, and those at the least depths are
    nearly all random.  So their number tells how many random tokens to expect down to any
    depth; what is found beyond that is ordinary text.  The depth is the greatest at which
    ordinary tokens make up at most ``rate`` of what is taken for random (false-discovery
    rate), and never one that random tokens hardly reach.  The result has a row per encoding and length class.
    """
    # The least of three independent probabilities, times three.
    share = F.pow(1 - F.pow(F.lit(10.0), -(F.col("depth") + 1) / 10) / 3, F.lit(3.0))
    surely = F.max(F.when(F.col("depth") <= SURELY_RANDOM, F.col("found") / share))
    by_depth = Window.partitionBy("group").orderBy("depth")
    counts = tokens.groupBy("group", "depth").count().withColumn("found", F.sum("count").over(by_depth))
    expected = surely.over(Window.partitionBy("group")) * share
    passed = counts.withColumn("expected", expected).where(
        (F.col("found") - F.col("expected") <= rate * F.col("found")) & (F.col("depth") <= HARDLY_RANDOM))
    return {r["group"]: r["most"] for r in passed.groupBy("group").agg(F.max("depth").alias("most")).collect()}


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def covered(text: Column, pattern: str, chosen: Column | None = None) -> Column:
    """The text with every character of the matches replaced by ``COVER``, or only of those
    for which the array ``chosen`` holds true."""
    def written(piece: Column) -> Column:
        hidden = F.repeat(F.lit(COVER), F.char_length(piece["found"]))
        shown = hidden if chosen is None else F.when(piece["chosen"], hidden).otherwise(piece["found"])
        return F.concat(piece["gap"], F.when(piece["found"].isNull(), "").otherwise(shown))

    flags = [] if chosen is None else [chosen.alias("chosen")]
    return let(text, lambda t: F.array_join(F.transform(F.arrays_zip(
        F.split(t, pattern, -1).alias("gap"), F.regexp_extract_all(t, F.lit(pattern), F.lit(0)).alias("found"),
        *flags), written), ""))


def find_secrets(docs: DataFrame, rate: float = 0.1, mask: str = "[secret]", id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Find and mask secrets in whole texts.

    Kinds: ``assign`` (a password, token or key that is given a value of six or more
    characters), ``access`` (access key ids), ``hex`` (24 or more hex digits) and
    ``random`` (other tokens of 20 or more characters that pass for random; ``rate`` is the
    share of ordinary tokens that is accepted among them).

    Returns one row per input row: the id column, ``n_assign``, ``n_access``, ``n_hex``,
    ``n_random``, ``known`` (spans of the first three kinds, as kind:start:end in code
    points, comma-joined, by start and kind), ``spans`` (all spans, likewise) and ``text``
    (masked).  A null text counts as empty; ids may be null or repeated; other input columns
    are left out.
    """
    body = F.coalesce(F.col(text_column), F.lit(""))
    tokens = (docs.select(F.explode(F.regexp_extract_all(body, F.lit(TOKEN), F.lit(0))).alias("token"))
              .select(tested(F.col("token")).alias("t")).select("t.*"))
    depths = random_depths(tokens, rate)
    limits = F.create_map(*[F.lit(x) for pair in (depths or {"": 0}).items() for x in pair])

    def looks_random(token: Column) -> Column:
        return ~F.contains(token, F.lit(COVER)) & let(tested(token), lambda t: (
            t["depth"] <= F.coalesce(F.try_element_at(limits, t["group"]), F.lit(-1))))

    text = F.col("text")
    known = F.sort_array(F.concat(kind_spans(text, ASSIGN, "assign", 6), kind_spans(text, ACCESS, "access"),
                                  kind_spans(text, HEX, "hex")))
    # Key ids and digits may run into the name of a password; what is left of them goes too.
    given = F.transform(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)), lambda value: F.char_length(value) >= 6)
    cover = covered(text, ASSIGN, given)
    cover = covered(covered(cover, f"{ACCESS}|AKIA[A-Z0-9]*(?={COVER})"), f"{HEX}|[0-9a-f]{{23}}(?={COVER})")
    # Tokens that touch a known span hold covered characters.
    token = TOKEN.replace("[", f"[{COVER}")
    judged = F.transform(matches(F.col("cover"), token), lambda m: F.struct(
        m["start"], F.lit(KINDS.index("random")).alias("kind"), m["end"], looks_random(m["found"]).alias("random")))
    added = F.transform(F.filter("judged", lambda m: m["random"]), lambda m: F.struct(m["start"], m["kind"], m["end"]))
    hidden = F.when(F.size("added") > 0, covered(F.col("cover"), token, F.col("judged.random"))).otherwise(
        F.col("cover"))
    safe = F.when(F.size("spans") > 0, F.regexp_replace(hidden, f"{COVER}+", mask)).otherwise(text)

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return (docs.select(F.col(id_column), body.alias("text")).withColumn("known", known)
            .withColumn("cover", F.when(F.size("known") > 0, cover).otherwise(text))
            .withColumn("judged", judged).withColumn("added", added)
            .withColumn("spans", F.sort_array(F.concat("known", "added")))
            .select(id_column, *map(number, KINDS), listed(F.col("known")).alias("known"),
                    listed(F.col("spans")).alias("spans"), safe.alias("text")))
