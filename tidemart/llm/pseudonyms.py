"""Replace personal data by pseudonyms of the same format.

Numbers and dates that pass their own checks (a card number's check digit, a possible date,
an address within range) are permuted within their format by a keyed Feistel network.  It
maps different values to different values, and equal values to equal ones in every document,
so records stay linked while the originals cannot be told without the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.llm.expressions import let

ROUNDS = 8
DIGITS, LETTERS = "0123456789", "abcdefghijklmnopqrstuvwxyz"
#: Symbols permuted as one number; two halves of it each fit a long.
BLOCK = {DIGITS: 18, LETTERS: 12}
#: Dates from 1900 to 2099, and two factors whose product is little more than their count.
FIRST_DAY, DAYS, DAY_FACTORS = "1900-01-01", 73049, (271, 270)

OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = rf"(?:{OCTET}\.){{3}}{OCTET}(?![\d.]*\d)"
DATE = r"(?:(?:19|20)\d\d-\d\d-\d\d|\d\d[./]\d\d[./](?:19|20)\d\d)(?!\d)"
SOCIAL = r"\d{3}-\d\d-\d{4}(?![\d-])"
PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]?\d{3,4}[ .-]\d{3,4}(?![\d-])"
CARD = r"\d(?:[ -]?\d){12,18}(?![\d-])"
START = r"(?<![\w.+-])"
#: Numbers in a row, in which a card number may stand beside a date, a code or a year.
NUMBERS = START + r"\d(?:[ -]?\d){12,}+"
#: A card number among other numbers: an issuer's first digits, and no group of one or two digits.
INNER_CARD = r"(?<!\d)(?=[3-6]\d{3}|2[2-7]\d\d)(?=(\d(?:(?:[ -](?=\d{3}))?\d){%d}(?!\d)))"


def shuffled(low: Column, high: Column, lows: Column, highs: Column, key: str, use: str) -> Column:
    """Permute the pairs of a number below ``lows`` and one below ``highs``."""
    def noise(n: Column, value: Column, below: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(use), lows, highs, n, value), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % below

    def swap(state: Column, n: Column) -> Column:
        even = n % 2 == 0
        return F.struct(
            F.when(even, (state["low"] + noise(n, state["high"], lows)) % lows).otherwise(state["low"]).alias("low"),
            F.when(even, state["high"]).otherwise((state["high"] + noise(n, state["low"], highs)) % highs).alias("high"))

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))),
                       F.struct(low.cast("long").alias("low"), high.cast("long").alias("high")), swap)


def permuted(text: Column, alphabet: str, key: str, use: str) -> Column:
    """Permute the strings over an alphabet that have this length, block by block."""
    base, size = len(alphabet), BLOCK[alphabet]

    def number(part: Column) -> Column:
        return F.aggregate(F.filter(F.split(part, ""), lambda c: c != ""), F.lit(0).cast("long"),
                           lambda n, c: n * base + (F.instr(F.lit(alphabet), c) - 1))

    def spelled(value: Column, length: Column) -> Column:
        digits = F.aggregate(F.array_repeat(F.lit(0), length), F.struct(value.alias("rest"), F.lit("").alias("text")),
                             lambda s, _: F.struct(F.floor(s["rest"] / base).alias("rest"), F.concat(
                                 F.substring(F.lit(alphabet), (s["rest"] % base + 1).cast("int"), F.lit(1)), s["text"]).alias("text")))
        return digits["text"]

    def block(part: Column) -> Column:
        length = F.char_length(part)
        half = F.floor(length / 2).cast("int")
        rest = length - half
        turned = shuffled(number(F.substring(part, F.lit(1), half)), number(F.substring(part, half + 1, rest)),
                          F.pow(F.lit(base), half).cast("long"), F.pow(F.lit(base), rest).cast("long"), key, use)
        return let(turned, lambda t: F.concat(spelled(t["low"], half), spelled(t["high"], rest)))

    starts = F.sequence(F.lit(0), F.floor((F.char_length(text) - 1) / size).cast("int"))
    return F.when(text == "", text).otherwise(F.array_join(F.transform(
        starts, lambda i: let(F.substring(text, i * size + 1, F.lit(size)), block)), ""))


def refilled(form: Column, alphabet: str, symbols: Column) -> Column:
    """``form`` with its symbols of an alphabet replaced, in order."""
    state = F.aggregate(F.filter(F.split(form, ""), lambda c: c != ""),
                        F.struct(F.lit(1).alias("at"), F.lit("").alias("text")), lambda s, c: let(
                            F.instr(F.lit(alphabet), c) > 0, lambda own: F.struct(
                                (s["at"] + own.cast("int")).alias("at"), F.concat(s["text"], F.when(
                                    own, F.substring(symbols, s["at"], F.lit(1))).otherwise(c)).alias("text"))))
    return state["text"]


def check_digit(digits: Column) -> Column:
    """The digit that makes a number pass the Luhn check."""
    total = F.aggregate(F.transform(F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""), lambda c, i: let(
        c.cast("int") * (2 - i % 2), lambda n: n - F.when(n > 9, 9).otherwise(0))), F.lit(0), lambda a, n: a + n)
    return ((10 - total % 10) % 10).cast("string")


def is_card(number: Column) -> Column:
    """Whether the digits of a number pass the Luhn check."""
    digits = F.regexp_replace(number, r"\D", "")
    return check_digit(F.substring(digits, F.lit(1), F.char_length(digits) - 1)) == F.substring(digits, -1, 1)


def personal(text: Column) -> Column:
    """A pattern of the personal data in a text.  A pattern cannot tell card numbers from other
    digits beside them, so it names those that pass their check."""
    def valid(numbers: Column) -> Column:
        inner = [F.regexp_extract_all(numbers, F.lit(INNER_CARD % (n - 1)), F.lit(1)) for n in range(19, 12, -1)]
        return F.array_distinct(F.filter(F.concat(F.regexp_extract_all(numbers, F.lit(START + CARD), F.lit(0)), *inner), is_card))

    first, last = rf"{EMAIL}|{START}(?:{ADDRESS}|{DATE}|{SOCIAL})|", rf"{START}{PHONE}|\+\d{{7,15}}(?!\d)"
    cards = let(F.array_join(F.regexp_extract_all(text, F.lit(NUMBERS), F.lit(0)), "\n"), lambda numbers: F.when(
        numbers != "", valid(numbers)).otherwise(F.array().cast("array<string>")))
    return let(cards, lambda cards: F.when(F.size(cards) == 0, F.lit(first + last)).otherwise(F.concat(
        F.lit(first + rf"(?:{START}|(?<=\d-))(?=\d)(?:"), F.array_join(cards, "|"), F.lit(r")(?!\d|-(?!\d))|" + last))))


def pseudonym(found: Column, key: str) -> Column:
    """The replacement of one match; what fails its check as a number or date stays."""
    digits = F.regexp_replace(found, r"\D", "")
    payload = F.substring(digits, F.lit(1), F.char_length(digits) - 1)
    card = let(permuted(payload, DIGITS, key, "card"),
               lambda new: refilled(found, DIGITS, F.concat(new, check_digit(new))))

    name = F.lower(F.substring_index(found, "@", 1))
    email = F.concat(let(name, lambda n: refilled(
        refilled(n, LETTERS, permuted(F.regexp_replace(n, "[^a-z]", ""), LETTERS, key, "email")),
        DIGITS, permuted(F.regexp_replace(n, r"\D", ""), DIGITS, key, "email"))), F.lit("@"), F.substring_index(found, "@", -1))

    octets = F.transform(F.split(found, r"\."), lambda x: x.cast("long"))
    pair = F.lit(65536).cast("long")
    address = let(shuffled(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], pair, pair, key, "address"),
                  lambda t: F.concat_ws(".", F.floor(t["low"] / 256), t["low"] % 256, F.floor(t["high"] / 256), t["high"] % 256))

    iso = F.substring(found, 5, 1) == "-"
    day = F.datediff(F.try_to_timestamp(F.regexp_replace(found, "[/.]", "-"), F.when(iso, "yyyy-MM-dd").otherwise("dd-MM-yyyy"))
                     .cast("date"), F.lit(FIRST_DAY).cast("date")).cast("long")
    lows, highs = (F.lit(n).cast("long") for n in DAY_FACTORS)

    def another(n: Column, _: Column) -> Column:    # permute again until it is a day in range
        turned = shuffled(F.floor(n / highs), n % highs, lows, highs, key, "date")
        return F.when(n < DAYS, n).otherwise(let(turned, lambda t: t["low"] * highs + t["high"]))

    first = let(shuffled(F.floor(day / highs), day % highs, lows, highs, key, "date"), lambda t: t["low"] * highs + t["high"])
    moved = let(F.aggregate(F.array(*map(F.lit, range(10))), first, another), lambda n: let(
        F.date_add(F.lit(FIRST_DAY).cast("date"), n.cast("int")),
        lambda d: F.when(iso, F.date_format(d, "yyyy-MM-dd")).when(F.contains(found, F.lit("/")), F.date_format(d, "dd/MM/yyyy"))
        .otherwise(F.date_format(d, "dd.MM.yyyy"))))

    # Country codes keep their place, so that the number still fits its country's format.
    code = F.regexp_extract(found, r"^(\+\d{1,3}(?=[ .(-])|\+\d|)", 1)
    local = F.substring(found, F.char_length(code) + 1, F.char_length(found))
    phone = F.concat(code, refilled(local, DIGITS, permuted(F.regexp_replace(local, r"\D", ""), DIGITS, key, "phone")))

    return (F.when(F.contains(found, F.lit("@")), email)
            .when(found.rlike(f"^{ADDRESS}$"), address)
            .when(found.rlike(f"^{DATE}$"), F.coalesce(moved, found))
            .when(found.rlike(f"^{CARD}$") & is_card(found), card)
            .when(found.rlike(f"^({SOCIAL}|{PHONE}|\\+\\d+)$"), phone).otherwise(found))


def pseudonymize(docs: DataFrame, key: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Replace e-mail names, card, phone and social security numbers, dates and IPv4
    addresses in whole texts by pseudonyms of the same format.

    Returns one row per input row: the id column, ``n_replaced`` and ``text``.  A null text
    counts as empty; ids may be null or repeated; other input columns are left out.
    """
    body = F.coalesce(F.col(text_column), F.lit(""))
    found = F.regexp_extract_all("text", "pattern", F.lit(0))
    changed = F.transform("found", lambda m: pseudonym(m, key))
    parts = F.zip_with(F.split("text", F.col("pattern"), -1), "changed", lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    return (docs.select(F.col(id_column), body.alias("text")).withColumn("pattern", personal(F.col("text")))
            .withColumn("found", found).withColumn("changed", changed)
            .select(id_column, F.size(F.filter(F.arrays_zip("found", "changed"), lambda p: p["found"] != p["changed"]))
                    .cast("long").alias("n_replaced"),
                    F.when(F.size("found") == 0, F.col("text")).otherwise(F.array_join(parts, "")).alias("text")))
