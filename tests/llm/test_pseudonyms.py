"""Pseudonyms keep the format, are one-to-one and the same in every document."""

from __future__ import annotations

import datetime
import random
import re

import pytest
from llm_rows import prose
from pyspark.sql import functions as F

from tidemart.llm import jobs
from tidemart.llm.pseudonyms import DIGITS, LETTERS, permuted, pseudonymize


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0


def shape(text):
    return re.sub("[a-z]", "a", re.sub(r"\d", "9", text))


#: All values are invented for the test.
VALUES = ["4111 1111 1111 1111", "4041894974608795", "+1 (988) 555-2485", "+49 301 234 5678", "078-05-1120",
          "ann.b42@mail8.example.com", "1999-12-31", "28/02/2020", "01.03.1987", "42.144.35.254", "+4930123456"]


def test_values_change_within_their_format(documents):
    rows = [(i, f"é {prose(i, 3)} {v}. Again: ({v}) 😀") for i, v in enumerate(VALUES)]
    rows += [(50 + i, f"{v}\n{v}") for i, v in enumerate(VALUES)]
    table = documents(rows).withColumnsRenamed({"lang": "found", "source": "changed"})
    got = {r.doc_id: r for r in pseudonymize(table, "key").collect()}
    other = {r.doc_id: r.text for r in pseudonymize(table, "other key").collect()}
    for i, value in enumerate(VALUES):
        new, again = got[50 + i].text.split("\n")
        assert new == again != value and got[i].n_replaced == 2
        assert got[i].text == rows[i][1].replace(value, new)
        assert other[50 + i] != got[50 + i].text
        if value.count(".") != 3:
            assert shape(new) == shape(value)
    assert all(luhn(re.sub(r"\D", "", got[50 + i].text.split("\n")[0])) for i in (0, 1))
    datetime.date.fromisoformat(got[56].text.split("\n")[0])
    assert all(int(x) < 256 for x in got[59].text.split("\n")[0].split("."))


def test_numbers_beside_other_numbers_change(documents):
    # All values are invented for the test.
    card, phone = "4111 1111 1111 1111", "555-123-4567"
    rows = [f"{card} 12/27", f"{card} 123", f"{card} 12/27 123", f"{card} 12 27", f"{card} 2027", f"{card}-123",
            f"12 {card}", f"1234 {card}", f"{card} {card} 99", f"{card} 01.03.2027", "3782 822463 10005 1234",
            "4111111111111111 123", f"{phone} 2021", f"2021 {phone}", f"{phone} {phone}", f"{phone} 2021 {card} 12"]
    table = documents([*enumerate(rows), (99, card), (98, phone)])
    got = {r.doc_id: r for r in pseudonymize(table, "key").collect()}
    new_card, new_phone = got[99].text, got[98].text
    assert card != new_card and phone != new_phone
    for i, text in enumerate(rows):
        if i not in (9, 10, 11):
            assert got[i].text == text.replace(card, new_card).replace(phone, new_phone)
            assert got[i].n_replaced == text.count(card) + text.count(phone)
    assert got[9].text.startswith(new_card) and got[9].n_replaced == 2
    assert got[10].text[:17] != rows[10][:17] and got[10].text.endswith(" 1234") and luhn(re.sub(r"\D", "", got[10].text[:17]))
    assert got[11].text == new_card.replace(" ", "") + " 123"


def test_other_text_stays(documents):
    rows = [(1, None), (None, ""), (2, "12 of 1234567890123456 in 2020-13-45, v1.2.3, 300.1.2.3 a@b 1,000,000")]
    got = pseudonymize(documents(rows), "key").collect()
    assert sorted(((r.doc_id, r.n_replaced, r.text) for r in got), key=str) == [
        (1, 0, ""), (2, 0, rows[2][1]), (None, 0, "")]
    assert pseudonymize(documents(rows).limit(0), "key").count() == 0


def test_permutation_is_one_to_one(spark):
    draw = random.Random(1)
    long = ["".join(draw.choices(DIGITS, k=20)) for _ in range(50)]
    for alphabet, texts in ((DIGITS, [f"{i:03}" for i in range(1000)]), (LETTERS, list(LETTERS)), (DIGITS, long)):
        table = spark.createDataFrame([(t,) for t in texts], "t string")
        new = [r[0] for r in table.select(permuted(F.col("t"), alphabet, "k", "u")).collect()]
        assert len(set(new)) == len(set(texts)) and {len(x) for x in new} == {len(texts[0])}
        assert new != texts


def test_there_is_no_default_key(spark, small_dir):
    with pytest.raises(ValueError, match="secret key"):
        jobs.personal_data_pseudonyms(spark, small_dir)
    assert jobs.personal_data_pseudonyms(spark, small_dir, key="made up for the test").count() > 0
