"""Languages of made-up texts, mixed texts and documents held out from learning."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidemart.llm import jobs
from tidemart.llm.languages import identify_languages, sequences

# Syllables of two made-up languages.
SOUNDS = {"aa": "ka to mi re su lo na".split(), "bb": "schr ung ö ver pfl eit zw".split(),
          "cc": "我们 语言 学习 工作 世界 天气".split()}


def text(language, words, seed, space=" "):
    pick = random.Random(seed)
    return space.join("".join(pick.choices(SOUNDS[language], k=3)) for _ in range(words))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(text(name, 60, seed), name) for name in SOUNDS for seed in range(30)]
    return spark.createDataFrame([*rows, (None, "aa"), ("toka", None)], "text string, lang string")


def test_mixed_documents_show_their_shares(spark, labelled):
    rows = [(1, text("aa", 60, 90) + " " + text("bb", 40, 91)), (2, text("bb", 50, 92)),
            (3, "".join([text("cc", 3000, 93, ""), " ", text("aa", 5, 94)]))]
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string"),
                                                     labelled).collect()}
    assert [x.lang for x in found[1].languages] == ["aa", "bb"]
    assert found[1].score == pytest.approx(0.6, abs=0.03)
    assert [(x.lang, x.share) for x in found[2].languages] == [("bb", pytest.approx(1))]
    assert found[3].lang_pred == "cc"


def test_odd_rows(spark, labelled):
    rows = [(2**60 + 1, None, "x"), (None, "", "x"), (3, "12 34 !?", "x"), (3, text("aa", 9, 1), "x"),
            (3, text("aa", 9, 1), "x"), (4, text("bb", 400_000, 2), "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, languages string")
    found = [(r.doc_id, r.lang_pred, round(r.score, 6)) for r in identify_languages(table, labelled).collect()]
    assert sorted(found, key=str) == sorted([(2**60 + 1, "und", 0), (None, "und", 0), (3, "und", 0), (3, "aa", 1),
                                             (3, "aa", 1), (4, "bb", 1)], key=str)


def test_nothing_to_learn_or_to_judge(spark, labelled):
    table = spark.createDataFrame([(1, "toka mi")], "doc_id long, text string")
    assert identify_languages(table, labelled.limit(0)).first().lang_pred == "und"
    assert identify_languages(table.limit(0), labelled).count() == 0


def test_sequences_depend_on_their_own_word_alone():
    buckets, word = sequences("Toka, mi toka")
    assert word.tolist() == [0] * 5 + [1] * 3 + [2] * 5
    assert np.array_equal(buckets[:5], buckets[8:])


def test_accuracy_on_held_out_documents(spark, medium_dir):
    found = jobs.document_languages(spark, medium_dir).where("held_out")
    truth = jobs.documents(spark, medium_dir).where("lang IS NOT NULL").select("doc_id", "lang")
    right = [r.lang == r.lang_pred for r in found.join(truth, "doc_id").collect()]
    assert len(right) > 200 and np.mean(right) > 0.98
