"""The corpus pipeline on a few made-up documents."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from llm_rows import prose


def page(*seeds):
    return "\n".join(prose(s, 30) + "." for s in seeds)


def test_every_stage_takes_effect(spark, documents, work_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    texts = {
        1: page(1, 2, 3), 2: page(1, 2, 3),                       # a copy: gone
        3: page(4, 5, 2),                                         # repeats a line
        4: "buy!! now!! here!!\n" * 30, 5: None, 6: "",           # bad documents
        7: page(*range(20, 60)), 8: page(*range(20, 60)).replace(". ", " . ").replace("\n", " x.\n", 1),
        9: page(70, 71) + "\nThe password=hunter2hunter2 is made up.",
    }
    documents(list(texts.items())).write.parquet(f"{work_dir}/documents.parquet")
    rows = corpus_pipeline.run(spark, work_dir).orderBy("doc_id", "start").collect()
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = {i: own.decode([t for r in rows if r.doc_id == i for t in r.ids][:-1]) for i in {r.doc_id for r in rows}}
    assert {1, 3, 7, 9} <= set(got) and not {2, 4, 5, 6} & set(got)
    assert got[1].split() == own.decode(own.encode(texts[1]).ids).split()
    assert "hunter" not in got[9] and "secret" in got[9]
    assert len(got[3].split()) < len(own.encode(texts[3]).ids) - 30
    assert all(np.diff([r.start for r in rows if r.doc_id == i]).min(initial=1) > 0 for i in got)


def test_stages_keep_the_columns(spark, documents):
    docs = documents([(1, page(1, 2)), (None, page(3, 4)), (2, None)])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, "")
        assert found.dtypes == docs.dtypes
        assert found.where("doc_id = 1").first().text == page(1, 2)
        assert stage(spark, docs.limit(0), "").count() == 0


def test_one_row_of_each_near_duplicate_group_stays(spark, documents):
    def near(seed):                             # other text, but the same words
        return texts[seed].upper()

    texts = {seed: page(seed, seed + 1) for seed in range(100, 800, 100)}
    rows = [(1, texts[100]), (None, near(100)), (None, texts[200]),        # a null id near another document
            (2, texts[300]), (3, near(300)), (3, texts[400]),              # a repeated id, one of its texts a near copy
            (4, texts[500]), (4, texts[500]), (None, texts[600]), (None, texts[600]),
            (None, texts[700]), (5, near(700))]
    found = corpus_pipeline.keep_one_of_near_duplicates(spark, documents(rows), "")
    want = [rows[i] for i in (0, 2, 3, 5, 6, 8, 11)]
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=str) == sorted(want, key=str)
