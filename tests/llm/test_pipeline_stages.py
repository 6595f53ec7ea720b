"""The stages of the corpus pipeline, with repeated ids and on all documents.
All texts are made up for these tests."""

from __future__ import annotations

import os
import random

import pandas as pd

import corpus_pipeline
from retailscope.llm import exact, leaks, simhash, toxicity

A = " ".join(f"a{i}" for i in range(60))
B = " ".join(f"b{i}" for i in range(60))


def documents(spark, rows):
    return spark.createDataFrame([(*row, i) for i, row in enumerate(rows)], "doc_id long, text string, count int")


def left(df):
    assert df.columns == ["doc_id", "text", "count"]
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_rows_that_repeat_an_id_are_judged_by_their_text(spark):
    docs = documents(spark, [(1, A), (2, A), (2, B), (3, f" {B}"), (4, None), (5, ""), (6, "x"), (6, "x"), (None, "y"), (7, "y")])
    expected = [(1, A), (3, f" {B}"), (4, None), (6, "x"), (None, "y")]
    assert left(exact.keep_one_per_text(docs)) == sorted(expected, key=str)


def test_near_duplicates_that_repeat_an_id(spark):
    docs = documents(spark, [(1, A), (2, A.upper()), (2, B), (4, None), (5, " ")])
    assert left(simhash.keep_one_per_group(docs)) == sorted([(1, A), (2, B), (4, None)], key=str)


def test_leaks_that_repeat_an_id(spark):
    bench = spark.createDataFrame([(1, A)], "item_id long, text string")
    docs = documents(spark, [(1, f"so {A}"), (1, B), (None, A), (None, B), (2, None)])
    assert left(leaks.drop_leaks(docs, bench)) == sorted([(1, B), (None, B), (2, None)], key=str)


def test_toxic_documents_go(spark):
    draw = random.Random(4)
    kind, rude = "you are a kind and helpful friend".split(), "you are a stupid worthless idiot".split()
    rows = [(" ".join(draw.sample(words, 5)), label) for _ in range(60) for label, words in enumerate((kind, rude))]
    scorer = toxicity.toxicity_scorer(spark, pd.DataFrame(rows, columns=["text", "label"]))
    docs = documents(spark, [(1, "a kind friend"), (2, "stupid worthless idiot"), (3, None), (None, "helpful friend")])
    assert left(toxicity.drop_toxic(docs, scorer)) == sorted([(1, "a kind friend"), (3, None), (None, "helpful friend")], key=str)


def test_the_pipeline_returns_tokens_of_some_documents(spark, small_dir):
    done = corpus_pipeline.run(spark, small_dir)
    ids = [r.doc_id for r in done.select("doc_id").collect()]
    known = {r.doc_id for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id").collect()}
    assert len(ids) == len(set(ids)) and set(ids) < known and len(ids) > len(known) / 3
