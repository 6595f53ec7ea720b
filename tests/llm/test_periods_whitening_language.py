"""Runs, whitened vectors and languages against brute force, and on odd rows.
All texts and vectors are made up for these tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from retailscope.llm import language, periods, whitening


def runs_by_scan(words, shortest):
    """Every run, by comparing the words with themselves at each distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(shortest, 2 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_texts(count):
    draw = random.Random(5)
    for _ in range(count):
        size, letters = draw.randrange(90), draw.choice([1, 2, 2, 3, 8])
        words = [draw.choice("abcdefgh"[:letters]) for _ in range(size)]
        if size and draw.random() < 0.5:
            start = draw.randrange(size)
            period = draw.randrange(1, 1 + max(1, (size - start) // 2))
            words = [words[i] if i < start else words[start + (i - start) % period] for i in range(size)]
        yield draw.choice([" ", "\n ", "\t"]).join(words)


@pytest.mark.parametrize("shortest", [2, 7, 12])
def test_runs_equal_a_plain_scan(shortest):
    # the last text has many squares but no cube
    texts = [*repetitive_texts(500), None, "", " \n", " ".join(str(i.bit_count() % 2) for i in range(1100))]
    got = [row for part in periods.search(pa.array(texts), shortest) for row in part.to_pylist()]
    assert len(got) == len(texts)
    for text, row in zip(texts, got, strict=True):
        words = (text or "").split()
        runs = runs_by_scan(words, shortest)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [(r["start"], r["length"], r["period"]) for r in row["runs"]] == runs
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert row["n_words"] == len(words)


def test_long_periodic_text():
    words = [f"w{i}" for i in range(7000)]
    row = next(periods.search(pa.array(["x " + "same " * 50000, " ".join(words * 9)]), 12)).to_pylist()[0]
    assert row["runs"] == [{"start": 1, "length": 50000, "period": 1}] and row["collapsed"] == "x same"


def test_run_digests_of_odd_rows(spark):
    rows = [(1, "a b " * 6 + "c", 1), (1, None, 2), (None, "", 3), (3, "é " * 12 + "z " * 12, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = {(r.doc_id, r.n_runs): r for r in periods.run_digests(periods.periodic_runs(docs)).collect()}
    assert set(got) == {(1, 1), (1, 0), (None, 0), (3, 2)}
    assert got[1, 1][2:6] == (0, 12, 2, 6000) and got[1, 0][2:6] == (None,) * 4
    assert got[3, 2][2:6] == (0, 12, 1, 12000)
    assert periods.periodic_runs(docs.limit(0)).count() == 0


def vectors(spark, rows):
    """The vectors with a column whose name the operator also uses."""
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows)], "vec_id long, embedding array<double>, x string")


def test_whitened_vectors_equal_a_plain_computation(spark):
    draw = np.random.default_rng(4)
    values = draw.normal(3, [2, 1, 0.5, 0.1, 4], (300, 5)) @ draw.normal(size=(5, 5))
    rows = values.tolist() + values[:1].tolist() * 200
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0]]
    got = whitening.whitened(vectors(spark, rows + odd)).toPandas()
    x = np.floor(256 * np.array(rows)).astype(int)
    fitted = np.unique(x, axis=0)
    variances, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    expected = (x - fitted.mean(0)) @ axes[:, :0:-1] / np.sqrt(variances[:0:-1])
    found = got.pivot(index="vec_id", columns="component", values="whitened")
    assert found.shape == (500, 4) and np.allclose(abs(found), abs(expected), atol=1e-9)
    exact = [sum((len(fitted) * int(a) - int(b)) ** 2 for a, b in zip(row, fitted.sum(0), strict=True)) for row in x]
    assert got.drop_duplicates("vec_id").sort_values("vec_id")["deviation"].map(int).tolist() == exact
    assert (got["n"] == len(fitted)).all() and (got["identity_error"] < 1e-9).all()
    assert np.allclose(got["explained"].unique(), variances[:0:-1] / variances.sum())


def test_whitening_of_huge_and_of_few_vectors(spark):
    huge = [[1e9, 1.0], [-1e9, 5.0], [3e9, 2.0]]
    got = whitening.whitened(vectors(spark, huge), components=1).toPandas()
    steps = np.array([[int(256 * v) for v in row] for row in huge], object)
    assert got["deviation"].map(int).tolist() == ((3 * steps - steps.sum(0)) ** 2).sum(1).tolist()
    assert np.isclose((got["whitened"] ** 2).mean(), 1)
    assert whitening.whitened(vectors(spark, [[1.0, 2.0]] * 3)).count() == 0  # no variance, no components
    assert whitening.whitened(vectors(spark, [None])).count() == whitening.whitened(vectors(spark, [])).count() == 0


def test_profiles_are_bound_letter_by_letter():
    profiler = language.Profiler()
    got, lettered = profiler.profiles(["Ab, c", "", "12 !", "ÄB 漢字" * 3])
    a, b, c, gap = (profiler.letters[ord(x) if x else 0].astype(int) for x in ("a", "b", "c", ""))
    stream = [gap, a, b, gap, c, gap]
    expected = sum(np.roll(x, 2) * np.roll(y, 1) * z for x, y, z in zip(stream, stream[1:], stream[2:], strict=False))
    assert np.allclose(got[0], expected / np.linalg.norm(expected), atol=1e-6)
    assert lettered.tolist() == [True, False, False, True]


def test_languages_of_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, "words", None), (4, None, "en"), (5, "...", "xx")]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, lang string, score double")
    profiles = language.language_profiles(docs, 10)
    assert list(profiles) == ["de", "en"]  # no letters, no profile
    asked = ["The dog!", "und der Hund", None, "", "1 2", "x" * 100000]
    texts = spark.createDataFrame(list(enumerate(asked)), "doc_id int, text string").coalesce(1)
    got = [tuple(r.p) for r in texts.select(language.language_scorer(spark, profiles)("text").alias("p")).collect()]
    assert [lang for lang, _ in got[:5]] == ["en", "de", "und", "und", "und"]
    assert all(0 <= score <= 1 for _, score in got) and got[2][1] == 0
    none = language.language_profiles(docs.limit(0), 10)
    assert {r.p.lang_pred for r in texts.select(language.language_scorer(spark, none)("text").alias("p")).collect()} == {"und"}


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang")
    rows = language.document_languages(spark, folder).where("held_out").join(docs, "doc_id").toPandas()
    assert (rows["lang_pred"] == rows["lang"]).mean() >= 0.98
