"""Score document quality with supervised subword embeddings.

A text is the average of learned vectors for its words, pairs of neighbouring
words and character n-grams, all hashed into one table; a softmax layer turns
the average into a probability.  The model is trained by stochastic gradient
descent in numpy.  As the output is linear in the average, scoring needs only
one number per table row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm.samples import id_remainder, labelled_sample
from retailscope.llm.tables import corpus_table
from retailscope.llm.words import row_blocks, utf8, word_bounds, word_hashes

BUCKETS = 1 << 17
#: Bucket of a word that repeats the word before it.
REPEATED = 0
NGRAM = 4
BLOCK = 2 << 20


def bucket(values: np.ndarray) -> np.ndarray:
    """Table rows for 64-bit hashes; row 0 stays free."""
    return (values % np.uint64(BUCKETS - 1)).astype(np.int64) + 1


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
    """Buckets of the n-grams, words and word pairs of several texts, each
    with the number of the first one of every row."""
    starts, ends, first = word_bounds(data, offsets)
    words = word_hashes(data, starts, ends)
    pairs = bucket(words[:-1] * np.uint64(31) + words[1:])
    pairs[words[:-1] == words[1:]] = REPEATED
    text = data[int(offsets[0]) : int(offsets[-1])].astype(np.uint64)
    count = max(0, len(text) - NGRAM + 1)
    grams = np.zeros(count, np.uint64)
    for step in range(NGRAM):
        grams = grams << np.uint64(8) | text[step : step + count]
    grams = bucket(grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20))
    return (grams, offsets - offsets[0]), (bucket(words), first), (pairs, first)


#: Items that a feature of each kind spans, less one.
OVERLAP = (NGRAM - 1, 0, 1)


class Embeddings:
    """Hashed vectors and softmax weights for two classes."""

    def __init__(self, size: int = 8, epochs: int = 4, rate: float = 1.0, seed: int = 1):
        self.random = np.random.default_rng(seed)
        self.vectors = self.random.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
        self.output = np.zeros((2, size), np.float32)
        self.bias = np.zeros(2, np.float32)
        self.epochs, self.rate = epochs, rate

    def fit(self, texts: list[str], labels: np.ndarray) -> Embeddings:
        bags = []
        for text in texts:
            data, offsets = utf8(pa.array([text]))
            found = [ids[: max(0, len(ids) if over == NGRAM - 1 else first[1] - over)] for (ids, first), over in zip(features(data, offsets), OVERLAP, strict=True)]
            ids, counts = np.unique(np.concatenate(found), return_counts=True)
            bags.append((ids.astype(np.int32), (counts / max(1, counts.sum())).astype(np.float32)))
        steps, done = self.epochs * len(bags), 0
        for _ in range(self.epochs):
            for i in self.random.permutation(len(bags)):
                rate = self.rate * (1 - done / steps)
                ids, weights = bags[i]
                vectors = self.vectors[ids]
                mean = weights @ vectors
                odds = np.exp((z := self.output @ mean + self.bias) - z.max())
                error = odds / odds.sum()
                error[labels[i]] -= 1
                # the step of a vector is not divided by the length of the text
                self.vectors[ids] = vectors - rate * np.sqrt(weights)[:, None] * (error @ self.output)
                self.output -= rate * np.outer(error, mean)
                self.bias -= rate * 0.1 * error
                done += 1
        return self

    def margins(self) -> tuple[np.ndarray, float]:
        """Log-odds of class 1 per table row, and their constant part."""
        return (self.vectors @ (self.output[1] - self.output[0])).astype(np.float32), float(self.bias[1] - self.bias[0])


def text_scores(column: pa.Array, margins: np.ndarray, bias: float) -> np.ndarray:
    """Probability of class 1 for each text of an Arrow column."""
    data, offsets = utf8(column)
    out = np.empty(len(column))
    for low, high in row_blocks(offsets, BLOCK):
        total, number = np.zeros(high - low), np.zeros(high - low)
        for (ids, first), over in zip(features(data, offsets[low : high + 1]), OVERLAP, strict=True):
            sums = np.concatenate(([0.0], np.cumsum(margins[ids], dtype=np.float64), [0.0] * over))
            last = np.maximum(first[1:] - over, first[:-1])
            total += sums[last] - sums[first[:-1]]
            number += last - first[:-1]
        out[low:high] = 1 / (1 + np.exp(-np.clip(total / np.maximum(number, 1) + bias, -30, 30)))
    return out


def quality_scorer(spark: SparkSession, sample: pd.DataFrame):
    """A column function that gives texts a score from 0 to 1, trained on
    ``text`` and ``label`` (0 or 1).  Null texts count as empty; without any
    training rows every text scores 0.5."""
    model = Embeddings().fit(sample["text"].tolist(), sample["label"].to_numpy(int))
    margins = spark.sparkContext.broadcast(model.margins())

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(text_scores(text, *margins.value))

    return score


def score_documents(docs: DataFrame, scorer, held_out: Column) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row."""
    scored = docs.select("doc_id", held_out.alias("held_out"), scorer("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, data_dir: str, sample_rows: int = 2000) -> DataFrame:
    """Quality of all ``documents``, learned from at most ``sample_rows``
    labelled ones.  A third of the ids, by checksum, is held out of training."""
    docs, labels = corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels")
    held_out = F.coalesce(id_remainder("doc_id", 3) == 1, F.lit(False))
    sample = labelled_sample(docs, labels.where(~held_out), "quality", sample_rows)
    return score_documents(docs, quality_scorer(spark, sample), held_out)
