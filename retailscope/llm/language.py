"""Identify the language of texts with hyperdimensional letter profiles.

Every letter has a random vector of ones and minus ones.  Three letters in a
row are bound into one vector: each letter's vector is rotated by its place
and all are multiplied.  A text's profile is the sum of these over the text.
A language's profile is the sum of those of its documents.  The language whose
profile has the largest cosine with a text's is its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm.samples import id_remainder
from retailscope.llm.tables import corpus_table
from retailscope.llm.words import row_blocks

#: Length of the vectors.
WIDTH = 1024
#: Characters and texts that are profiled at once.
BLOCK, TEXTS = 1 << 20, 512
#: Different letter triples whose vectors are held at once.
TRIPLES = 4096
#: Profiles are added as whole numbers, so that their order does not matter.
UNIT = 1 << 20
UNKNOWN = "und"
PREDICTED = "lang_pred string, score double"


class Profiler:
    """Profiles texts; remembers the vectors of the letters it met."""

    def __init__(self, seed: int = 11):
        self.seed = seed
        self.letters: dict[int, np.ndarray] = {}

    def vectors(self, codes: np.ndarray) -> np.ndarray:
        for code in codes.tolist():
            if code not in self.letters:
                bits = np.random.default_rng([self.seed, code]).integers(0, 2, WIDTH, np.int8)
                self.letters[code] = 2 * bits - 1
        return np.stack([self.letters[code] for code in codes.tolist()])

    def profiles(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A row for each text, and whether it has a letter.  Characters other
        than letters count as one gap between words."""
        texts = [f" {text.lower()} " for text in texts]
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), "<u4")
        alphabet, letter = np.unique(codes, return_inverse=True)
        alphabet = np.where([chr(c).isalpha() for c in alphabet.tolist()], alphabet, 0)
        alphabet, merged = np.unique(alphabet, return_inverse=True)  # 0 is the gap, always there
        letter = merged[letter]
        row = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)))
        kept = np.ones(len(letter), bool)
        kept[1:] = (letter[1:] > 0) | (letter[:-1] > 0) | (row[1:] != row[:-1])
        letter, row = letter[kept], row[kept]
        lettered = np.bincount(row, letter > 0, len(texts)) > 0
        base = len(alphabet)
        triple = (letter[:-2] * base + letter[1:-1]) * base + letter[2:]
        triple = (row[2:] * base**3 + triple)[row[2:] == row[:-2]]
        triple, count = np.unique(triple, return_counts=True)
        row, triple = np.divmod(triple, base**3)
        known, triple = np.unique(triple, return_inverse=True)
        out, vectors = np.zeros((len(texts), WIDTH), np.float32), self.vectors(alphabet)
        for start in range(0, len(known), TRIPLES):
            some = known[start : start + TRIPLES]
            bound = np.roll(vectors, 2, 1)[some // base**2] * np.roll(vectors, 1, 1)[some // base % base] * vectors[some % base]
            here = (triple >= start) & (triple < start + TRIPLES)
            counts = np.zeros((len(texts), len(some)), np.float32)
            counts[row[here], triple[here] - start] = count[here]
            out += counts @ bound.astype(np.float32)
        length = np.sqrt(np.einsum("ij,ij->i", out, out, dtype=np.float64))
        return out / np.maximum(length, 1e-9)[:, None], lettered

    def blocks(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Profiles of a column's texts, a range of rows at a time."""
        texts = [text or "" for text in column.to_pylist()]
        sizes = np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))
        for low, high in row_blocks(sizes, BLOCK):
            for start in range(low, high, TEXTS):
                end = min(high, start + TEXTS)
                yield start, end, *self.profiles(texts[start:end])


def language_profiles(docs: DataFrame, sample_rows: int, languages: int = 1000) -> dict[str, np.ndarray]:
    """A unit profile for each ``lang`` of ``docs`` that has text with letters,
    or for the ``languages`` with most documents if there are more.

    Learns from about ``sample_rows`` documents a language, chosen by a hash
    of their ids; of languages with fewer, from all."""
    docs = docs.where("lang is not null and text is not null")
    counts = docs.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    # one short row a language, so texts stay where they are
    chosen = docs.join(F.broadcast(counts), "lang").where(place * F.col("count") < sample_rows).select("lang", "text")

    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler, sums = Profiler(), {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for low, high, profiles, _ in profiler.blocks(batch.column("text")):
                for lang, profile in zip(langs[low:high], np.rint(profiles * UNIT).astype(np.int64), strict=True):
                    sums[lang] = sums.get(lang, 0) + profile
        yield pa.RecordBatch.from_pydict({"lang": pa.array(sums, pa.string()), "profile": pa.array(list(sums.values()), pa.list_(pa.int64()))})

    parts = chosen.mapInArrow(profiled, "lang string, profile array<long>")
    # no more parts than documents were chosen
    summed = parts.select("lang", F.posexplode("profile").alias("at", "value")).groupBy("lang", "at").agg(F.sum("value").alias("value"))
    rows = summed.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("profile")).collect()
    profiles = {r["lang"]: np.array([v["value"] for v in r["profile"]], float) for r in rows}
    return {lang: p / np.linalg.norm(p) for lang, p in sorted(profiles.items()) if p.any()}


def language_scorer(spark: SparkSession, profiles: dict[str, np.ndarray]):
    """A column function that gives texts the nearest of ``profiles`` as
    ``lang_pred``, with the cosine as ``score`` (0 if negative).  Texts that
    are null or have no letter, and all texts without profiles, are ``und``
    with score 0."""
    shared = spark.sparkContext.broadcast((list(profiles), np.array(list(profiles.values())).reshape(-1, WIDTH).T))

    @F.arrow_udf(PREDICTED)
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        profiler, (langs, known) = Profiler(), shared.value
        for column in columns:
            found, scores = [UNKNOWN] * len(column), np.zeros(len(column))
            for low, _, texts, lettered in profiler.blocks(column) if langs else ():
                cosine = texts @ known
                for i in np.flatnonzero(lettered).tolist():
                    best = int(np.argmax(cosine[i]))
                    found[low + i], scores[low + i] = langs[best], min(1.0, max(0.0, cosine[i, best]))
            yield pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores)], names=["lang_pred", "score"])

    return predict


def document_languages(spark: SparkSession, data_dir: str, sample_rows: int = 500) -> DataFrame:
    """The language of all ``documents``, learned from about ``sample_rows``
    of each.  A quarter of the ids, by checksum, is held out of training."""
    docs = corpus_table(spark, data_dir, "documents")
    held_out = F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False))
    predict = language_scorer(spark, language_profiles(docs.where(~held_out), sample_rows))
    return docs.select("doc_id", held_out.alias("held_out"), predict("text").alias("p")).select("doc_id", "held_out", "p.*")
