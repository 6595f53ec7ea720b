"""Score documents for insults with a subsequence string kernel.

The kernel of two strings is the sum over all three-character subsequences of
both, gaps allowed, each weighted by how far it is spread.  Words written
with gaps or inserted characters therefore stay close to the plain ones.  A
support vector machine is trained on Nyström features: kernel values against
a set of landmark strings.  Since the kernel is a product of subsequence
counts, the trained machine folds into one weight per subsequence.

Labels belong to documents, not to words.  A clean document has only clean
words; a toxic one has at least one toxic word, which training finds in turn:
the word that the machine so far likes most.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm.quality import score_documents
from retailscope.llm.samples import id_remainder, labelled_sample
from retailscope.llm.tables import corpus_table
from retailscope.llm.words import row_blocks, word_bounds

#: A subsequence takes a character and two of the ``REACH`` after it.
REACH = 5
DECAY = 0.75
CLASSES = 64
LANDMARKS = 300
#: Weight of the squared length of the separating plane.
PENALTY = 1e-4
#: Characters of text scored at once.
BLOCK = 1 << 20
#: A place between two strings, after a word of two or more ASCII letters.
CUT = re.compile(r"(?<=[a-zA-Z]{2})[ \t-\r]")


def character_classes() -> np.ndarray:
    """Class of each UTF-8 byte: letters a-z without case, one class for lead
    bytes, the low five bits of a continuation byte (which Latin letters share
    across case), and 0 for white space, digits and other marks."""
    table = np.zeros(256, np.int64)
    for letter in range(26):
        table[[65 + letter, 97 + letter]] = 1 + letter
    table[192:] = 27
    table[128:192] = 28 + (np.arange(64) & 31)
    return table


STEPS = [(near, far) for near in range(1, REACH) for far in range(near + 1, REACH + 1)]


def strings_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Character classes of the texts with white space around each, the start
    and end of every string in them, and the first string of each text.  A
    string is a word with the white space at both sides; letters that stand
    alone one after another are one string."""
    parts = [t.encode() for t in texts]
    data = np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8)
    offsets = np.concatenate(([0], np.cumsum([len(p) + 1 for p in parts], dtype=np.int64))) + 1
    starts, ends, first = word_bounds(data, np.minimum(offsets, len(data)))
    alone = ends - starts == 1
    joins = np.zeros(len(starts) + 1, bool)
    joins[1:-1] = alone[1:] & alone[:-1]
    joins[first] = False
    number = np.concatenate(([0], np.cumsum(~joins[:-1])))
    return character_classes()[data], starts[~joins[:-1]] - 1, ends[~joins[1:]], number[first]


def subsequences(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """For each way to skip characters: the positions where a subsequence
    starts that stays within its string, its code and its weight; and the
    string of every position."""
    mark = np.zeros(len(codes), np.int32)
    mark[starts] = 1
    string = np.cumsum(mark) - 1
    left = np.where(string >= 0, ends[string] - np.arange(len(codes)), -1) if len(starts) else string
    for near, far in STEPS:
        at = np.flatnonzero(left >= far)
        yield at, (codes[at] * CLASSES + codes[at + near]) * CLASSES + codes[at + far], DECAY ** (far - 2), string


def kernel_rows(words: list[str], columns: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Weighted subsequence counts of each word as a dense matrix over the
    codes ``columns`` (default: those that occur), and these codes."""
    codes, starts, ends, first = strings_of(words)
    owner = np.repeat(np.arange(len(words)), np.diff(first))
    found = [(owner[string[at]], code, np.full(len(at), weight)) for at, code, weight, string in subsequences(codes, starts, ends)]
    word, code, weight = (np.concatenate(c) for c in zip(*found, strict=True))
    if columns is None:
        columns = np.unique(code)
    place = np.minimum(np.searchsorted(columns, code), max(0, len(columns) - 1))
    known = columns[place] == code
    letters = np.bincount(owner, np.diff(np.cumsum(codes > 0)[np.stack([starts, ends])], axis=0)[0], len(words))
    rows = np.bincount(word[known] * len(columns) + place[known], weight[known], len(words) * len(columns))
    return rows.reshape(len(words), len(columns)) / np.sqrt(1 + letters)[:, None], columns


def string_scores(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Output of the kernel machine for each string, less its constant."""
    total = np.zeros(len(codes) + 1)
    for at, code, decay, _ in subsequences(codes, starts, ends):
        total[at + 1] += weights[code] * decay
    total, letters = np.cumsum(total), np.cumsum(codes > 0)
    return (total[ends] - total[starts]) / np.sqrt(1 + letters[ends] - letters[starts])


def text_scores(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """Highest string score of each text; minus infinity without words."""
    codes, starts, ends, first = strings_of(texts)
    scores = np.append(string_scores(codes, starts, ends, weights), -np.inf)
    out = np.maximum.reduceat(scores, np.minimum(first[:-1], len(scores) - 1)) if texts else np.zeros(0)
    out[np.diff(first) == 0] = -np.inf
    return out


def pieces(text: str) -> Iterator[str]:
    """A long text in pieces, cut after a word of two or more characters, so
    that no string is cut."""
    start = 0
    while start + BLOCK < len(text):
        cut = CUT.search(text, start + BLOCK)
        if not cut:
            break
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


def support_vectors(found: Counter[str], clean: Counter[str], random: np.random.Generator) -> np.ndarray:
    """Train on toxic and clean words, each with its number of texts.
    Returns a weight for each subsequence code."""
    words, counts = [*found, *clean], np.array([*found.values(), *clean.values()], float)
    toxic = np.arange(len(words)) < len(found)
    # landmarks from both sides, frequent words first
    order = np.argsort(-counts * random.exponential(size=len(words)), kind="stable")
    marks = [order[toxic[order] == side][: LANDMARKS // 2] for side in (True, False)]
    landmarks, columns = kernel_rows([words[i] for i in np.concatenate(marks)])
    values, vectors = np.linalg.eigh(landmarks @ landmarks.T)
    used = values > 1e-6 * values.max()
    project = landmarks.T @ (vectors[:, used] / np.sqrt(values[used]))
    features = np.concatenate([kernel_rows(words[i : i + 2000], columns)[0] @ project for i in range(0, len(words), 2000)])
    features = np.column_stack([features, np.ones(len(words))])
    side = np.where(toxic, 1.0, -1.0)
    share = counts / np.where(toxic, counts[toxic].sum(), counts[~toxic].sum())
    plane = np.zeros(features.shape[1])
    for _ in range(30):  # Newton steps on the squared hinge loss
        inside = side * (features @ plane) < 1
        weighted = features[inside] * share[inside, None]
        solved = np.linalg.solve(weighted.T @ features[inside] + PENALTY * np.eye(len(plane)), weighted.T @ side[inside])
        if np.allclose(solved, plane, atol=1e-6):
            break
        plane = solved
    weights = np.zeros(CLASSES**3, np.float32)
    weights[columns] = project @ plane[:-1]
    return weights


def suspicion(bags: list[list[str]], toxic: np.ndarray) -> dict[str, float]:
    """How much more often each word occurs in toxic texts than in clean ones
    (log odds), for the words that do so at least threefold."""
    seen = [Counter(w for bag, t in zip(bags, toxic, strict=True) if t == side for w in bag) for side in (False, True)]
    share = [(~toxic).sum() + 1, toxic.sum() + 1]
    odds = {w: np.log((n + 0.1) / share[1] / ((seen[0][w] + 0.5) / share[0])) for w, n in seen[1].items()}
    return {w: o * np.log1p(seen[1][w]) for w, o in odds.items() if o > np.log(3)}


def train(texts: list[str], labels: np.ndarray, turns: int = 5, seed: int = 3) -> tuple[np.ndarray, float, float] | None:
    """Weights, slope and constant of the document score.  None if nothing
    tells toxic texts apart: labels of one class only, or no word that is more
    frequent in toxic texts."""
    random, toxic = np.random.default_rng(seed), labels == 1
    bags = [sorted(set(text.lower().split())) for text in texts]
    if toxic.all() or not toxic.any():
        return None
    support = suspicion(bags, toxic)
    suspects = [[w for w in bag if w in support] for bag, t in zip(bags, toxic, strict=True) if t]
    clean = [bag for bag, t in zip(bags, toxic, strict=True) if not t and bag]
    found = Counter(max(bag, key=lambda w: (support[w], w)) for bag in suspects if bag)
    words = sorted({w for bag in clean for w in bag} - set(found))
    known = Counter(words[i] for i in random.permutation(len(words))[:3000])
    if not found or not known:
        return None
    for turn in range(turns):
        weights = support_vectors(found, known, random)
        if turn < turns - 1:
            # what the next turn must tell apart: the word that gives each text its score
            found = Counter(bag[int(np.argmax(text_scores(bag, weights)))] for bag in suspects if bag)
            known += Counter(bag[int(np.argmax(text_scores(bag, weights)))] for bag in clean)
            known = Counter({w: n for w, n in known.items() if w not in found})
    scores = np.concatenate([text_scores(texts[i : i + 100], weights) for i in range(0, len(texts), 100)])
    return weights, *calibrated(scores, toxic)


def calibrated(scores: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and constant of a logistic curve with its middle at the score
    that separates most training texts rightly."""
    order = np.argsort(scores, kind="stable")
    wrong = np.concatenate(([0], np.cumsum(np.where(toxic[order], 1, -1)))) + (~toxic).sum()
    cut = int(np.argmin(wrong))
    low, high = scores[order[max(0, cut - 1)]], scores[order[min(cut, len(order) - 1)]]
    middle = (low + high) / 2 if np.isfinite(low) else high - 1
    spread = float(np.std(scores[np.isfinite(scores)])) or 1.0
    return 4 / spread, -4 / spread * middle


def toxicity_scorer(spark: SparkSession, sample: pd.DataFrame):
    """A column function that gives texts a score from 0 to 1, trained on
    ``text`` and ``label`` (0 or 1).  Null and empty texts score 0, and so does
    every text if the sample does not tell toxic ones apart."""
    model = spark.sparkContext.broadcast(train(sample["text"].tolist(), sample["label"].to_numpy(int)))

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        if model.value is None:
            return pa.array(np.zeros(len(column)))
        weights, slope, constant = model.value
        sizes = np.concatenate(([0], np.cumsum(pc.binary_length(column.fill_null("")).to_numpy(zero_copy_only=False))))
        out = [np.zeros(0)]
        for low, high in row_blocks(sizes, BLOCK):
            texts = [t or "" for t in column[low:high].to_pylist()]
            if len(texts) > 1:
                out.append(text_scores(texts, weights))
            else:  # maybe longer than a block
                out.append(np.max([text_scores([part], weights) for part in pieces(texts[0])], axis=0))
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(out) * slope + constant, -50, 50))))

    return score


def train_on_labels(spark: SparkSession, data_dir: str, docs: DataFrame, sample_rows: int = 3000):
    """A toxicity scorer learned from at most ``sample_rows`` labelled
    documents, leaving out the fifth of the ids that is held out."""
    labels = corpus_table(spark, data_dir, "labels").where(id_remainder("doc_id", 5) != 0)
    return toxicity_scorer(spark, labelled_sample(docs, labels, "toxic", sample_rows))


def document_toxicity(spark: SparkSession, data_dir: str, sample_rows: int = 3000) -> DataFrame:
    """Toxicity of all ``documents``.  A fifth of the ids, by checksum, is
    held out of training."""
    docs = corpus_table(spark, data_dir, "documents")
    held_out = F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False))
    return score_documents(docs, train_on_labels(spark, data_dir, docs, sample_rows), held_out)


def drop_toxic(docs: DataFrame, scorer) -> DataFrame:
    """``docs`` without the rows whose text scores 0.5 or more."""
    return docs.where(scorer("text") < 0.5)
