"""Find stretches of text that repeat with a fixed period, and collapse them.

A run is a longest stretch of words that equals itself moved by its period
and holds the period at least twice.  It shows up as a maximal pair: two equal
stretches of words, one period apart, that differ in the word before and in
the word after them.  Pairs are read off the tree of LCP intervals of a
document's suffixes, from the deepest interval up.  Each interval holds the
positions of its suffixes, classed by the word to their left.  Where intervals
join, positions that become neighbours are a pair if their classes differ.  A
pair no further apart than it is long is a run as it stands.

Only suffixes whose first words occur twice in a document are sorted, since
no run lies in an interval that is less deep.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailscope.llm.words import mix, row_blocks, utf8, window_hashes, word_bounds, word_hashes

#: Bytes of text searched at once; a longer text is searched by itself.
BLOCK = 1 << 20
#: Words compared at once.
COMPARED = 1 << 20

RUN = T.StructType().add("start", T.LongType()).add("length", T.LongType()).add("period", T.LongType())
FOUND = T.StructType().add("n_words", T.LongType()).add("runs", T.ArrayType(RUN)).add("collapsed", T.StringType())
ARROW_RUN = pa.struct([(name, pa.int64()) for name in RUN.names])


def group_starts(*keys: np.ndarray) -> np.ndarray:
    """For each item of sorted arrays, the place of the first equal one."""
    places = np.arange(len(keys[0]))
    new = np.ones(len(places), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.maximum.accumulate(np.where(new, places, 0))


def sorted_suffixes(symbols: np.ndarray, single: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions whose symbol occurs again, in the order of their suffixes,
    and the place at which those with the same first symbol begin.  Positions
    marked ``single`` have a symbol of their own.  Orders by one symbol, then
    by two, four and so on; what stands alone is not sorted again."""
    order = np.flatnonzero(~single)
    order = order[np.argsort(symbols[order], kind="stable")]
    rank = np.empty(len(symbols) + 1, np.int64)
    rank[np.flatnonzero(single)] = np.arange(len(order), len(symbols))
    rank[-1] = len(symbols)
    head = group_starts(symbols[order])
    rank[order] = head
    size = np.bincount(head, minlength=len(order))
    active = repeated = order[size[head] > 1]
    first = rank[repeated]
    step = 1
    while len(active):
        following = rank[active + step]
        again = np.lexsort((following, rank[active]))
        active, following = active[again], following[again]
        old = rank[active]
        head = group_starts(old, following)
        rank[active] = old + head - group_starts(old)
        active = active[np.bincount(head, minlength=len(active))[head] > 1]
        step *= 2
    return repeated[np.argsort(rank[repeated])], group_starts(first)


def common_lengths(words: np.ndarray, a: np.ndarray, b: np.ndarray, known: int, limit: np.ndarray) -> np.ndarray:
    """How many words from ``a`` on equal those from ``b`` on, at most
    ``limit``; the first ``known`` do.

    If the words before a pair are a pair too, the answer is one less than
    theirs, so only pairs that begin a match are compared."""
    order = np.argsort(b, kind="stable")
    a, b, limit = a[order], b[order], limit[order]
    begins = np.ones(len(a), bool)
    begins[1:] = (np.diff(a) != 1) | (np.diff(b) != 1)
    begins = np.flatnonzero(begins)
    found = np.full(len(begins), known)
    left, width = np.arange(len(begins)), 8
    while len(left):
        steps = np.arange(width)
        next_left = []
        for part in np.array_split(left, 1 + len(left) * width // COMPARED):
            at = found[part, None] + steps
            x, y = (np.minimum(side[begins[part], None] + at, len(words) - 1) for side in (a, b))
            equal = (words[x] == words[y]) & (at < limit[begins[part], None])
            more = np.where(equal.all(1), width, equal.argmin(1))
            found[part] += more
            next_left.append(part[more == width])
        left, width = np.concatenate(next_left), min(2 * width, COMPARED)
    source = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(a)))
    out = np.empty(len(a), np.int64)
    out[order] = found[source] - (np.arange(len(a)) - begins[source])
    return out


def maximal_pairs(places: list[int], common: list[int], classes: dict[int, int], ends: dict[int, int], words, shortest: int) -> Iterator[tuple[int, int, int]]:
    """Runs among suffixes at ``places`` (in suffix order), as start, length
    and period.  ``common[i]`` words begin both suffix ``i`` and the next.

    Joins neighbouring intervals, the deepest first; the smaller list of
    positions moves into the larger."""
    first = [[p] for p in places]  # the interval that begins with a suffix
    last = first[:]  # and the one that ends with it
    begin, end = list(range(len(places))), list(range(len(places)))
    for depth, joins in groupby(sorted(range(len(common)), key=common.__getitem__, reverse=True), key=common.__getitem__):
        moved = []
        for i in joins:
            small, large = last[i], first[i + 1]
            if len(small) > len(large):
                small, large = large, small
            for place in small:
                insort(large, place)
                moved.append((place, large))
            small.clear()
            low, high = begin[i], end[i + 1]
            first[low] = last[high] = large
            end[low], begin[high] = high, low
        seen = set()
        for place, interval in moved:
            if not interval:
                continue  # moved on with all its positions
            at = bisect_left(interval, place)
            for a, b in zip(interval[max(0, at - 1) : at + 1], interval[max(1, at) : at + 2], strict=False):
                period = b - a
                if period > depth or period + depth < shortest or (a, b) in seen or classes[a] == classes[b]:
                    continue
                seen.add((a, b))
                if b + depth == ends[b] or words[a + depth] != words[b + depth]:
                    yield a, period + depth, period


def find_runs(words: np.ndarray, first: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Runs of at least ``shortest`` words in several texts whose words lie
    one after another; text ``i`` begins at ``first[i]``.  Sorted by start and
    period."""
    least = max(1, (shortest + 1) // 2)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    end = first[1:][text]
    windows = window_hashes(words, least)
    single = np.arange(len(words)) + least > end
    symbols = np.zeros(len(words), np.uint64)
    symbols[: len(windows)] = windows
    symbols = mix(symbols ^ mix(text.astype(np.uint64) + np.uint64(1)))
    suffixes, group = sorted_suffixes(symbols, single)
    if not len(suffixes):
        return []
    common = np.zeros(len(suffixes), np.int64)  # with the suffix before
    joined = np.flatnonzero(group[1:] == group[:-1]) + 1
    low, high = np.sort(np.stack([suffixes[joined - 1], suffixes[joined]]), axis=0)
    common[joined] = common_lengths(words, low, high, least, end[high] - high)
    # the word to the left; a text's first word has none, so it differs from all
    classes = words[suffixes - 1].astype(np.int64)
    begins = suffixes == first[text[suffixes]]
    # groups in which all have one class, or none are close enough, hold no run
    heads, size = np.unique(group, return_counts=True)
    mixed = np.logical_or.reduceat((classes != classes[group]) | begins, heads)
    near = np.lexsort((suffixes, group))
    gaps = np.diff(suffixes[near], prepend=0)
    gaps[heads] = np.iinfo(np.int64).max
    mixed &= np.minimum.reduceat(gaps, heads) <= np.maximum.reduceat(common, heads)
    runs = []
    for head, count in zip(heads[mixed].tolist(), size[mixed].tolist(), strict=True):
        part = slice(head, head + count)
        places = suffixes[part].tolist()
        left = dict(zip(places, [None if b else c for b, c in zip(begins[part].tolist(), classes[part].tolist(), strict=True)], strict=True))
        ends = dict(zip(places, end[suffixes[part]].tolist(), strict=True))
        runs += maximal_pairs(places, common[head + 1 : head + count].tolist(), left, ends, words, shortest)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def kept_text(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The words marked ``keep`` of each text, joined by one space."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[keep]
    starts, ends = starts[keep], ends[keep].copy()
    joined = np.zeros(len(starts), bool)
    joined[:-1] = text[1:] == text[:-1]
    if not len(starts):
        return pa.array([""] * (len(first) - 1), pa.string())
    low = int(starts[0])
    part = data[low : int(ends[-1])].copy()
    part[ends[joined] - low] = 32
    ends[joined] += 1
    edges = np.zeros(len(part) + 1, np.int8)
    edges[starts - low] += 1
    edges[ends - low] -= 1
    kept = part[np.cumsum(edges[:-1], dtype=np.int8).view(bool)]
    sizes = np.bincount(text, ends - starts, len(first) - 1).astype(np.int64)
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    out = pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])
    return out.cast(pa.string())


def search(column: pa.Array, shortest: int) -> Iterator[pa.StructArray]:
    """Number of words, runs and collapsed text of each text of a column."""
    data, offsets = utf8(column)
    for low, high in row_blocks(offsets, BLOCK):
        starts, ends, first = word_bounds(data, offsets[low : high + 1])
        runs = find_runs(word_hashes(data, starts, ends), first, shortest)
        start, length, period = np.array(runs, np.int64).reshape(-1, 3).T
        change = np.zeros(len(starts) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        keep = np.cumsum(change[:-1]) == 0
        text = np.searchsorted(first, start, "right") - 1
        rows = pa.StructArray.from_arrays([pa.array(c) for c in (start - first[text], length, period)], fields=list(ARROW_RUN))
        at = np.searchsorted(text, np.arange(high - low + 1)).astype(np.int32)
        yield pa.StructArray.from_arrays(
            [pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(at), rows), kept_text(data, starts, ends, first, keep)],
            names=FOUND.names,
        )


def periodic_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Runs of repeated words in every text, and the text without them.

    Returns ``doc_id``, ``n_words``, ``runs`` and ``collapsed``.  A run has a
    ``start`` (word number from 0), a ``length`` of at least ``shortest`` words
    and twice its ``period``, the smallest one; runs are ordered by start and
    period.  ``collapsed`` holds the words, joined by one space, that no run
    contains after its first period.  Null and empty texts have no words; rows
    that repeat an id are searched each by itself.  Other columns are not read.
    """

    @F.arrow_udf(FOUND)
    def found(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield from search(column, shortest)

    return docs.select("doc_id", found("text").alias("found")).select("doc_id", "found.*")


def run_digests(runs: DataFrame) -> DataFrame:
    """``doc_id``, number of runs, the longest run (of equal ones the first,
    then that of smallest period) and SHA-256 digests of all runs and of the
    collapsed text, from the result of ``periodic_runs``."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    return runs.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
