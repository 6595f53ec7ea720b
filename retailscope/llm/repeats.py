"""Remove long passages that were written before.

The corpus is read as a De Bruijn graph whose edges are windows of
consecutive words.  Edges are kept in groups: consecutive windows whose
smallest inner k-mer is the same form one path, so equal windows always meet
under equal keys.  K-mers of very frequent phrases count as the largest, so
that windows around a phrase are keyed by the words beside it and spread over
many tasks.  Within a key every window points at its earliest source.
Windows whose sources follow each other are compacted into one span with one
source, and each span is verified: the words at its source coordinates must
have the same digest as its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailscope.llm.tables import corpus_table, settled
from retailscope.llm.words import row_blocks, utf8, window_hashes, word_bounds, word_hashes

#: Bytes of text whose windows are compared before any are sent.
BLOCK = 8 << 20
#: Words of the inner k-mers by which windows are grouped.
KMER = 5
#: One document in so many is read first to see which k-mers are frequent.
#: This only decides which task compares a window, not what is found.
ONE_IN = 1000
#: Occurrences in these documents that make a k-mer frequent.
FREQUENT = 50
#: The most k-mers that count as frequent; the most common ones come first.
MOST = 1_000_000

PATHS = pa.schema(
    [("key", pa.int64()), ("doc", pa.int64()), ("start", pa.int32()), ("windows", pa.binary())]
    + [("length", pa.int32()), ("source", pa.int64()), ("source_start", pa.int32())]
)
SPANS = pa.schema(
    [("doc", pa.int64()), ("start", pa.int32()), ("length", pa.int32())]
    + [("source", pa.int64()), ("source_start", pa.int32())]
)
KEPT = T.StructType().add("n_words", T.LongType()).add("n_removed", T.LongType()).add("kept", T.StringType())
PATHS_DDL = "key long, doc long, start int, windows binary, length int, source long, source_start int"
SPANS_DDL = "doc long, start int, length int, source long, source_start int"


def runs(*joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the stretches in which every array of ``joined``
    is true from one item to the next."""
    count = len(joined[0]) + 1
    starts = np.concatenate(([0], np.flatnonzero(~np.logical_and.reduce(joined)) + 1))
    return starts, np.diff(starts, append=count)


def spans_of(doc: np.ndarray, start: np.ndarray, source: np.ndarray, source_start: np.ndarray) -> pa.RecordBatch:
    """Repeated windows as spans; neighbours whose sources are neighbours too
    are one span.  ``length`` counts windows."""
    if not len(doc):
        return pa.RecordBatch.from_pylist([], SPANS)
    first, length = runs(
        np.diff(doc) == 0, np.diff(start) == 1, np.diff(source) == 0, np.diff(source_start) == 1
    )
    arrays = [doc[first], start[first], length, source[first], source_start[first]]
    return pa.RecordBatch.from_arrays([pa.array(a).cast(f.type) for a, f in zip(arrays, SPANS, strict=True)], schema=SPANS)


def ranked(kmers: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """K-mer hashes in their order as keys: those in the sorted array
    ``frequent`` come after all others."""
    kmers = kmers >> np.uint64(1)
    if len(frequent):
        near = frequent[np.minimum(np.searchsorted(frequent, kmers), len(frequent) - 1)]
        kmers |= (near == kmers).astype(np.uint64) << np.uint64(63)
    return kmers


def paths_of(batch: pa.RecordBatch, size: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The windows of a batch of documents, one row per path.  Windows that an
    earlier document of the same block has are settled here and leave as spans
    without a key of their own; a passage in every document thus sends one
    row per block, not one per document."""
    ids = batch.column(0).to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    data, offsets = utf8(batch.column(1).take(pa.array(order)))
    for low, high in row_blocks(offsets, BLOCK):
        starts, ends, first = word_bounds(data, offsets[low : high + 1])
        hashes = word_hashes(data, starts, ends)
        edges = window_hashes(hashes, size)
        if not len(edges):
            continue
        kmers = ranked(window_hashes(hashes, min(KMER, size)), frequent)
        key = kmers[: len(edges)].copy()
        for step in range(1, size - min(KMER, size) + 1):
            np.minimum(key, kmers[step : step + len(edges)], out=key)
        row = np.repeat(np.arange(high - low), np.diff(first))[: len(edges)]
        place = np.arange(len(edges)) - first[row]
        whole = place + size <= np.diff(first)[row]  # windows that end in their own document
        edges, key, row, place = edges[whole], key[whole], row[whole], place[whole]
        doc = ids[order[low + row]]
        _, source, same = np.unique(edges, return_index=True, return_inverse=True)
        source = source[same]
        new = source == np.arange(len(edges))
        old = ~new
        spans = spans_of(doc[old], place[old], doc[source[old]], place[source[old]])
        # settled spans need no key: their document spreads them
        yield pa.RecordBatch.from_arrays(
            [spans.column(0), spans.column(0), spans.column(1), pa.nulls(len(spans), pa.binary()), *spans.columns[2:]],
            schema=PATHS,
        )
        edges, key, doc, place = edges[new], key[new], doc[new], place[new]
        if not len(edges):
            continue
        head, length = runs(np.diff(key) == 0, np.diff(doc) == 0, np.diff(place) == 1)
        packed = (edges >> np.uint64(32)).astype("<u4").tobytes()
        at = np.concatenate((head, [len(edges)])) * 4
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(key[head].view(np.int64)),
                pa.array(doc[head]),
                pa.array(place[head].astype(np.int32)),
                pa.Array.from_buffers(pa.binary(), len(head), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(packed)]),
                pa.nulls(len(head), pa.int32()),
                pa.nulls(len(head), pa.int64()),
                pa.nulls(len(head), pa.int32()),
            ],
            schema=PATHS,
        )


def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of the windows that an earlier start has, from paths sorted by
    key, document and start.  Of the last key of a batch only the first
    occurrence of each window is carried on to the next batch."""
    carried = [np.zeros(0, t) for t in (np.int64, np.uint32, np.int64, np.int64)]
    for batch in batches:
        settled = batch.filter(batch.column("source").is_valid())
        if len(settled):
            yield settled.select(SPANS.names)
        paths = batch.filter(batch.column("source").is_null())
        if not len(paths):
            continue
        length = pc.binary_length(paths.column("windows")).to_numpy() // 4
        windows = np.frombuffer(b"".join(paths.column("windows").to_pylist()), "<u4")
        step = np.arange(len(windows)) - np.repeat(np.cumsum(length) - length, length)
        spread = [np.repeat(paths.column(c).to_numpy(), length) for c in ("key", "doc", "start")]
        old = len(carried[0])
        key, window, doc, place = (
            np.concatenate(pair)
            for pair in zip(carried, (spread[0], windows, spread[1], spread[2] + step), strict=True)
        )
        order = np.lexsort((window, key))  # stable: the earliest of equal windows leads
        head, count = runs(np.diff(key[order]) == 0, np.diff(window[order]) == 0)
        source = np.empty(len(key), np.int64)
        source[order] = np.repeat(order[head], count)
        later = np.flatnonzero(source != np.arange(len(key)))
        later = later[later >= old]
        yield spans_of(doc[later], place[later], doc[source[later]], place[source[later]])
        leads = np.sort(order[head])
        leads = leads[key[leads] == key[-1]]
        carried = [a[leads] for a in (key, window, doc, place)]


def frequent_kmers(docs: DataFrame, size: int) -> np.ndarray:
    """Sorted hashes of the k-mers under which very many windows would meet."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            for low, high in row_blocks(offsets, BLOCK):
                starts, ends, _ = word_bounds(data, offsets[low : high + 1])
                kmers = window_hashes(word_hashes(data, starts, ends), min(KMER, size))
                found, counts = np.unique(ranked(kmers, np.zeros(0, np.uint64)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["kmer", "count"])

    some = docs.where(F.pmod(F.xxhash64("doc"), F.lit(ONE_IN)) == 0).select("text")
    counts = some.mapInArrow(count, "kmer long, count long").groupBy("kmer").agg(F.sum("count").alias("count"))
    often = counts.where(F.col("count") >= FREQUENT).orderBy(F.desc("count"), "kmer").limit(MOST)
    return np.sort(often.select("kmer").toPandas()["kmer"].to_numpy(np.int64).view(np.uint64))


def repeated_spans(docs: DataFrame, size: int) -> DataFrame:
    """Spans of words of ``docs`` (``doc``, ``text``) covered by windows of
    ``size`` words that start earlier too: ``doc``, ``start``, ``length`` in
    words, and the ``source`` document and ``source_start``."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_kmers(docs, size))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from paths_of(batch, size, frequent.value)

    paths = docs.select("doc", "text").mapInArrow(cut, PATHS_DDL)
    spans = paths.repartition("key").sortWithinPartitions("key", "doc", "start").mapInArrow(meet, SPANS_DDL)
    # compact paths that continue each other: same source, same distance to it
    in_doc = Window.partitionBy("doc", "source", F.col("start") - F.col("source_start")).orderBy("start")
    begins = F.coalesce(F.lag(F.col("start") + F.col("length")).over(in_doc) != F.col("start"), F.lit(True))
    numbered = spans.withColumn("begins", begins.cast("int")).withColumn("path", F.sum("begins").over(in_doc))
    return numbered.groupBy("doc", "source", (F.col("start") - F.col("source_start")).alias("shift"), "path").agg(
        F.min("start").alias("start"), (F.sum("length") + size - 1).cast("int").alias("length"), F.min("source_start").alias("source_start")
    ).drop("shift", "path")


def digest(words: list[bytes], start: int, length: int) -> bytes:
    return hashlib.blake2b(b" ".join(words[start : start + length]), digest_size=16).digest()


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def digests(text: pa.Array, spans: pa.Array) -> pa.Array:
    """Digest of each span (``start``, ``length``) of a text."""
    out = []
    for value, wanted in zip(text, spans, strict=True):
        if wanted.is_valid:
            words = (value.as_py() or "").encode().split()
            out.append([digest(words, s["start"], s["length"]) for s in wanted.as_py()])
        else:
            out.append(None)
    return pa.array(out, pa.list_(pa.binary()))


@F.arrow_udf(KEPT)
def without_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    """The words of a text that no verified span covers."""
    rows = []
    for value, found in zip(text, spans, strict=True):
        words = (value.as_py() or "").encode().split()
        kept = words
        if found.is_valid:
            keep = np.ones(len(words), bool)
            for s in found.as_py():
                if digest(words, s["start"], s["length"]) == s["digest"]:
                    keep[s["start"] : s["start"] + s["length"]] = False
            kept = [words[i] for i in np.flatnonzero(keep).tolist()]
        rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
    count, removed, kept = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.StructArray.from_arrays(
        [pa.array(count, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
        names=["n_words", "n_removed", "kept"],
    )


def remove_repeats(docs: DataFrame, size: int = 20) -> DataFrame:
    """Remove the words of passages that start earlier in the corpus.

    A word goes if some window of ``size`` consecutive words covers it whose
    words also start earlier: in a document of smaller id, or earlier in the
    same one.  Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``,
    the remaining words joined by spaces.  Null and empty texts have no words
    and shorter texts than a window stay whole.  A null id sorts first; rows
    that repeat an id are judged as one document, and only words that are
    proven to occur earlier go.  Other columns are not read.
    """
    first = F.lit(-(2**63))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), first).alias("doc"), "text")
    spans = settled(repeated_spans(texts, size))
    asked = spans.select("source", "source_start", "length").distinct().groupBy("source")
    asked = asked.agg(F.collect_list(F.struct(F.col("source_start").alias("start"), "length")).alias("spans"))
    sources = texts.join(asked, texts["doc"] == asked["source"], "left").where("spans is not null")
    known = sources.select("source", F.explode(F.arrays_zip("spans", digests("text", "spans").alias("digest"))).alias("s"))
    known = known.select("source", F.col("s.spans.start").alias("source_start"), F.col("s.spans.length").alias("length"), F.col("s.digest").alias("digest"))
    proven = spans.join(known, ["source", "source_start", "length"]).groupBy("doc")
    proven = proven.agg(F.collect_set(F.struct("start", "length", "digest")).alias("found"))
    done = texts.join(proven, "doc", "left").select("doc", without_spans("text", "found").alias("r"))
    return done.select(F.when(F.col("doc") != first, F.col("doc")).alias("doc_id"), "r.n_words", "r.n_removed", "r.kept")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` without passages of 20 or more words that start
    earlier.  The words that stay are given by their SHA-256 digest."""
    kept = remove_repeats(corpus_table(spark, data_dir, "documents"), size=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
